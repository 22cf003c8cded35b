"""Structured Streaming jobs over the change feed and over landing dump files."""
