"""Readers and writers: stored page tables, XML dumps, CSV and JDBC."""
