"""DataFrame-to-DataFrame operators: revisions, lifetimes, scores, reports."""
