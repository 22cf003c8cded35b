"""revlife: revision-history analytics on Spark.

The library reads MediaWiki-style history dumps and stored page tables,
measures how long every revision survived before the next edit replaced it,
and scores contributors by the total, mean and count of those lifetimes.
Every operator is a function from DataFrames to DataFrames; only sinks run
jobs.
"""

from revlife.schemas import (
    DEFAULT_SNAPSHOT_S,
    PAGE_SCHEMA,
    PAGE_SCHEMA_NO_TEXT,
    SCORE_COLUMNS,
)

__all__ = ["DEFAULT_SNAPSHOT_S", "PAGE_SCHEMA", "PAGE_SCHEMA_NO_TEXT", "SCORE_COLUMNS"]
