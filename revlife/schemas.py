"""Schemas shared by the readers, writers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot time of the history dump the scores are measured against:
# 2020-10-12 18:47:03 UTC in epoch seconds.
DEFAULT_SNAPSHOT_S = 1602528423

CONTRIBUTOR_TYPE = T.StructType(
    [
        T.StructField("ip", T.StringType(), True),
        T.StructField("username", T.StringType(), True),
    ]
)


def _revision_type(with_text: bool) -> T.StructType:
    fields = [
        T.StructField("id", T.LongType(), True),
        T.StructField("parentid", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("contributor", CONTRIBUTOR_TYPE, True),
    ]
    if with_text:
        fields.append(T.StructField("text", T.StringType(), True))
    return T.StructType(fields)


REVISION_TYPE = _revision_type(True)
REVISION_TYPE_NO_TEXT = _revision_type(False)


def page_schema(with_text: bool = True) -> T.StructType:
    """Nested page rows: one row per stored page copy, history inside."""
    return T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("ns", T.IntegerType(), True),
            T.StructField("title", T.StringType(), True),
            T.StructField(
                "revision", T.ArrayType(_revision_type(with_text), True), True
            ),
        ]
    )


PAGE_SCHEMA = page_schema(True)
PAGE_SCHEMA_NO_TEXT = page_schema(False)

# Flat revisions: one row per revision, page fields copied onto it.
REVISION_COLUMNS = [
    "page_id",
    "title",
    "ns",
    "revision_id",
    "parent_id",
    "ts",
    "username",
    "ip",
]

LIFETIME_COLUMNS = [
    "page_id",
    "title",
    "revision_id",
    "parent_id",
    "contributor",
    "is_registered",
    "start_s",
    "end_s",
    "live_seconds",
]

SCORE_COLUMNS = ["contributor", "score_sum", "score_avg", "score_count", "is_registered"]

# Display names of the score columns on the dashboard, in the same order.
DISPLAY_NAMES = {
    "contributor": "User",
    "score_sum": "Sum",
    "score_avg": "Avg",
    "score_count": "Count",
    "is_registered": "isRegistered",
}

# Change-feed rows: one row per delivery of a revision.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType(), True),
        T.StructField("page_id", T.LongType(), True),
        T.StructField("ns", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("parent_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)
