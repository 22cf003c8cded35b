"""Quarantine rules: rows whose defects would distort lifetimes or scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _no_contributor() -> F.Column:
    return (F.col("username").isNull() | (F.length("username") == 0)) & F.col("ip").isNull()


def _defect_rows(df: DataFrame, rules: list[tuple[str, F.Column]], keep: list[str]) -> DataFrame:
    """One row per input row and failed rule, with the rule's name as ``reason``."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(*keep, F.explode(reasons).alias("reason"))


def validate_revisions(revisions: DataFrame, all_revisions: DataFrame) -> DataFrame:
    """Article revisions with missing ids, times or contributors, or dangling parents.

    ``all_revisions`` is every stored revision of every namespace; a parent id
    is dangling when no revision of the same page has that id. The check is
    a left join against the distinct (page, id) pairs, so no revision is
    compared with any other one by one.
    """
    known = (
        all_revisions.where(F.col("revision_id").isNotNull())
        .select(F.col("page_id").alias("_k_page"), F.col("revision_id").alias("_k_rev"))
        .distinct()
    )
    checked = revisions.join(
        known,
        (F.col("page_id") == F.col("_k_page")) & (F.col("parent_id") == F.col("_k_rev")),
        "left",
    )
    rules = [
        ("no_id", F.col("revision_id").isNull()),
        ("no_timestamp", F.col("ts").isNull()),
        ("no_contributor", _no_contributor()),
        ("missing_parent", F.col("parent_id").isNotNull() & F.col("_k_rev").isNull()),
    ]
    return _defect_rows(checked, rules, ["page_id", "revision_id"])


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that must not reach scoring as they are.

    Every delivery of a revision but one copy with its earliest arrival is a
    redelivery; rows without a time or a contributor are flagged too. Each
    row gets a scan-position id, and the kept copy is the minimum of
    (arrival, position) per revision: an aggregate, not a window, so a
    revision delivered a million times never lands in one sorted partition,
    and identical copies still yield exactly n - 1 redeliveries.
    """
    rows = feed.withColumn("_row", F.monotonically_increasing_id())
    kept = rows.groupBy("revision_id").agg(
        F.min(F.struct("arrived_at", "_row"))["_row"].alias("_kept_row")
    )
    redelivered = (
        rows.join(kept, "revision_id")
        .where(F.col("_row") != F.col("_kept_row"))
        .select("revision_id", "arrived_at", F.lit("redelivered").alias("reason"))
    )
    other = _defect_rows(
        feed,
        [("no_timestamp", F.col("ts").isNull()), ("no_contributor", _no_contributor())],
        ["revision_id", "arrived_at"],
    )
    return redelivered.unionByName(other)
