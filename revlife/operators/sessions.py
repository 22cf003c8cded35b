"""Editing sessions: runs of a contributor's edits without a long pause.

Edits are first added up within cells of time as long as the allowed pause.
All edits of a cell belong to one session, so only cells are put in order: a
contributor with very many edits is added up before the shuffle and never
fills a task. Cells of separate inputs can be united and give the sessions of
all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longest pause within a session, in seconds.
SESSION_GAP_S = 3600

CELL_DDL = "contributor STRING, cell BIGINT, page_id BIGINT, first_us BIGINT, last_us BIGINT, n_edits BIGINT"


def session_cells(edits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Edits (contributor, page_id, ts) added up by contributor, cell and page.

    ``cell`` is the start of the cell in microseconds. Edits without a time or
    a contributor are left out.
    """
    at = F.unix_micros("ts")
    return (
        edits.where(F.col("ts").isNotNull() & F.col("contributor").isNotNull())
        .groupBy("contributor", (at - F.pmod(at, F.lit(gap_s * 1_000_000))).alias("cell"), "page_id")
        .agg(F.min(at).alias("first_us"), F.max(at).alias("last_us"), F.count(F.lit(1)).alias("n_edits"))
    )


def session_starts(cells: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """The session that each cell belongs to: contributor, cell and ``start_us``, the session's first edit."""
    order = Window.partitionBy("contributor").orderBy("cell")
    spans = cells.groupBy("contributor", "cell").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    pause = F.col("first_us") - F.lag("last_us").over(order)
    opened = spans.withColumn("opens_us", F.when(pause.isNull() | (pause > gap_s * 1_000_000), F.col("first_us")))
    return opened.select("contributor", "cell", F.last("opens_us", ignorenulls=True).over(order).alias("start_us"))


def sum_sessions(cells: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per session in ``starts``: its times, edits and distinct pages."""
    pages = (
        cells.join(starts, ["contributor", "cell"])
        .groupBy("contributor", "start_us", "page_id")
        .agg(F.max("last_us").alias("last_us"), F.sum("n_edits").alias("n_edits"))
    )
    return (
        pages.groupBy("contributor", "start_us")
        .agg(F.max("last_us").alias("last_us"), F.sum("n_edits").alias("n_edits"), F.count("page_id").alias("n_pages"))
        .select(
            "contributor",
            F.timestamp_micros("start_us").alias("session_start"),
            F.timestamp_micros("last_us").alias("session_end"),
            "n_edits",
            "n_pages",
        )
    )


def session_changes(old: DataFrame, new: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """What cells ``new`` change in the sessions of cells ``old``.

    One row per session that holds a new cell, and a row without counts for
    each start of an old session that no longer starts one.
    """
    order = Window.partitionBy("contributor").orderBy("cell")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)

    def opens(first: str, last: str) -> Column:
        pause = F.col(first) - F.last(last, ignorenulls=True).over(earlier)
        return F.when(pause.isNull() | (pause > gap_s * 1_000_000), F.col(first))

    cells = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    spans = cells.groupBy("contributor", "cell").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.min(F.when(~F.col("is_new"), F.col("first_us"))).alias("old_first_us"),
        F.max(F.when(~F.col("is_new"), F.col("last_us"))).alias("old_last_us"),
        F.max("is_new").alias("is_new"),
    )
    opened = spans.withColumn("opens_us", opens("first_us", "last_us")).withColumn("old_us", opens("old_first_us", "old_last_us"))
    starts = opened.withColumn("start_us", F.last("opens_us", ignorenulls=True).over(order))
    touched = starts.withColumn("touched", F.max("is_new").over(Window.partitionBy("contributor", "start_us"))).where("touched")
    gone = opened.where("old_us IS NOT NULL AND NOT old_us <=> opens_us").select("contributor", F.timestamp_micros("old_us").alias("session_start"))
    current = sum_sessions(cells.drop("is_new"), touched.select("contributor", "cell", "start_us"))
    return current.unionByName(gone, allowMissingColumns=True)


def edit_sessions(edits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions of edits (contributor, page_id, ts).

    An edit starts a session if it is its contributor's first or comes more
    than ``gap_s`` seconds after the one before.
    """
    cells = session_cells(edits, gap_s)
    return sum_sessions(cells, session_starts(cells, gap_s))
