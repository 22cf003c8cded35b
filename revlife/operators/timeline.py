"""Places of revisions in their page's history, found day by day.

A page may hold a large part of all revisions, so no task sorts a whole
history. Days are sorted on their own, and a table of a row per page and day
says how many revisions came before and when the next day with edits begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_in_page(edits: DataFrame, time: str, day_length: int, order: list[str | Column]) -> DataFrame:
    """Add ``position`` (from 0), ``first_time`` of the page and ``next_time`` (NULL for the last).

    ``order`` must begin with the column ``time``, a whole number of which
    ``day_length`` make a day. ``edits`` is read twice, so pass a stored table.
    """
    dated = edits.withColumn("_day", F.floor(F.col(time) / day_length))
    days = dated.groupBy("page_id", "_day").agg(F.count("*").alias("_n"), F.min(time).alias("_begin"))
    by_day = Window.partitionBy("page_id").orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "page_id",
        "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.first("_begin").over(by_day).alias("first_time"),
        F.lead("_begin").over(by_day).alias("_next_day"),
    )
    in_day = Window.partitionBy("page_id", "_day").orderBy(*order)
    placed = dated.join(days, ["page_id", "_day"])
    placed = placed.withColumn("position", F.col("_before") + F.row_number().over(in_day) - 1)
    return placed.withColumn("next_time", F.coalesce(F.lead(time).over(in_day), "_next_day")).drop("_day", "_before", "_next_day")
