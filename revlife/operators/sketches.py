"""Distributions of edit lifetimes kept as small sketches that can be merged.

Counting quantiles needs every lifetime again whenever datasets, months or groups
are put together in another way. A quantile sketch of a few ten kilobytes stands
for all lifetimes of a group instead: groups are joined by merging their sketches,
and stored sketches answer for any number of datasets without reading their pages.

A quantile read from a sketch, merged or not, is that of a rank within about
2.3 / k ** 0.9 of the one asked for: 0.25 % with the default size. Groups of
fewer than ``k`` lifetimes are kept whole and give exact values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlife.operators.reports import attach_one_row

SKETCH_SIZE = 2000
SECONDS = {"hour": 3_600, "day": 86_400, "month": 30 * 86_400}


def lifetime_sketches(lifetimes: DataFrame, keys: Sequence[str] = ("is_registered",), k: int = SKETCH_SIZE) -> DataFrame:
    """One row per distinct key: n (known lifetimes) and their sketch.

    Tasks sketch their own rows first, so a key that most rows share costs no
    more than others. Revisions without a lifetime are left out.
    """
    known = lifetimes.where(F.col("live_seconds").isNotNull())
    sketch = F.kll_sketch_agg_bigint(F.col("live_seconds").cast("bigint"), k)
    return known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = (), k: int = SKETCH_SIZE) -> DataFrame:
    """Sketches of larger groups, made of those of their parts; no rows if there are none."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    return merged.where("n > 0")


def read_distribution(
    sketches: DataFrame, quantiles: Mapping[str, float] = {"p50": 0.5, "p90": 0.9, "p99": 0.99}, limits: Mapping[str, int] = SECONDS
) -> DataFrame:
    """Replace each sketch by quantiles, and by the share of lifetimes within each limit.

    ``quantiles`` maps column names to ranks from 0 to 1; ``limits`` maps names
    to seconds and gives columns such as ``within_day``.
    """
    values = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, quantiles.values())))
    shares = F.kll_sketch_get_rank_bigint("sketch", F.array(*[F.lit(x).cast("bigint") for x in limits.values()]))
    return sketches.select(
        *[c for c in sketches.columns if c != "sketch"],
        *[values[i].alias(name) for i, name in enumerate(quantiles)],
        *[shares[i].alias(f"within_{name}") for i, name in enumerate(limits)],
    )


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Add the sketches of one or more datasets (column ``root``) to the table in ``path``.

    Nothing stored is changed: a dataset that is stored again is read as it was stored last.
    """
    sketches.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The latest sketches of every dataset in the table."""
    latest = F.max("stored_at").over(Window.partitionBy("root"))
    return spark.read.parquet(path).withColumn("_latest", latest).where("stored_at = _latest").drop("_latest", "stored_at")


def trailing_sketches(monthly: DataFrame, months: int = 12, keys: Sequence[str] = ("is_registered",)) -> DataFrame:
    """Sketches of the ``months`` months that end with each month, from one sketch per ``month`` (a date) and key.

    Every month from a key's first edit to the last month of all is returned
    unless the months that end with it have no lifetimes.
    """
    known = monthly.where(F.col("month").isNotNull())
    known = attach_one_row(known, known.agg(F.max("month").alias("_last")))
    until = F.least(F.add_months("month", months - 1), F.col("_last"))
    spread = known.withColumn("month", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
    return merge_sketches(spread, ["month", *keys])
