"""Reports over scores and lifetimes: tables, charts' data, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.functions import equal_width_bin
from revlife.session import materialize
from revlife.operators.scores import metric_column
from revlife.schemas import DISPLAY_NAMES, SCORE_COLUMNS


def score_table(scores: DataFrame) -> DataFrame:
    """The five score columns under their display names, by name not position."""
    return scores.select(*[F.col(c).alias(DISPLAY_NAMES[c]) for c in SCORE_COLUMNS])


def select_metric(scores: DataFrame, metric: str = "Sum") -> DataFrame:
    """Add ``value``: the chosen score as a double. Unknown metrics are rejected."""
    return scores.withColumn("value", F.col(metric_column(metric)).cast("double"))


def score_rug(scores: DataFrame, metric: str = "Avg") -> DataFrame:
    """One chart point per score row: the metric value and every score column."""
    return select_metric(scores, metric).select("value", *SCORE_COLUMNS)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate on every row of ``df``.

    The aggregate is broadcast on a constant key; it has one row whatever
    the input size. Both sides share their upstream plan, so adaptive
    execution reuses its shuffles instead of computing it twice.
    """
    key = "_one_row"
    joined = df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
    return joined.drop(key)


def histogram(
    df: DataFrame, value: str, bins: int = 20, split: str = "is_registered"
) -> DataFrame:
    """Equal-width histogram of ``value`` with bins shared by both ``split`` groups.

    The values are written once (two narrow columns) and read by both the
    global minimum and maximum and the binning, so the input is computed
    once. NULL values are skipped and empty bins are omitted; the counts add
    up to the number of non-NULL values.
    """
    x = materialize(
        df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_x"), split),
        "histogram-values",
    )
    bounds = x.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    binned = attach_one_row(x, bounds).select(
        equal_width_bin("_x", "_mn", "_mx", bins).alias("bin"), split, "_mn", "_mx"
    )
    counted = binned.groupBy("bin", split, "_mn", "_mx").agg(F.count(F.lit(1)).alias("n"))
    mn, mx = F.col("_mn"), F.col("_mx")
    lo = mn + F.col("bin").cast("double") * (mx - mn) / F.lit(float(bins))
    hi = lo + (mx - mn) / F.lit(float(bins))
    return counted.select("bin", lo.alias("lo"), hi.alias("hi"), split, "n")


def score_histogram(scores: DataFrame, metric: str = "Sum", bins: int = 20) -> DataFrame:
    """Distribution of one score metric over score rows, split by registration."""
    return histogram(scores, metric_column(metric), bins)


def lifetime_histogram(lifetimes: DataFrame, bins: int = 20) -> DataFrame:
    """Distribution of single revision lifetimes, split by registration."""
    return histogram(lifetimes, "live_seconds", bins)


def registration_summary(lifetimes: DataFrame) -> DataFrame:
    """Registered against anonymous editing: revisions, names and lifetimes.

    The distinct-name count is exact; Spark plans it as a two-level
    aggregation that first deduplicates (flag, name) pairs per task.
    """
    return lifetimes.groupBy("is_registered").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.countDistinct("contributor").alias("n_contributors"),
        F.sum("live_seconds").cast("long").alias("sum_live_seconds"),
        F.avg("live_seconds").alias("avg_live_seconds"),
    )


def approx_lifetime_quantiles(
    lifetimes: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of lifetimes per registration flag.

    A mergeable sketch per task; the rank error is at most 1/accuracy of the
    group size.
    """
    names = ["p" + str(q).split(".")[1].ljust(2, "0") for q in quantiles]
    sketch = F.percentile_approx("live_seconds", list(quantiles), accuracy).alias("_q")
    agg = lifetimes.where(F.col("live_seconds").isNotNull()).groupBy("is_registered").agg(sketch)
    return agg.select(
        "is_registered", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def approx_contributor_count(revisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-NULL contributor names."""
    return revisions.agg(F.approx_count_distinct("contributor", rsd).cast("long").alias("n"))


def dual_flag_contributors(revisions: DataFrame) -> DataFrame:
    """Names used both as a registered username and as an anonymous address."""
    counts = revisions.where(F.col("contributor").isNotNull()).groupBy("contributor").agg(
        F.count(F.when(F.col("is_registered"), True)).alias("n_registered"),
        F.count(F.when(~F.col("is_registered"), True)).alias("n_anonymous"),
    )
    return counts.where((F.col("n_registered") > 0) & (F.col("n_anonymous") > 0))


def page_lifetime_summary(lifetimes: DataFrame) -> DataFrame:
    """Per page: revisions, timed revisions, first start and summed lifetimes."""
    return lifetimes.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count("start_s").alias("n_timed"),
        F.min("start_s").alias("first_start_s"),
        F.sum("live_seconds").cast("long").alias("sum_live_seconds"),
    )


def future_revisions(lifetimes: DataFrame, snapshot_s: int) -> DataFrame:
    """Revisions dated after the snapshot; the last of a page lives negatively."""
    return lifetimes.where(F.col("start_s") > F.lit(snapshot_s)).select(
        "page_id", "revision_id", "contributor", "start_s", "live_seconds"
    )


def flag_bad_actors(
    scores: DataFrame,
    max_avg_seconds: float | None = None,
    min_count: int = 3,
    quantile: float = 0.05,
) -> DataFrame:
    """Mark contributors whose edits are consistently short-lived.

    A contributor is flagged when they have at least ``min_count`` scored
    revisions and their mean lifetime is at most ``max_avg_seconds``; by
    default that threshold is the ``quantile`` of the mean lifetime over
    contributors with enough revisions, computed once as a scalar subquery.
    Each row carries the threshold used and ``is_bad_actor``. The NULL name
    pools all deleted contributors and is never flagged.
    """
    eligible = F.col("score_count") >= F.lit(min_count)
    if max_avg_seconds is None:
        scores = materialize(scores.select(*SCORE_COLUMNS), "scores")
        cut = scores.where(eligible & F.col("score_avg").isNotNull()).agg(
            F.percentile_approx("score_avg", quantile, 10000).cast("double").alias("threshold_avg")
        )
        with_cut = attach_one_row(scores, cut)
    else:
        with_cut = scores.withColumn("threshold_avg", F.lit(float(max_avg_seconds)))
    threshold = F.col("threshold_avg")
    return with_cut.select(
        *SCORE_COLUMNS,
        threshold.alias("threshold_avg"),
        F.coalesce(F.col("contributor").isNotNull() & eligible & (F.col("score_avg") <= threshold), F.lit(False)).alias(
            "is_bad_actor"
        ),
    )


def grouped_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Mean of ``value`` per distinct key combination; rows with a NULL key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.avg(value).alias(alias or value))
    )


def slice_equals(df: DataFrame, equalities: dict[str, object]) -> DataFrame:
    """Rows whose columns equal the given values, all of them."""
    cond = F.lit(True)
    for column, value in equalities.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)
