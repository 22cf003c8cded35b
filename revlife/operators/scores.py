"""Contributor scores: total, mean and count of revision lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlife.schemas import SCORE_COLUMNS
from revlife.session import materialize

# Score columns a ranking or chart may use, by display name and by column.
METRICS = {
    "Sum": "score_sum",
    "Avg": "score_avg",
    "Count": "score_count",
    "score_sum": "score_sum",
    "score_avg": "score_avg",
    "score_count": "score_count",
}


def metric_column(metric: str) -> str:
    """Resolve a metric name; unknown names are rejected."""
    try:
        return METRICS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; expected one of Sum, Avg, Count") from None


def _score_aggregates(lives: str | None = None):
    if lives:
        total, n = F.sum("live_seconds"), F.sum(F.when(F.col("live_seconds").isNotNull(), F.col(lives)).otherwise(0))
        return [
            total.cast("long").alias("score_sum"),
            (total.cast("double") / F.nullif(n, F.lit(0))).alias("score_avg"),
            n.alias("score_count"),
        ]
    return [
        F.sum("live_seconds").cast("long").alias("score_sum"),
        F.avg("live_seconds").alias("score_avg"),
        F.count("live_seconds").alias("score_count"),
    ]


def contributor_scores(
    lifetimes: DataFrame,
    split_by_registration: bool = False,
    keys: tuple[str, ...] = (),
    lives: str | None = None,
) -> DataFrame:
    """Sum, mean and count of lifetimes per contributor name.

    By default scores pool every revision of a name, and the name gets one
    row for each registration flag it was used with, both carrying the pooled
    scores. With ``split_by_registration`` the two uses are scored apart.
    NULL lifetimes are skipped; a NULL name is one contributor. ``keys`` adds
    leading grouping columns, such as the dataset root. ``lives`` names a
    column with the number of lifetimes that ``live_seconds`` adds up.

    A group-by with partial aggregation combines rows before the shuffle, so
    a contributor with a third of all revisions still sends one row per task.
    """
    group = [*keys, "contributor"]
    if split_by_registration:
        return lifetimes.groupBy(*group, "is_registered").agg(*_score_aggregates(lives)).select(
            *keys, *SCORE_COLUMNS
        )
    pooled = lifetimes.groupBy(*group).agg(
        *_score_aggregates(lives),
        F.max(F.col("is_registered").cast("int")).alias("_any_reg"),
        F.min(F.col("is_registered").cast("int")).alias("_any_anon"),
    )
    flags = F.array_compact(
        F.array(
            F.when(F.col("_any_anon") == 0, F.lit(False)),
            F.when(F.col("_any_reg") == 1, F.lit(True)),
        )
    )
    return pooled.select(
        *keys,
        "contributor",
        "score_sum",
        "score_avg",
        "score_count",
        F.explode(flags).alias("is_registered"),
    )


def monthly_scores(lifetimes: DataFrame) -> DataFrame:
    """Sum, mean and count of lifetimes per contributor and UTC month of the edit.

    A contributor whose recent months have much shorter-lived edits than
    their earlier ones is changing behaviour; revisions without a time are
    left out. Names pool both registration flags, as in the overall scores.
    """
    day = F.date_from_unix_date(F.floor(F.col("start_s") / 86400).cast("int"))  # in UTC whatever the session's zone
    month = F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86400)
    timed = lifetimes.where(F.col("start_s").isNotNull()).withColumn("month", month)
    return timed.groupBy("contributor", "month").agg(*_score_aggregates())


def annotate_scores(lifetimes: DataFrame) -> DataFrame:
    """Put the contributor's pooled sum, mean and count on each revision.

    The lifetimes are written once and read twice: scores are aggregated per
    name (partial aggregation, so a prolific contributor sends one row per
    task) and joined back on the name with a null-safe equality, so the
    NULL contributor gets its scores too. Adaptive execution splits the join
    partition of a prolific contributor.
    """
    lifetimes = materialize(lifetimes, "lifetimes")
    scores = lifetimes.groupBy("contributor").agg(*_score_aggregates())
    s = scores.withColumnRenamed("contributor", "_s_contributor")
    joined = lifetimes.join(s, lifetimes["contributor"].eqNullSafe(s["_s_contributor"]), "left")
    return joined.drop("_s_contributor")


def with_score_sum(lifetimes: DataFrame) -> DataFrame:
    """Put the contributor's total lifetime on each of their revisions."""
    return annotate_scores(lifetimes).drop("score_avg", "score_count")


def with_score_avg(lifetimes: DataFrame) -> DataFrame:
    """Put the contributor's mean lifetime on each of their revisions."""
    return annotate_scores(lifetimes).drop("score_sum", "score_count")


def with_score_count(lifetimes: DataFrame) -> DataFrame:
    """Put the contributor's number of timed revisions on each of their revisions."""
    return annotate_scores(lifetimes).drop("score_sum", "score_avg")


def distinct_scores(annotated: DataFrame) -> DataFrame:
    """Collapse per-revision annotated rows to the distinct score rows."""
    return annotated.select(*SCORE_COLUMNS).distinct()


def order_scores(scores: DataFrame) -> DataFrame:
    """The stored order: name descending with NULL last, then each score descending."""
    return scores.orderBy(
        F.col("contributor").desc_nulls_last(),
        F.col("score_sum").desc_nulls_last(),
        F.col("score_avg").desc_nulls_last(),
        F.col("score_count").desc_nulls_last(),
        F.col("is_registered").desc_nulls_last(),
    )


def preview_scores(scores: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` score rows in stored order, numbered from 1 as ``pos``.

    The limit over an ordering is planned as a top-k, so only ``n`` rows per
    task reach the final step.
    """
    top = order_scores(scores).limit(n)
    w = Window.orderBy(
        F.col("contributor").desc_nulls_last(),
        F.col("score_sum").desc_nulls_last(),
        F.col("score_avg").desc_nulls_last(),
        F.col("score_count").desc_nulls_last(),
        F.col("is_registered").desc_nulls_last(),
    )
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *SCORE_COLUMNS)


def rank_contributors(
    scores: DataFrame, metric: str, k: int = 20, ascending: bool = False
) -> DataFrame:
    """Top ``k`` score rows by a metric, numbered from 1 as ``rank``.

    Rows without a value of the metric are left out. Ties are broken by
    name ascending with NULL first, then unregistered before registered.
    Ascending mean lists the contributors whose edits die fastest first.
    """
    col = metric_column(metric)
    primary = F.col(col).asc() if ascending else F.col(col).desc()
    order = [primary, F.col("contributor").asc_nulls_first(), F.col("is_registered").asc()]
    top = scores.where(F.col(col).isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SCORE_COLUMNS)


def count_score_rows(scores: DataFrame) -> DataFrame:
    """Number of score rows, the NULL-named row included."""
    return scores.agg(F.count(F.lit(1)).alias("n"))


def count_contributors(scores: DataFrame) -> DataFrame:
    """Number of score rows as read back: a name with both flags counts twice."""
    return count_score_rows(scores)
