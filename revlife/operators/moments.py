"""Page histories by the second: who wrote the revision that stood until the next edit.

Of several revisions of a page in one second, all but the last are replaced at
once. One row per page and second is therefore enough to measure every
lifetime, and any rule may decide which revision of a second came last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.operators.successors import match_successor


def page_moments(revisions: DataFrame, order: list[str], *extra: Column) -> DataFrame:
    """One row per page and second with edits: page_id, start_s, last, end_s and ``extra`` aggregates.

    ``last`` is a struct of the ``order`` columns of the revision that comes
    last in that order, NULL first. ``end_s`` is the page's next second with an
    edit, NULL if there is none. Revisions without a time are left out.
    """
    seconds = revisions.where(F.col("start_s").isNotNull()).groupBy("page_id", "start_s")
    seconds = seconds.agg(F.max(F.struct(*order)).alias("last"), *extra)
    return match_successor(seconds.withColumn("revision_id", F.lit(0).cast("bigint"))).drop("revision_id")


def survival_curves(revisions: DataFrame, snapshot_s: int) -> DataFrame:
    """Share of registered and of anonymous edits that survive each number of days.

    Edits that still stand at the snapshot count as at risk up to their age,
    not as ended (the product-limit estimate). ``revisions`` has page_id,
    start_s up to the snapshot, revision_id, username, ip and is_registered, each revision
    once. One row per flag and age in whole days at which an edit ended.
    """
    order = ["revision_id", "username", "ip", "is_registered"]
    registered = F.sum(F.col("is_registered").cast("bigint")).alias("registered")
    seconds = page_moments(revisions, order, registered, F.count("*").alias("edits"))
    last = F.col("last.is_registered")
    age = F.floor((F.coalesce("end_s", F.lit(snapshot_s)) - F.col("start_s")) / 86400)
    stood = F.struct(last.alias("is_registered"), age.alias("days"), F.lit(1).cast("bigint").alias("n"), F.col("end_s").isNotNull().cast("bigint").alias("n_ended"))

    def replaced_at_once(flag: bool) -> Column:
        n = (F.col("registered") if flag else F.col("edits") - F.col("registered")) - (last == flag).cast("bigint")
        return F.struct(F.lit(flag).alias("is_registered"), F.lit(0).cast("bigint").alias("days"), n.alias("n"), n.alias("n_ended"))

    ages = seconds.select(F.inline(F.array(stood, replaced_at_once(True), replaced_at_once(False)))).where("n > 0")
    ages = ages.groupBy("is_registered", "days").agg(F.sum("n").alias("n"), F.sum("n_ended").alias("n_ended"))
    by_age = Window.partitionBy("is_registered").orderBy("days")  # at most one row a day
    at_risk = ages.withColumn("n_at_risk", F.sum("n").over(Window.partitionBy("is_registered").orderBy(F.desc("days")))).where("n_ended > 0")
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(by_age)
    return at_risk.select("is_registered", "days", "n_at_risk", "n_ended", survival.alias("survival"))


def scores_until(revisions: DataFrame, end_s: int) -> DataFrame:
    """Contributor scores of revisions whose last ones live until ``end_s``.

    Revisions of one second are ordered by id, then contributor. Scores pool
    all revisions of a name; there is a row for each flag the name was used with.
    """
    seconds = page_moments(revisions, ["revision_id", "contributor"])
    lived = seconds.groupBy(F.col("last.contributor").alias("name")).agg(F.sum(F.coalesce("end_s", F.lit(end_s)) - F.col("start_s")).alias("lived"))
    names = revisions.groupBy("contributor", "is_registered").agg(F.count("start_s").alias("n"))
    names = names.withColumn("score_count", F.sum("n").over(Window.partitionBy("contributor")))  # two rows a name at most
    joined = names.join(lived, F.col("contributor").eqNullSafe(F.col("name")), "left")
    total = F.when(F.col("score_count") > 0, F.coalesce("lived", F.lit(0)))
    average = total / F.when(F.col("score_count") > 0, F.col("score_count"))
    return joined.select("contributor", total.alias("score_sum"), average.alias("score_avg"), "score_count", "is_registered")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a.contributor.eqNullSafe(b.contributor) & (a.is_registered == b.is_registered)


def changed_scores(published: DataFrame, current: DataFrame) -> DataFrame:
    """Current score rows that are not published, or with another sum or count."""
    same = published.score_sum.eqNullSafe(current.score_sum) & (published.score_count == current.score_count)
    return current.join(published, _same_row(current, published) & same, "left_anti")


def merge_scores(published: DataFrame, changed: DataFrame) -> DataFrame:
    """Published scores with the changed rows in place of the old ones."""
    return published.join(changed, _same_row(published, changed), "left_anti").unionByName(changed)
