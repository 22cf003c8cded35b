"""Jobs over the stored page table (``page_history``) and the shared tables.

Every job reads whole tables; filters and column selections are pushed into
the Parquet scans by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlife.functions import live_seconds
from revlife.operators import contributions, lineage, moments, prediction, quality, reports, revisions, scores, sketches
from revlife.operators.merge import merge_feed_into_pages as merge_pages
from revlife.operators.successors import match_successor, parent_lifetime_totals
from revlife.operators.successors import match_successor_by_parent as parent_pairs
from revlife.operators.successors import parent_lifetimes as parent_lifetime_rows
from revlife.schemas import DEFAULT_SNAPSHOT_S, FEED_SCHEMA
from revlife.session import materialize, scratch_path
from revlife.sources import versions
from revlife.sources.pages import read_pages

ROOT_FIELD = T.StructField("root", T.StringType(), True)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored_pages(spark: SparkSession, folder: str, with_text: bool = False, with_root: bool = False) -> DataFrame:
    extra = [ROOT_FIELD] if with_root else []
    return read_pages(spark, table_path(folder, "page_history"), with_text=with_text, extra_fields=extra)


def _article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.article_revisions(stored_pages(spark, folder))


def _lifetimes(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    return revisions.revision_lifetimes(_article_revisions(spark, folder), snapshot_s)


def _score_rows(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    return scores.contributor_scores(_lifetimes(spark, folder, snapshot_s))


def score_contributors(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """The flagship: each contributor's total, mean and count of article lifetimes, ordered.

    Every dataset root is read. The ordered table is stored under the
    checkpoint folder and returned as read back from there.
    """
    return scores.order_scores(materialize(scores.order_scores(_score_rows(spark, folder, snapshot_s)), "score-table"))


def revision_lifetimes(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """The lifetime table of every article revision, copies kept.

    Two stored copies of one revision tie in the page order, so one of them
    lives 0 seconds; a revision with an unknown time has a NULL lifetime.
    """
    return revisions.lifetime_table(_lifetimes(spark, folder, snapshot_s))


def flat_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored revision of every namespace as a flat row, text left out.

    Page fields are copied onto each revision; username and IP are NULL when
    the contributor is missing. Values are copied exactly.
    """
    return revisions.flatten_revisions(stored_pages(spark, folder))


def annotated_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each article revision with its contributor's pooled scores.

    Scores pool every revision of the name whatever its registration flag;
    the NULL name is one contributor.
    """
    lifetimes = _lifetimes(spark, folder).select(
        "page_id", "revision_id", "contributor", "is_registered", "live_seconds"
    )
    return scores.annotate_scores(lifetimes).select(
        "page_id", "revision_id", "contributor", "is_registered", "live_seconds",
        "score_sum", "score_avg", "score_count",
    )


def contributor_scores_split(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with registered and anonymous use of one name kept apart.

    For names used with one flag only, the rows equal the pooled scores.
    """
    return scores.contributor_scores(_lifetimes(spark, folder), split_by_registration=True)


def deduplicated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores after dropping revisions stored more than once across datasets.

    Copies are the same when page, id, parent, time, username and IP all
    match; copies differing in any of these stay apart.
    """
    flat = revisions.explode_revisions(revisions.filter_namespace(stored_pages(spark, folder)))
    once = materialize(
        flat.select("page_id", "revision_id", "parent_id", "ts", "username", "ip").distinct(),
        "distinct-revisions",
    )
    lifetimes = revisions.revision_lifetimes(revisions.with_scoring_columns(once))
    return scores.contributor_scores(lifetimes)


def _lifetimes_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetimes within each stored dataset root, as a run over that root alone gives them."""
    pages = stored_pages(spark, folder, with_root=True)
    arts = revisions.filter_namespace(pages).select(
        "root", F.col("id").alias("page_id"), F.explode("revision").alias("_rev")
    )
    flat = arts.select(
        "root",
        "page_id",
        F.col("_rev")["id"].alias("revision_id"),
        F.col("_rev")["timestamp"].alias("ts"),
        F.col("_rev")["contributor"]["username"].alias("username"),
        F.col("_rev")["contributor"]["ip"].alias("ip"),
    )
    prepared = revisions.with_scoring_columns(flat)
    return match_successor(prepared, group=["root", "page_id"]).withColumn(
        "live_seconds", live_seconds("start_s", "end_s", DEFAULT_SNAPSHOT_S)
    )


def scores_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Scores computed within each stored dataset root, as a run over that root alone."""
    return scores.contributor_scores(_lifetimes_by_root(spark, folder), keys=("root",))


def contributor_monthly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each contributor's lifetime scores per UTC month of their article edits."""
    return scores.monthly_scores(_lifetimes(spark, folder)).select(
        "contributor", "month", "score_sum", "score_avg", "score_count"
    )


def page_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per article page: revisions, timed revisions, first start and total lifetime.

    The total equals the snapshot minus the first start whenever the page
    has a timed revision, a check on the lifetime arithmetic.
    """
    return reports.page_lifetime_summary(_lifetimes(spark, folder))


def future_revisions(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Article revisions dated after the snapshot; the last of a page lives negatively."""
    return reports.future_revisions(_lifetimes(spark, folder, snapshot_s), snapshot_s)


def validate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows for article revisions with defects, one per defect.

    They are stored in a table of their own under the checkpoint folder and
    returned from there; scoring keeps reading the unchanged page table.
    """
    pages = stored_pages(spark, folder)
    arts = revisions.explode_revisions(revisions.filter_namespace(pages))
    every = revisions.explode_revisions(pages)
    return materialize(quality.validate_revisions(arts, every), "revision-quarantine")


def dual_flag_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Names used both as a registered username and as an anonymous address.

    Scoring pools such names, so these are the rows where the pooled and the
    split scores differ.
    """
    return reports.dual_flag_contributors(_article_revisions(spark, folder))


def count_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of score rows."""
    return scores.count_score_rows(_score_rows(spark, folder))


def preview_scores(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 score rows in stored order (name descending, NULL last), numbered."""
    return scores.preview_scores(_score_rows(spark, folder), 20)


def suspect_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 contributors whose edits survive the shortest on average.

    The ranked list of likely bad actors; ties go to the name ascending with
    NULL first, then unregistered before registered.
    """
    return scores.rank_contributors(_score_rows(spark, folder), "Avg", 20, ascending=True)


def top_contributors_by_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 contributors with the longest total survival."""
    return scores.rank_contributors(_score_rows(spark, folder), "Sum", 20)


def top_contributors_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 contributors with the most scored revisions."""
    return scores.rank_contributors(_score_rows(spark, folder), "Count", 20)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of total lifetime per contributor in 20 shared bins."""
    return reports.score_histogram(_score_rows(spark, folder), "Sum", 20)


def score_histogram_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of mean lifetime per contributor in 20 shared bins."""
    return reports.score_histogram(_score_rows(spark, folder), "Avg", 20)


def score_histogram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of scored revisions per contributor in 20 shared bins."""
    return reports.score_histogram(_score_rows(spark, folder), "Count", 20)


def lifetime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of single revision lifetimes in 20 shared bins."""
    return reports.lifetime_histogram(_lifetimes(spark, folder), 20)


def score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows under the dashboard's display names."""
    return reports.score_table(_score_rows(spark, folder))


def score_rug(spark: SparkSession, folder: str) -> DataFrame:
    """One chart point per score row for the mean lifetime."""
    return reports.score_rug(_score_rows(spark, folder), "Avg")


def registration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Registered against anonymous editing."""
    return reports.registration_summary(_lifetimes(spark, folder))


def approx_contributor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct contributor names on articles."""
    return reports.approx_contributor_count(_article_revisions(spark, folder))


def approx_lifetime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lifetimes per flag."""
    return reports.approx_lifetime_quantiles(_lifetimes(spark, folder))


def lifetime_quantiles_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lifetime quantiles per flag, for every dataset root and (root NULL) for all together.

    The pages are read once, to store a sketch per root; both answers come
    from the stored sketches.
    """
    path = scratch_path(spark, "lifetime-sketches")
    sketches.store_sketches(sketches.lifetime_sketches(_lifetimes_by_root(spark, folder), ["root", "is_registered"]), path)
    stored = sketches.stored_sketches(spark, path)
    together = sketches.merge_sketches(stored, ["is_registered"]).withColumn("root", F.lit(None).cast("string"))
    return sketches.read_distribution(stored.unionByName(together))


def lifetime_quantiles_trailing_year(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Approximate lifetime quantiles per flag of the edits of the twelve months that end with each UTC month."""
    found = _lifetimes(spark, folder, snapshot_s).where(F.col("start_s") <= snapshot_s)
    dated = found.withColumn("month", F.trunc(F.timestamp_seconds("start_s"), "MM"))
    monthly = materialize(sketches.lifetime_sketches(dated, ["month", "is_registered"]), "monthly-sketches")
    return sketches.read_distribution(sketches.trailing_sketches(monthly))


def approx_revision_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fast estimate of the number of article revisions."""
    return revisions.approx_revision_count(stored_pages(spark, folder))


def count_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Number of article page rows."""
    return revisions.count_articles(stored_pages(spark, folder))


def count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of article revisions scoring will see."""
    return revisions.count_revisions(stored_pages(spark, folder))


def flag_bad_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows marked where the contributor's edits are consistently short-lived."""
    return reports.flag_bad_actors(_score_rows(spark, folder))


def contributor_revert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each contributor's article edits that others undid by restoring an earlier text."""
    return contributions.revert_rates(stored_pages(spark, folder, with_text=True))


def contributor_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """How far others let each contributor's edits stand; approval counts less from those whose own edits get undone."""
    return contributions.reputations(stored_pages(spark, folder, with_text=True))


def contributor_text_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the words each contributor brought into articles that the latest text still holds."""
    return contributions.text_survival(stored_pages(spark, folder, with_text=True))


# 2018-01-01 UTC: edits before it are learned from, later ones are predicted.
PREDICT_SINCE_S = 1_514_764_800


def predict_short_lived_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each article edit since 2018 is to be replaced within a day, learned from those before."""
    return prediction.predict_short_lived(stored_pages(spark, folder), PREDICT_SINCE_S)


def revision_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Root revision and depth of each article revision in its edit tree."""
    return lineage.revision_lineage(_article_revisions(spark, folder))


def revision_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions two or more distinct later revisions were based on: where histories branch."""
    return lineage.revision_forks(_article_revisions(spark, folder))


def match_successor_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each article revision paired with every revision based on it, with both starts."""
    return parent_pairs(_article_revisions(spark, folder)).select(
        "page_id", "revision_id", "child_id", "start_s", "end_s"
    )


def parent_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetimes through parent links: until each child, or until the snapshot if none."""
    return parent_lifetime_rows(_article_revisions(spark, folder)).select(
        "page_id", "revision_id", "child_id", "contributor", "is_registered",
        "start_s", "end_s", "live_seconds",
    )


def successor_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions whose successor in time is not one of their children."""
    return lineage.successor_mismatches(_article_revisions(spark, folder))


def scores_by_parent_links(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship scores over lifetimes measured through parent links."""
    return scores.contributor_scores(parent_lifetime_totals(_article_revisions(spark, folder)), lives="n_lives")


def scores_all_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship scores over every namespace, not only articles."""
    arts = revisions.article_revisions(stored_pages(spark, folder), namespaces=None)
    return scores.contributor_scores(revisions.revision_lifetimes(arts))


def merge_feed_into_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page table with the change feed's revisions merged in by page id.

    The merged table is stored as a new version under the checkpoint folder
    and returned as read back; the table it was made from stays as it is.
    """
    pages = stored_pages(spark, folder, with_text=True)
    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "revision_feed"))
    return materialize(merge_pages(pages, feed), "merged-pages")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows set aside: redeliveries and rows without time or contributor."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "revision_feed"))
    return quality.feed_quarantine(feed)


def grouped_mean_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quantity per return flag and line status of the shared lineitem table."""
    items = spark.read.parquet(table_path(folder, "lineitem"))
    return reports.grouped_mean(items, ["l_returnflag", "l_linestatus"], "l_quantity", "avg_quantity")


COLONY_KEYS = ["state", "ansi", "affected_by", "year", "state_code"]


def grouped_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean percent of colonies impacted per region, cause and year."""
    survey = spark.read.parquet(table_path(folder, "colony_survey"))
    return reports.grouped_mean(survey, COLONY_KEYS, "pct_impacted")


def slice_equals(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped colony sample for year 2018 and cause Varroa_mites."""
    return reports.slice_equals(grouped_mean(spark, folder), {"year": 2018, "affected_by": "Varroa_mites"})


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "revision_feed"))


def page_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the change feed month by month into a versioned page table, and count what each version holds.

    The table lies under the checkpoint folder. Each month in which rows
    arrived makes a version; all are read again after the last one is loaded.
    """
    root = scratch_path(spark, "page-table")
    versions.create_page_table(stored_pages(spark, folder, with_text=True), root)
    feed = _feed(spark, folder).withColumn("month", F.trunc("arrived_at", "month"))
    months = [row.month for row in feed.select("month").distinct().orderBy("month").collect()]
    for month in months:
        versions.merge_into_page_table(spark, root, feed.where(F.col("month") == month).drop("month"), str(month))
    counted = None
    for version in range(len(months) + 1):
        ids = versions.read_page_table(spark, root, version).select("id", F.explode_outer("revision.id").alias("revision_id"))
        pages = ids.groupBy("id").agg(F.count_distinct("revision_id").alias("n")).withColumn("version", F.lit(version))
        counted = pages if counted is None else counted.union(pages)
    before = F.lag("n", 1, -1).over(Window.partitionBy("id").orderBy("version"))
    grown = counted.withColumn("grown", (F.col("version") > 0) & (F.col("n") > before))
    totals = grown.groupBy("version").agg(F.count("*").alias("n_pages"), F.sum("n").alias("n_revisions"), F.count_if("grown").alias("n_grown_pages"))
    loads = versions.list_versions(spark, root).withColumn("month", F.col("label").cast("date"))
    return loads.join(totals, "version", "left").select("version", "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_pages", "n_revisions", "n_grown_pages")])


def edit_survival_curves(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Share of registered and anonymous article edits that survive each number of days."""
    found = revisions.with_scoring_columns(revisions.explode_revisions(revisions.filter_namespace(stored_pages(spark, folder))))
    found = found.select("page_id", "revision_id", "ts", "start_s", "username", "ip", "is_registered").distinct()
    return moments.survival_curves(found.where(F.col("start_s") <= snapshot_s), snapshot_s)


# The end of the change feed's last month, 2020-12-01 00:00:00 UTC, until which the latest revisions live.
FEED_END_S = 1606780800


def refresh_published_scores(spark: SparkSession, folder: str, snapshot_s: int = DEFAULT_SNAPSHOT_S, end_s: int = FEED_END_S) -> DataFrame:
    """Score rows that the change feed adds or changes, after merging them into the stored score table."""
    columns = ["page_id", "revision_id", "contributor", "is_registered", "start_s"]
    stored = _article_revisions(spark, folder).select(columns)
    feed = _feed(spark, folder)
    first = F.min(F.struct("arrived_at", *[c for c in feed.columns if c != "arrived_at"])).alias("first")
    fed = feed.groupBy(F.col("revision_id").alias("_id")).agg(first).select("first.*").where("ns = 0")
    fed = revisions.with_scoring_columns(fed).select(columns).join(stored, ["page_id", "revision_id"], "left_anti")
    published = materialize(moments.scores_until(stored, snapshot_s), "published-scores")
    changed = materialize(moments.changed_scores(published, moments.scores_until(stored.unionByName(fed), end_s)), "changed-scores")
    materialize(moments.merge_scores(published, changed), "published-scores")
    return changed
