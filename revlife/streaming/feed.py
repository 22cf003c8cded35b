"""Streaming jobs over the change feed of revisions.

The feed delivers revisions in arrival order; a revision may be delivered
again, identically or later with a newer arrival time. ``land_feed`` keeps
each revision once, the copy that arrived first, in a revisions table. The
other jobs read that table as a stream of new revisions.

Every job checkpoints its progress; a restart resumes after the last
committed micro-batch. A replayed micro-batch rewrites its own partition of
the output, or leaves it where other streams may have read it already, so
nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlife.functions import contributor_name, epoch_seconds, is_registered, live_seconds
from revlife.operators.joins import join_checked, released_joins
from revlife.operators.sessions import CELL_DDL, SESSION_GAP_S, session_cells, session_changes
from revlife.operators.successors import match_successor, order_key
from revlife.schemas import FEED_SCHEMA
from revlife.streaming.tables import (
    latest_versions,
    publish_batch,
    read_batches_or_empty,
    read_history,
    write_batch,
    write_history,
)

# End of the feed's observation period, 2020-12-01 00:00:00 UTC: revisions
# still current at the end live until then.
FEED_SNAPSHOT_S = 1606780800

# Files count however old they are; by default a stream skips those dated a week before the newest.
MAX_FILE_AGE = "36500d"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State grows with the feed, so it is kept on disk, not in the executors' heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A restart reads the stored files instead of repeating all changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Lets adaptive execution choose how many partitions a cached frame has, too.
SIZED_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
LANDED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields) + ", batch_id BIGINT"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The feed as a stream of Parquet files, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per revision id, its earliest delivery and whether this micro-batch is the first with the revision.

    A streaming aggregation: its state holds one row per revision id, so a
    copy delivered days later is still recognised. The earliest copy is the
    minimum of (arrival, other columns), a fixed choice among ties. The
    current time is the same for all rows of a micro-batch, also when it is
    replayed, and tells the micro-batches of a revision apart.
    """
    others = [c for c in FEED_COLUMNS if c not in ("revision_id", "arrived_at")]
    return feed.withColumn("read_at", F.current_timestamp()).groupBy("revision_id").agg(
        F.min(F.struct("arrived_at", *others)).alias("first"),
        (F.min("read_at") == F.max("read_at")).alias("is_new"),
    )


def _progress_path(target: str) -> str:
    return f"{target.rstrip('/')}_progress"


def land_feed(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new revision of the feed once to the ``target`` table.

    The aggregation emits, per micro-batch, the revisions it touched; those
    that no earlier micro-batch had are appended. A file delivered out of
    order loses nothing. How far the feed has landed is kept in a small
    progress table next to the target.

    What the aggregation emits is used only once, because every further look
    at it would update its state again.
    """
    spark = feed.sparkSession
    progress = _progress_path(target)

    def commit(emitted: DataFrame, batch_id: int) -> None:
        rows = emitted.where("is_new").select(
            "revision_id", *[F.col("first")[c].alias(c) for c in FEED_COLUMNS if c != "revision_id"]
        ).select(*FEED_COLUMNS)
        publish_batch(rows, batch_id, target, LANDED_DDL)
        landed = read_batches_or_empty(spark, target, LANDED_DDL).where(F.col("batch_id") == batch_id)
        write_batch(landed.agg(F.max("arrived_at").alias("hwm")), batch_id, progress)

    return _start(first_deliveries(feed), checkpoint, commit, "update", available_now)


@contextmanager
def _configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Other ``settings`` of the session within the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _releasing(commit: Callable[[DataFrame, int], None], settings: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """``commit`` that leaves nothing cached behind and runs with other ``settings`` than the stream.

    Streams turn adaptive execution off and keep few partitions for their
    state; the work on a micro-batch needs to run in as many tasks, and write
    as many files, as the rows are worth.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with _configured(batch.sparkSession, settings), released_joins():
            commit(batch, batch_id)

    return run


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed revisions table: one row per revision id, all nine columns."""
    return spark.read.schema(LANDED_DDL).parquet(target).drop("batch_id")


def landed_stream(spark: SparkSession, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of the landed revisions table as a stream."""
    reader = spark.readStream.schema(LANDED_DDL).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(target)


def _start(df: DataFrame, checkpoint: str, commit, mode: str, available_now: bool) -> StreamingQuery:
    """Start a job whose state has a partition for each core, or fewer if shuffles have fewer.

    Every partition of the state writes files in every micro-batch, however
    little changed. A restarted job keeps the number and the kind of store that
    it began with.
    """
    spark = df.sparkSession
    outside = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", SHUFFLE_PARTITIONS)}
    settings = outside | {SIZED_CACHES: "true"}
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_releasing(commit, settings))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    partitions = min(int(outside[SHUFFLE_PARTITIONS]), spark.sparkContext.defaultParallelism)
    with _configured(spark, STATE_STORE | {SHUFFLE_PARTITIONS: str(partitions)}):
        return writer.start()


def hourly_edit_counts(revisions: DataFrame) -> DataFrame:
    """Edits per UTC hour of event time and registration flag, late rows included."""
    return (
        revisions.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour"), is_registered("username").alias("is_registered"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window")["start"].alias("window_start"),
            F.col("window")["end"].alias("window_end"),
            "is_registered",
            "n",
        )
    )


def maintain_hourly_counts(revisions: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly edit counts current; each batch upserts the windows it changed."""
    return _start(
        hourly_edit_counts(revisions),
        checkpoint,
        lambda batch, batch_id: write_batch(batch, batch_id, out),
        "update",
        available_now,
    )


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(spark.read.parquet(out), ["window_start", "is_registered"])


def page_latest(revisions: DataFrame) -> DataFrame:
    """Per page: revision count and the latest timed revision (by time, then id)."""
    latest = F.max(
        F.when(
            F.col("ts").isNotNull(),
            F.struct("ts", "revision_id", contributor_name("username", "ip").alias("contributor")),
        )
    )
    return revisions.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"), latest.alias("_latest")
    ).select(
        "page_id",
        "n_revisions",
        F.col("_latest")["revision_id"].alias("revision_id"),
        F.col("_latest")["ts"].alias("ts"),
        F.col("_latest")["contributor"].alias("contributor"),
    )


def maintain_page_latest(revisions: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert one row per page, keyed by page id, as revisions stream in."""
    return _start(
        page_latest(revisions),
        checkpoint,
        lambda batch, batch_id: write_batch(batch, batch_id, out),
        "update",
        available_now,
    )


def read_page_latest(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(spark.read.parquet(out), ["page_id"])


def _feed_scoring_rows(revisions: DataFrame) -> DataFrame:
    return revisions.where(F.col("ns") == 0).select(
        "revision_id",
        "page_id",
        contributor_name("username", "ip").alias("contributor"),
        is_registered("username").alias("is_registered"),
        epoch_seconds("ts").alias("start_s"),
    )


def feed_lifetimes(revisions: DataFrame, snapshot_s: int = FEED_SNAPSHOT_S) -> DataFrame:
    """Lifetimes of article revisions of the feed (namespace 0), as a batch."""
    return match_successor(_feed_scoring_rows(revisions)).withColumn(
        "live_seconds", live_seconds("start_s", "end_s", snapshot_s)
    )


PROCESSED_DDL = "revision_id BIGINT, page_id BIGINT, contributor STRING, is_registered BOOLEAN, start_s BIGINT"
LIFETIME_DDL = (
    "revision_id BIGINT, page_id BIGINT, contributor STRING, is_registered BOOLEAN, "
    "start_s BIGINT, end_s BIGINT, live_seconds BIGINT, batch_id BIGINT"
)
DELTA_DDL = "contributor STRING, is_registered BOOLEAN, d_sum BIGINT, d_count BIGINT, batch_id BIGINT"

def maintain_lifetimes(
    revisions: DataFrame,
    out: str,
    checkpoint: str,
    snapshot_s: int = FEED_SNAPSHOT_S,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every article revision's lifetime current as successors arrive.

    A new revision changes its own lifetime and its predecessor's. For each
    page a micro-batch touches, only the tail from the predecessor of its
    earliest new revision onward is recomputed: the old lifetimes of that
    tail come from a window over the revisions processed before, the new
    ones from a window that includes the new revisions. New lifetimes are
    upserted by revision id, and the differences (new minus old) are
    appended per contributor, so scores are a sum of differences. Late rows
    touch only the recent tail of a page, never its whole history, and only
    the history buckets of the pages in the micro-batch are read.
    """
    processed_path = f"{out.rstrip('/')}_processed"
    deltas_path = f"{out.rstrip('/')}_deltas"

    def lifetimes_of(rows: DataFrame) -> DataFrame:
        return match_successor(rows).withColumn("live_seconds", live_seconds("start_s", "end_s", snapshot_s))

    def commit(batch: DataFrame, batch_id: int) -> None:
        new = _feed_scoring_rows(batch).cache()
        firsts = new.groupBy("page_id").agg(F.min(order_key()).alias("_k_min"))
        touched = read_history(firsts, batch_id, processed_path, PROCESSED_DDL, "page_id").withColumn("_k", order_key())
        preds = (
            touched.where(F.col("_k") < F.col("_k_min"))
            .groupBy("page_id")
            .agg(F.max("_k").alias("_k_pred"))
        )
        tail = (
            join_checked(touched, preds, "page_id", "left")
            .where(F.col("_k") >= F.coalesce(F.col("_k_pred"), F.col("_k_min")))
            .select("revision_id", "page_id", "contributor", "is_registered", "start_s")
            .cache()
        )
        old = lifetimes_of(tail)
        current = lifetimes_of(tail.unionByName(new)).select(
            "revision_id", "page_id", "contributor", "is_registered", "start_s", "end_s", "live_seconds"
        )
        write_batch(current, batch_id, out)
        signed = current.select(
            "contributor", "is_registered", "live_seconds", F.lit(1).alias("_sign")
        ).unionByName(old.select("contributor", "is_registered", "live_seconds", F.lit(-1).alias("_sign")))
        deltas = signed.groupBy("contributor", "is_registered").agg(
            F.sum(F.col("live_seconds") * F.col("_sign")).cast("long").alias("d_sum"),
            F.sum(F.when(F.col("live_seconds").isNotNull(), F.col("_sign")).otherwise(0)).cast("long").alias("d_count"),
        )
        write_batch(deltas, batch_id, deltas_path)
        write_history(new, batch_id, processed_path, "page_id")
        tail.unpersist()
        new.unpersist()

    return _start(revisions, checkpoint, commit, "append", available_now)


def read_lifetimes(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(spark.read.schema(LIFETIME_DDL).parquet(out), ["revision_id"])


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """Contributor scores as the sum of all lifetime differences written so far.

    Names pool both flags, and each name gets one row per flag it was used
    with, as in batch scoring.
    """
    deltas = spark.read.schema(DELTA_DDL).parquet(f"{out.rstrip('/')}_deltas")
    pooled = deltas.groupBy("contributor").agg(
        F.sum("d_sum").cast("long").alias("score_sum"),
        F.sum("d_count").cast("long").alias("score_count"),
    )
    flags = deltas.select("contributor", "is_registered").distinct()
    joined = flags.join(pooled, flags["contributor"].eqNullSafe(pooled["contributor"])).select(
        flags["contributor"], "score_sum", "score_count", "is_registered"
    )
    return joined.select(
        "contributor",
        F.when(F.col("score_count") > 0, F.col("score_sum")).alias("score_sum"),
        (F.col("score_sum").cast("double") / F.nullif(F.col("score_count"), F.lit(0))).alias("score_avg"),
        "score_count",
        "is_registered",
    )


def maintain_edit_scores(revisions: DataFrame, scores: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each new article edit with its contributor's stored mean lifetime and count.

    ``scores`` is the stored score table, which may hold a row per
    registration flag of a name. Only the names of a micro-batch are looked
    up. The NULL name pools unrelated contributors and gets no scores.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        edits = batch.where(F.col("ns") == 0).select("revision_id", "page_id", "ts", contributor_name("username", "ip").alias("contributor"))
        names = edits.where(F.col("contributor").isNotNull()).select("contributor").distinct()
        known = join_checked(scores, names, "contributor", "left_semi").groupBy("contributor").agg(
            F.max("score_avg").alias("score_avg"), F.max("score_count").alias("score_count")
        )
        write_batch(join_checked(edits, known, "contributor", "left"), batch_id, out)

    return _start(revisions, checkpoint, commit, "append", available_now)


EDIT_SCORE_DDL = (
    "revision_id BIGINT, page_id BIGINT, ts TIMESTAMP, contributor STRING, "
    "score_avg DOUBLE, score_count BIGINT, batch_id BIGINT"
)


def read_edit_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EDIT_SCORE_DDL).parquet(out).drop("batch_id")


SESSION_DDL = (
    "contributor STRING, session_start TIMESTAMP, session_end TIMESTAMP, n_edits BIGINT, n_pages BIGINT, batch_id BIGINT"
)


def maintain_edit_sessions(
    revisions: DataFrame,
    out: str,
    checkpoint: str,
    gap_s: int = SESSION_GAP_S,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every contributor's editing sessions current as revisions stream in.

    A micro-batch reads the added-up history of its contributors only. It
    writes the sessions that it extends, joins or opens, and for each session
    start that is one no longer a row without counts, which withdraws it.
    """
    cells_path = f"{out.rstrip('/')}_cells"

    def commit(batch: DataFrame, batch_id: int) -> None:
        edits = batch.select(contributor_name("username", "ip").alias("contributor"), "page_id", "ts")
        new = session_cells(edits, gap_s).persist()
        old = read_history(new.select("contributor").distinct(), batch_id, cells_path, CELL_DDL, "contributor").persist()
        write_batch(session_changes(old, new, gap_s), batch_id, out)
        write_history(new, batch_id, cells_path, "contributor")
        for held in (old, new):
            held.unpersist()

    return _start(revisions, checkpoint, commit, "append", available_now)


def read_edit_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Sessions as they stand after the last micro-batch."""
    written = spark.read.schema(SESSION_DDL).parquet(out)
    return latest_versions(written, ["contributor", "session_start"]).where(F.col("n_edits").isNotNull())


SEEN_DDL = "revision_id BIGINT, batch_id BIGINT"
QUARANTINE_DDL = "revision_id BIGINT, arrived_at TIMESTAMP, reason STRING, batch_id BIGINT"


def quarantine_feed(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Set feed rows aside as they stream in: redeliveries and unusable rows.

    Within a micro-batch the kept copy of a revision is the minimum of
    (arrival, scan position), an aggregate rather than a window. A revision
    already seen in an earlier batch has every row of this batch redelivered;
    seen revision ids are kept in a side table written with each batch, and
    the batch's ids are broadcast against it, so it is scanned but never
    shuffled. Rows without a time or a contributor are flagged as they are.
    """
    spark = feed.sparkSession
    seen_path = f"{out.rstrip('/')}_seen"

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row", F.monotonically_increasing_id()).cache()
        ids = rows.select("revision_id").distinct()
        seen = read_batches_or_empty(spark, seen_path, SEEN_DDL).where(F.col("batch_id") < batch_id)
        earlier = join_checked(seen.select("revision_id"), ids, "revision_id", "left_semi").distinct()
        kept = (
            rows.join(earlier, "revision_id", "left_anti")
            .groupBy("revision_id")
            .agg(F.min(F.struct("arrived_at", "_row"))["_row"].alias("_kept_row"))
        )
        marked = rows.join(kept, "revision_id", "left")
        redelivered = marked.where(
            F.col("_kept_row").isNull() | (F.col("_row") != F.col("_kept_row"))
        ).select("revision_id", "arrived_at", F.lit("redelivered").alias("reason"))
        unusable = rows.select(
            "revision_id",
            "arrived_at",
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("ts").isNull(), F.lit("no_timestamp")),
                        F.when(
                            (F.col("username").isNull() | (F.length("username") == 0)) & F.col("ip").isNull(),
                            F.lit("no_contributor"),
                        ),
                    )
                )
            ).alias("reason"),
        )
        write_batch(redelivered.unionByName(unusable), batch_id, out)
        write_batch(kept.select("revision_id"), batch_id, seen_path)
        rows.unpersist()

    return _start(feed, checkpoint, commit, "append", available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_DDL).parquet(out).drop("batch_id")
