"""Streaming jobs: redeliveries, late rows, restarts and landing files.

Feed rows are made up for the tests.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from revlife.operators.scores import contributor_scores
from revlife.operators.sessions import session_cells, session_changes
from revlife.schemas import FEED_SCHEMA
from revlife.streaming import feed as feeds
from revlife.streaming import dumps as dump_streams
from revlife.streaming.tables import read_history, write_history
from tests.fixtures import GOLDEN_DUMP, write_text

T0 = dt.datetime(2020, 9, 1, 12, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# (revision_id, page_id, ns, title, parent_id, ts, username, ip, arrived_at)
SLICES = [
    [
        (1, 10, 0, "P", None, _t(0), "Ann", None, _t(1)),
        (2, 10, 0, "P", 1, _t(30), None, "198.51.100.1", _t(31)),
        (2, 10, 0, "P", 1, _t(30), None, "198.51.100.1", _t(31)),
        (3, 11, 0, "Q", None, _t(40), "Bob", None, _t(41)),
    ],
    [
        (2, 10, 0, "P", 1, _t(30), None, "198.51.100.1", _t(300)),
        (4, 10, 0, "P", 2, _t(10), "Cy", None, _t(301)),
        (5, 11, 0, "Q", 3, None, "", None, _t(302)),
    ],
    [
        (6, 12, 1, "Talk:R", None, _t(50), "Ann", None, _t(900)),
        (4, 10, 0, "P", 2, _t(10), "Cy", None, _t(901)),
        (7, 10, 0, "P", 2, _t(90), "Ann", None, _t(902)),
    ],
]


def _write_slices(spark, folder, slices):
    for rows in slices:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_landing_keeps_each_revision_once_across_restarts(spark, workdir):
    source, target, ckpt = (os.path.join(workdir, n) for n in ("src", "landed", "ckpt"))
    _write_slices(spark, source, SLICES[:2])
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    first = feeds.read_landed(spark, target).count()
    assert first == 5
    _write_slices(spark, source, SLICES[2:])
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    landed = {r.revision_id: r for r in feeds.read_landed(spark, target).collect()}
    assert sorted(landed) == [1, 2, 3, 4, 5, 6, 7]
    assert landed[2].arrived_at == _t(31)
    assert landed[4].arrived_at == _t(301)


def test_state_has_a_partition_for_each_core(spark, workdir):
    source, ckpt = os.path.join(workdir, "src"), os.path.join(workdir, "ckpt")
    _write_slices(spark, source, SLICES[:1])
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        feeds.land_feed(feeds.read_feed_stream(spark, source), os.path.join(workdir, "landed"), ckpt).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    state = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(state) == spark.sparkContext.defaultParallelism < 40


def test_landing_keeps_its_state_on_disk_and_writes_revisions_once(spark, workdir):
    source, target, ckpt = (os.path.join(workdir, n) for n in ("src", "landed", "ckpt"))
    _write_slices(spark, source, SLICES)
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    state = os.listdir(os.path.join(ckpt, "state", "0", "0"))
    assert any(name.endswith(".zip") for name in state) and not any(name.endswith(".delta") for name in state)
    copies = [name for name in os.listdir(workdir) if name.startswith("landed")]
    assert sorted(copies) == ["landed", "landed_progress"]


def test_downstream_jobs_follow_late_rows(spark, workdir):
    source, target = os.path.join(workdir, "src"), os.path.join(workdir, "landed")
    _write_slices(spark, source, SLICES)
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, os.path.join(workdir, "c1")).awaitTermination()

    lifetimes_out = os.path.join(workdir, "lifetimes")
    feeds.maintain_lifetimes(
        feeds.landed_stream(spark, target, 1), lifetimes_out, os.path.join(workdir, "c2")
    ).awaitTermination()
    life = {r.revision_id: r for r in feeds.read_lifetimes(spark, lifetimes_out).collect()}
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    # Page 10 in time order: 1 (0 min), 4 (10), 2 (30), 7 (90).
    assert life[1].end_s == start + 600
    assert life[4].end_s == start + 1800
    assert life[2].end_s == start + 5400
    assert life[7].end_s is None and life[7].live_seconds == feeds.FEED_SNAPSHOT_S - (start + 5400)
    assert life[5].live_seconds is None
    assert 6 not in life

    batch = feeds.feed_lifetimes(feeds.read_landed(spark, target))
    expected = batch.select("revision_id", "end_s", "live_seconds")
    got = feeds.read_lifetimes(spark, lifetimes_out).select("revision_id", "end_s", "live_seconds")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    batch_scores = contributor_scores(batch)
    streamed = feeds.read_scores(spark, lifetimes_out)
    assert streamed.exceptAll(batch_scores).count() == 0 and batch_scores.exceptAll(streamed).count() == 0
    scores = {(r.contributor, r.is_registered): r for r in streamed.collect()}
    assert scores[("Ann", True)].score_count == 2
    assert scores[(None, False)].score_count == 0 and scores[(None, False)].score_avg is None

    hourly_out = os.path.join(workdir, "hourly")
    feeds.maintain_hourly_counts(feeds.landed_stream(spark, target, 1), hourly_out, os.path.join(workdir, "c3")).awaitTermination()
    hourly = {(r.window_start, r.is_registered): r.n for r in feeds.read_hourly_counts(spark, hourly_out).collect()}
    assert hourly[(T0, True)] == 4 and hourly[(T0, False)] == 1
    assert hourly[(T0 + dt.timedelta(hours=1), True)] == 1

    latest_out = os.path.join(workdir, "latest")
    feeds.maintain_page_latest(feeds.landed_stream(spark, target, 1), latest_out, os.path.join(workdir, "c4")).awaitTermination()
    latest = {r.page_id: r for r in feeds.read_page_latest(spark, latest_out).collect()}
    assert latest[10].n_revisions == 4 and latest[10].revision_id == 7 and latest[10].contributor == "Ann"
    assert latest[11].revision_id == 3


def test_dump_files_are_ingested_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    write_text(os.path.join(landing, "one.xml"), GOLDEN_DUMP)
    out, counts, ckpt = (os.path.join(workdir, n) for n in ("pages", "counts", "ckpt"))
    dump_streams.ingest_dump_stream(dump_streams.dump_file_stream(spark, landing), out, counts, ckpt).awaitTermination()
    write_text(os.path.join(landing, "two.xml"), GOLDEN_DUMP[: GOLDEN_DUMP.index("<revision><id>703</id>")])
    dump_streams.ingest_dump_stream(dump_streams.dump_file_stream(spark, landing), out, counts, ckpt).awaitTermination()
    pages = spark.read.parquet(out)
    assert pages.count() == 13
    per_file = {r.source_file: (r.n, r.n_incomplete) for r in spark.read.parquet(counts).collect()}
    assert per_file == {"one.xml": (7, 0), "two.xml": (6, 1)}


def test_quarantine_stream_matches_batch_rules(spark, workdir):
    from revlife.operators.quality import feed_quarantine

    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "quarantine", "ckpt"))
    _write_slices(spark, source, SLICES[:2])
    feeds.quarantine_feed(feeds.read_feed_stream(spark, source), out, ckpt).awaitTermination()
    _write_slices(spark, source, SLICES[2:])
    feeds.quarantine_feed(feeds.read_feed_stream(spark, source), out, ckpt).awaitTermination()
    got = feeds.read_quarantine(spark, out)
    want = feed_quarantine(spark.read.schema(FEED_SCHEMA).parquet(source))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    reasons = sorted((r.revision_id, r.reason) for r in got.collect())
    assert reasons == [
        (2, "redelivered"), (2, "redelivered"), (4, "redelivered"), (5, "no_contributor"), (5, "no_timestamp"),
    ]


def test_landing_survives_out_of_order_files(spark, workdir):
    source, target, ckpt = (os.path.join(workdir, n) for n in ("src", "landed", "ckpt"))
    _write_slices(spark, source, [SLICES[2]])
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    _write_slices(spark, source, SLICES[:2])
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    landed = feeds.read_landed(spark, target)
    ids = sorted(r.revision_id for r in landed.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_dump_file_landing_twice_is_read_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    write_text(os.path.join(landing, "one.xml"), GOLDEN_DUMP)
    out, counts, ckpt = (os.path.join(workdir, n) for n in ("pages", "counts", "ckpt"))
    dump_streams.ingest_dump_stream(dump_streams.dump_file_stream(spark, landing), out, counts, ckpt).awaitTermination()
    write_text(os.path.join(landing, "one.xml"), GOLDEN_DUMP)
    dump_streams.ingest_dump_stream(dump_streams.dump_file_stream(spark, landing), out, counts, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 7


def test_replayed_landing_batch_is_not_read_again(spark, workdir, monkeypatch):
    """Landing stops between its two writes; the jobs that follow it run before it resumes."""
    source, target, ckpt = (os.path.join(workdir, n) for n in ("src", "landed", "ckpt"))
    _write_slices(spark, source, SLICES)
    write = feeds.write_batch

    def stop(df, batch_id, path):
        if path == feeds._progress_path(target) and batch_id == 1:
            raise RuntimeError("stopped for the test")
        write(df, batch_id, path)

    def follow():
        for name, job in (("latest", feeds.maintain_page_latest), ("hourly", feeds.maintain_hourly_counts), ("life", feeds.maintain_lifetimes)):
            job(feeds.landed_stream(spark, target), os.path.join(workdir, name), os.path.join(workdir, f"{name}-ckpt")).awaitTermination()

    monkeypatch.setattr(feeds, "write_batch", stop)
    with pytest.raises(StreamingQueryException):
        feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    monkeypatch.setattr(feeds, "write_batch", write)
    follow()
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    follow()

    landed = feeds.read_landed(spark, target)
    assert sorted(r.revision_id for r in landed.collect()) == [1, 2, 3, 4, 5, 6, 7]
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert same(feeds.read_page_latest(spark, os.path.join(workdir, "latest")), feeds.page_latest(landed))
    assert same(feeds.read_hourly_counts(spark, os.path.join(workdir, "hourly")), feeds.hourly_edit_counts(landed))
    wanted = contributor_scores(feeds.feed_lifetimes(landed))
    assert same(feeds.read_scores(spark, os.path.join(workdir, "life")), wanted)


def test_old_feed_files_land(spark, workdir):
    source, target, ckpt = (os.path.join(workdir, n) for n in ("src", "landed", "ckpt"))
    _write_slices(spark, source, SLICES[:1])
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    before = set(os.listdir(source))
    _write_slices(spark, source, SLICES[1:])
    for name in set(os.listdir(source)) - before:
        os.utime(os.path.join(source, name), (time.time() - 10 * 86400,) * 2)
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, ckpt).awaitTermination()
    assert feeds.read_landed(spark, target).count() == 7


def test_sessions_grow_and_join_with_late_rows(spark, workdir):
    """Made-up edits: the second batch joins two sessions, extends one backwards and leaves one alone."""
    row = lambda i, page, at, name: (i, page, 0, "P", None, _t(at), name, None, _t(at))
    first = [row(1, 1, 0, "Ann"), row(2, 2, 100, "Ann"), row(3, 1, 500, "Ann"), row(4, 1, 60, "Bo"), row(5, 1, 9, "Cy")]
    late = [row(6, 2, 50, "Ann"), row(7, None, 30, "Bo"), row(8, 3, 560, "Ann"), (9, 1, 0, "P", None, None, "Ann", None, _t(1)), row(10, 1, 5, None)]
    target, out, ckpt = (os.path.join(workdir, n) for n in ("landed", "sessions", "ckpt"))
    for rows in (first, late):
        _write_slices(spark, target, [rows])
        feeds.maintain_edit_sessions(feeds.landed_stream(spark, target), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in feeds.read_edit_sessions(spark, out).collect())
    assert got == [
        ("Ann", _t(0), _t(100), 3, 2), ("Ann", _t(500), _t(560), 2, 2), ("Bo", _t(30), _t(60), 2, 1), ("Cy", _t(9), _t(9), 1, 1),
    ]


def test_session_changes_name_only_what_new_edits_touch(spark):
    """Made-up edits: one joins two of Ann's sessions, her third and Bo's stay as they are."""
    edits = lambda rows: session_cells(spark.createDataFrame(rows, "contributor STRING, page_id BIGINT, ts TIMESTAMP"))
    old = edits([("Ann", 1, _t(0)), ("Ann", 2, _t(100)), ("Ann", 1, _t(500)), ("Bo", 1, _t(60))])
    changes = session_changes(old, edits([("Ann", 2, _t(50))]))
    assert sorted(tuple(r) for r in changes.collect()) == [("Ann", _t(0), _t(100), 3, 2), ("Ann", _t(100), None, None, None)]


def test_history_opens_only_buckets_of_the_keys(spark, workdir):
    """Files of all other buckets are damaged on purpose: opening one would fail."""
    path = os.path.join(workdir, "history")
    for batch_id in (0, 1):
        write_history(spark.range(100).selectExpr("id AS page_id", f"{batch_id} AS n"), batch_id, path, "page_id")
    few = spark.createDataFrame([(7,), (8,)], "page_id bigint")
    stored = spark.read.parquet(path).join(few, "page_id")
    own = {f"bucket={r.bucket}" for r in stored.select("bucket").distinct().collect()}
    damaged = 0
    for place, _, names in os.walk(path):
        if "bucket=" in place and not own & set(place.split(os.sep)):
            for name in names:
                if name.endswith(".parquet"):
                    write_text(os.path.join(place, name), "damaged")
                    os.unlink(os.path.join(place, f".{name}.crc"))
                    damaged += 1
    assert damaged > 50
    past = read_history(few, 2, path, "page_id BIGINT, n INT", "page_id")
    assert sorted(tuple(r) for r in past.collect()) == [(7, 0), (7, 1), (8, 0), (8, 1)]
    assert read_history(few, 1, path, "page_id BIGINT, n INT", "page_id").count() == 2


def test_micro_batches_write_as_many_files_as_their_rows_need(spark, workdir):
    source, target, out = (os.path.join(workdir, n) for n in ("src", "landed", "latest"))
    _write_slices(spark, source, SLICES)
    feeds.land_feed(feeds.read_feed_stream(spark, source), target, os.path.join(workdir, "c1")).awaitTermination()
    feeds.maintain_page_latest(feeds.landed_stream(spark, target), out, os.path.join(workdir, "c2")).awaitTermination()
    for path, batches in ((target, 3), (out, 1)):
        written = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
        assert len(written) == batches


def test_cached_frames_of_a_micro_batch_are_sized_by_their_rows(spark, workdir):
    spark.range(100).withColumnRenamed("id", "revision_id").write.parquet(f"{workdir}/in")
    source = spark.readStream.schema("revision_id BIGINT").parquet(f"{workdir}/in")
    partitions, usual = [], spark.conf.get(feeds.SHUFFLE_PARTITIONS)

    def commit(batch, batch_id):
        counted = batch.groupBy("revision_id").count().cache()
        assert counted.count() == 100
        partitions.append(counted.rdd.getNumPartitions())
        counted.unpersist()

    spark.conf.set(feeds.SHUFFLE_PARTITIONS, "40")
    try:
        feeds._start(source, f"{workdir}/checkpoint", commit, "append", True).awaitTermination()
    finally:
        spark.conf.set(feeds.SHUFFLE_PARTITIONS, usual)
    assert partitions and max(partitions) < 40
