"""Laws the results must obey, and checks on the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from revlife.operators import reports, revisions, scores, successors
from revlife.plans import warehouse
from revlife.schemas import DEFAULT_SNAPSHOT_S


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def arts(spark, folder):
    return revisions.article_revisions(warehouse.stored_pages(spark, folder)).cache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunked_hot_pages_match_single_window(arts):
    plain = successors.match_successor(arts, with_next_id=True)
    chunked = successors.match_successor(arts, max_group_rows=50, with_next_id=True)
    cols = ["page_id", "revision_id", "start_s", "end_s", "next_id", "contributor"]
    a, b = plain.select(*cols), chunked.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunking_really_splits_hot_pages(arts):
    hot = successors._hot_pages(arts.withColumn("_k", successors.order_key()), ["page_id"], 50)
    assert hot.where(F.size("_bounds") > 1).count() > 0


def test_page_lifetimes_sum_to_snapshot_minus_first_start(spark, folder):
    summary = warehouse.page_lifetime_summary(spark, folder)
    bad = summary.where(
        F.col("first_start_s").isNotNull()
        & (F.col("sum_live_seconds") != F.lit(DEFAULT_SNAPSHOT_S) - F.col("first_start_s"))
    )
    assert bad.count() == 0


def test_histogram_counts_sum_to_scored_rows(spark, folder):
    rows = warehouse._score_rows(spark, folder)
    for metric, column in [("Sum", "score_sum"), ("Avg", "score_avg"), ("Count", "score_count")]:
        hist = reports.score_histogram(rows, metric, 20)
        assert hist.agg(F.sum("n")).first()[0] == rows.where(F.col(column).isNotNull()).count()
        assert hist.agg(F.max("bin")).first()[0] <= 19


def test_results_do_not_depend_on_partitioning(spark, arts):
    base = scores.contributor_scores(revisions.revision_lifetimes(arts))
    shuffled = scores.contributor_scores(revisions.revision_lifetimes(arts.repartition(3, "contributor")))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_split_scores_equal_pooled_for_single_flag_names(spark, folder):
    pooled = warehouse._score_rows(spark, folder)
    split = warehouse.contributor_scores_split(spark, folder)
    dual = warehouse.dual_flag_contributors(spark, folder).select("contributor")
    a = pooled.join(dual, "contributor", "left_anti")
    b = split.join(dual, "contributor", "left_anti")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scoring_scan_skips_text_and_pushes_namespace(spark, folder):
    plan = _plan(warehouse._score_rows(spark, folder))  # before it is stored
    scan_lines = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan_lines
    assert all("text:string" not in line for line in scan_lines)
    assert "EqualTo(ns,0)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scores_use_partial_aggregation(spark, folder):
    plan = warehouse._score_rows(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan
    physical = _plan(warehouse._score_rows(spark, folder))
    assert "partial_sum" in physical or "HashAggregate" in physical


def test_count_revisions_matches_explode(spark, folder):
    pages = warehouse.stored_pages(spark, folder)
    exploded = revisions.explode_revisions(revisions.filter_namespace(pages)).count()
    assert revisions.count_revisions(pages).first().n == exploded
    assert revisions.approx_revision_count(pages).first().n == exploded


def test_approximations_are_close(spark, folder):
    exact = revisions.with_scoring_columns(
        revisions.explode_revisions(revisions.filter_namespace(warehouse.stored_pages(spark, folder)))
    ).where(F.col("contributor").isNotNull()).select("contributor").distinct().count()
    approx = warehouse.approx_contributor_count(spark, folder).first().n
    assert abs(approx - exact) <= 0.05 * exact
    sampled = revisions.approx_revision_count(warehouse.stored_pages(spark, folder), sample_fraction=0.5).first().n
    assert sampled > 0


def test_quantiles_are_within_rank_error(spark, folder):
    lifetimes = warehouse._lifetimes(spark, folder)
    q = {r.is_registered: r for r in reports.approx_lifetime_quantiles(lifetimes).collect()}
    for flag, row in q.items():
        vals = sorted(r.live_seconds for r in lifetimes.where(F.col("is_registered") == flag)
                      .where(F.col("live_seconds").isNotNull()).select("live_seconds").collect())
        n = len(vals)
        for p, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lo_rank = sum(v < got for v in vals)
            hi_rank = sum(v <= got for v in vals)
            assert lo_rank - 0.01 * n - 1 <= p * n <= hi_rank + 0.01 * n + 1


def test_lineage_matches_walking_parents(spark, folder, arts):
    got = {(r.page_id, r.revision_id): (r.root_id, r.depth) for r in warehouse.revision_lineage(spark, folder).collect()}
    nodes = {}
    for r in arts.where(F.col("revision_id").isNotNull()).select("page_id", "revision_id", "parent_id").distinct().collect():
        key = (r.page_id, r.revision_id)
        parents = nodes.setdefault(key, [])
        if r.parent_id is not None:
            parents.append(r.parent_id)
    for (page, rev) in nodes:
        seen, cur, depth = set(), rev, 0
        while True:
            if cur in seen:
                expect = (None, None)
                break
            seen.add(cur)
            ps = nodes[(page, cur)]
            parent = min(ps) if ps else None
            if parent is None or (page, parent) not in nodes:
                expect = (cur, depth)
                break
            cur, depth = parent, depth + 1
        assert got[(page, rev)] == expect, (page, rev)


def test_flag_bad_actors_marks_short_lived(spark, folder):
    flagged = warehouse.flag_bad_actors(spark, folder)
    rows = flagged.where(F.col("is_bad_actor")).collect()
    assert rows and all(r.score_count >= 3 and r.score_avg <= r.threshold_avg for r in rows)


def _plain_successor(df):
    from pyspark.sql import Window

    w = Window.partitionBy("page_id").orderBy(F.col("start_s").asc_nulls_first(), F.col("revision_id").asc_nulls_first())
    return df.withColumn("end_s", F.lead("start_s").over(w)).withColumn("next_id", F.lead("revision_id").over(w))


def test_hot_copy_group_is_collapsed_and_restored(spark):
    # One revision stored 3,000 times on a page of otherwise ordinary rows,
    # plus a tie group with a NULL start; names are made up for the test.
    rows = [(1, 100 + i, 1000 + 10 * i, "u%d" % (i % 7), None) for i in range(200)]
    rows += [(1, 5000, 1500, "hot", None)] * 3000
    rows += [(2, 7, None, "n", "198.51.100.9")] * 40 + [(2, 8, 5, "m", None)]
    df = spark.createDataFrame(rows, "page_id long, revision_id long, start_s long, username string, ip string")
    got = successors.match_successor(df, max_group_rows=100, with_next_id=True)
    want = _plain_successor(df)
    cols = ["page_id", "revision_id", "start_s", "username", "ip", "end_s", "next_id"]
    assert got.count() == df.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    hot = successors._hot_pages(df.withColumn("_k", successors.order_key()), ["page_id"], 100)
    assert hot.where(F.size("_hot_keys") >= 1).count() >= 1
