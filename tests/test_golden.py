"""Known results on a seven-page dump: parsing, lifetimes, scores, joins, reports."""

import os

import pytest

from revlife.operators import reports, revisions, scores, successors
from revlife.sources import dumps
from tests.fixtures import (
    GOLDEN_DUMP,
    GOLDEN_HISTOGRAM,
    GOLDEN_LIFETIMES,
    GOLDEN_PARENT_PAIRS,
    GOLDEN_SCORES,
    write_text,
)


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    write_text(os.path.join(d, "golden.xml"), GOLDEN_DUMP)
    return str(d)


@pytest.fixture(scope="module")
def pages(spark, dump_dir):
    return dumps.read_dump_pages(spark, dump_dir, with_text=True).cache()


@pytest.fixture(scope="module")
def lifetimes(pages):
    return revisions.revision_lifetimes(revisions.article_revisions(pages)).cache()


def test_pages_parse(pages):
    rows = {r.id: r for r in pages.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[2].title == "Beta & Gamma"
    assert rows[1].revision[1].text == "a </page> b"
    deleted = rows[2].revision[1]
    assert deleted.id == 203 and deleted.text is None
    assert deleted.contributor.username is None and deleted.contributor.ip is None
    assert rows[5].revision == [] or rows[5].revision is None
    assert rows[6].revision[0].contributor.username == ""
    assert rows[1].revision[0].timestamp is not None


def test_lifetimes(lifetimes):
    got = {r.revision_id: (r.contributor, r.is_registered, r.live_seconds) for r in lifetimes.collect()}
    assert got == GOLDEN_LIFETIMES


def test_scores_in_stored_order(lifetimes):
    rows = [tuple(r) for r in scores.order_scores(scores.contributor_scores(lifetimes)).collect()]
    assert rows == GOLDEN_SCORES


def test_scores_split_by_registration(lifetimes):
    split = scores.contributor_scores(lifetimes, split_by_registration=True)
    got = {(r.contributor, r.is_registered): (r.score_sum, r.score_avg, r.score_count) for r in split.collect()}
    assert got[("192.0.2.7", True)] == (2823, 2823.0, 1)
    assert got[("192.0.2.7", False)] == (58653, 29326.5, 2)


def test_window_scores_equal_group_by(lifetimes):
    annotated = scores.annotate_scores(lifetimes)
    via_window = scores.distinct_scores(annotated)
    via_group = scores.contributor_scores(lifetimes)
    assert via_window.exceptAll(via_group).count() == 0
    assert via_group.exceptAll(via_window).count() == 0


def test_parent_pairs(pages):
    arts = revisions.article_revisions(pages)
    pairs = successors.match_successor_by_parent(arts)
    got = {(r.revision_id, r.child_id, r.end_s - r.start_s) for r in pairs.collect()}
    assert got == GOLDEN_PARENT_PAIRS


def test_histogram(lifetimes):
    hist = reports.score_histogram(scores.contributor_scores(lifetimes), "Sum", bins=4)
    assert {(r.bin, r.is_registered, r.n) for r in hist.collect()} == GOLDEN_HISTOGRAM


def test_lowest_means(lifetimes):
    ranked = scores.rank_contributors(scores.contributor_scores(lifetimes), "Avg", 3, ascending=True)
    assert [r.contributor for r in ranked.orderBy("rank").collect()] == ["Cy", None, "Ada"]


def test_counts(spark, dump_dir, pages):
    assert dumps.count_dump_pages(spark, dump_dir).first().n == 7
    assert revisions.count_articles(pages).first().n == 6
    assert revisions.count_revisions(pages).first().n == 13
    assert scores.count_score_rows(scores.contributor_scores(
        revisions.revision_lifetimes(revisions.article_revisions(pages)))).first().n == 7


def test_unknown_metric_rejected(lifetimes):
    with pytest.raises(ValueError):
        reports.score_rug(scores.contributor_scores(lifetimes), "Median")


def test_equal_scores_fall_in_bin_zero(spark):
    df = spark.createDataFrame([(5, True), (5, False), (None, True)], "score_sum long, is_registered boolean")
    rows = reports.histogram(df, "score_sum", 20).collect()
    assert {(r.bin, r.n) for r in rows} == {(0, 1)} and sum(r.n for r in rows) == 2


def test_no_pages_give_empty_results(spark):
    from revlife.schemas import PAGE_SCHEMA_NO_TEXT

    empty = spark.createDataFrame([], PAGE_SCHEMA_NO_TEXT)
    lifetimes = revisions.revision_lifetimes(revisions.article_revisions(empty))
    out = scores.contributor_scores(lifetimes)
    assert out.count() == 0
    assert out.columns == ["contributor", "score_sum", "score_avg", "score_count", "is_registered"]
    assert revisions.count_revisions(empty).first().n == 0


def test_plain_and_parsed_flat_rows_agree(spark, dump_dir, pages):
    flat = dumps.dump_revisions_flat(spark, dump_dir)
    nested = revisions.explode_revisions(pages)
    assert flat.count() == 14
    assert flat.exceptAll(nested).count() == 0 and nested.exceptAll(flat).count() == 0


def test_page_documents(spark, dump_dir):
    numbered = dumps.number_pages(spark, dump_dir)
    names = [r.page_name for r in numbered.orderBy("page_seq").collect()]
    assert names[0] == "golden.xml_000001" and names[-1] == "golden.xml_000007"
    docs = dumps.page_documents(numbered).collect()
    assert all(d.document.startswith("<mediawiki>\n<page>") for d in docs)
    assert all(d.document.endswith("</page>\n</mediawiki>\n") for d in docs)


def test_per_revision_scores(lifetimes):
    by_rev = {r.revision_id: r for r in scores.with_score_sum(lifetimes).collect()}
    assert by_rev[101].score_sum == 3660 and by_rev[203].score_sum == 1200
    avg = {r.revision_id: r.score_avg for r in scores.with_score_avg(lifetimes).collect()}
    assert avg[602] == -328.5
    cnt = {r.revision_id: r.score_count for r in scores.with_score_count(lifetimes).collect()}
    assert cnt[401] == 3 and cnt[204] == 3


def test_write_page_xml(spark, dump_dir, tmp_path):
    out = str(tmp_path / "docs")
    dumps.write_page_xml(dumps.number_pages(spark, dump_dir), out)
    docs = spark.read.text(out, wholetext=True).collect()
    assert len(docs) == 7
    assert all(d.value.startswith("<mediawiki>\n<page>") and d.value.endswith("</mediawiki>\n") for d in docs)
    reparsed = dumps.read_pages_xml(spark, out)
    assert sorted(r.id for r in reparsed.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_command_line(spark, dump_dir, tmp_path):
    from revlife.__main__ import main

    pages_out = str(tmp_path / "pages")
    assert main(["ingest", "--dumps", dump_dir, "--out", pages_out]) == 0
    assert spark.read.parquet(pages_out).count() == 7
    flat_out = str(tmp_path / "flat")
    assert main(["flat", "--dumps", dump_dir, "--out", flat_out]) == 0
    assert spark.read.parquet(flat_out).count() == 14
