"""Dump reading: damaged input, compression, split sizes and odd values.

All page text, names and addresses here are made up for the tests.
"""

import bz2
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from revlife.operators import revisions
from revlife.sources import dumps
from tests.fixtures import GOLDEN_DUMP, write_text


def _dir(workdir, name):
    d = os.path.join(workdir, name)
    os.makedirs(d)
    return d


def test_cut_off_dump(spark, workdir):
    cut = GOLDEN_DUMP[: GOLDEN_DUMP.index("<revision><id>703</id>")]
    d = _dir(workdir, "cut")
    write_text(os.path.join(d, "cut.xml"), cut)
    pages = dumps.split_pages(spark, d).collect()
    assert len(pages) == 6
    counts = dumps.count_dump_pages(spark, d).first()
    assert (counts.n, counts.n_incomplete) == (6, 1)
    flat = dumps.dump_revisions_flat(spark, d)
    assert flat.where(F.col("page_id") == 7).count() == 0
    assert flat.count() == 11


def test_compressed_dumps_give_the_same_pages(spark, workdir):
    d = _dir(workdir, "comp")
    with gzip.open(os.path.join(d, "a.xml.gz"), "wt", encoding="utf-8") as f:
        f.write(GOLDEN_DUMP)
    with bz2.open(os.path.join(d, "b.xml.bz2"), "wt", encoding="utf-8") as f:
        f.write(GOLDEN_DUMP)
    pages = dumps.split_pages(spark, d)
    names = {r.source_file: r.n for r in pages.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert names == {"a.xml": 7, "b.xml": 7}


def test_many_splits_keep_file_order(spark, workdir):
    d = _dir(workdir, "big")
    head, rest = GOLDEN_DUMP.split("  <page>", 1)
    body = "  <page>" + rest.rsplit("</mediawiki>", 1)[0]
    write_text(os.path.join(d, "big.xml"), head + body * 1500 + "</mediawiki>\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        raw = spark.read.option("lineSep", "<page>").text(d)
        assert raw.rdd.getNumPartitions() > 1
        numbered = dumps.number_pages(spark, d)
        rows = numbered.select("page_seq", "page_xml").collect()
        assert len(rows) == 10500
        assert sorted(r.page_seq for r in rows) == list(range(1, 10501))
        order = {r.page_seq: r.page_xml for r in rows}
        ids = [int(order[i].split("<id>")[1].split("</id>")[0]) for i in range(1, 15)]
        assert ids == [1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5, 6, 7]
        flat = dumps.dump_revisions_flat(spark, d)
        assert flat.count() == 14 * 1500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


ODD_PAGE = """<mediawiki>
<page><title>  Odd  </title>
<ns>0</ns>
<id>9</id>
<revision><id>3000000000</id><timestamp>bad</timestamp><contributor><username> </username></contributor><text>x</text></revision>
<revision><id>3000000001</id><parentid>3000000000</parentid><timestamp>2020-02-30T00:00:00Z</timestamp><contributor><ip>198.51.100.4</ip></contributor></revision>
<revision><id>3000000002</id><parentid>3000000001</parentid><timestamp>2020-03-01T10:00:00Z</timestamp><contributor><username>Tidy bot </username></contributor></revision>
</page>
</mediawiki>
"""


def test_odd_values(spark, workdir):
    d = _dir(workdir, "odd")
    write_text(os.path.join(d, "odd.xml"), ODD_PAGE)
    page = dumps.read_dump_pages(spark, d).first()
    assert page.title == "  Odd  "
    revs = page.revision
    assert [r.id for r in revs] == [3000000000, 3000000001, 3000000002]
    assert revs[0].timestamp is None and revs[1].timestamp is None and revs[2].timestamp is not None
    assert revs[0].contributor.username == " "
    assert revs[2].contributor.username == "Tidy bot "
    life = revisions.revision_lifetimes(revisions.article_revisions(dumps.read_dump_pages(spark, d)))
    got = {r.revision_id: (r.is_registered, r.live_seconds) for r in life.collect()}
    assert got[3000000000] == (True, None)
    assert got[3000000002][1] is not None
    bad = {r.revision_id: r.raw for r in dumps.dump_bad_timestamps(spark, d).collect()}
    assert bad == {3000000000: "bad", 3000000001: "2020-02-30T00:00:00Z"}


def test_page_text_concatenates_back(spark, workdir):
    d = _dir(workdir, "concat")
    write_text(os.path.join(d, "g.xml"), GOLDEN_DUMP)
    pages = dumps.number_pages(spark, d).orderBy("page_seq").collect()
    joined = "".join(p.page_xml for p in pages)
    expected = "".join(
        "<page>" + part.split("</page>")[0] + "</page>" for part in GOLDEN_DUMP.split("<page>")[1:]
    )
    assert joined == expected


def test_shards_partition_pages(spark, workdir):
    d = _dir(workdir, "shards")
    write_text(os.path.join(d, "g.xml"), GOLDEN_DUMP)
    numbered = dumps.number_pages(spark, d)
    total = sum(dumps.select_shard(numbered, s, 3).count() for s in range(3))
    assert total == numbered.count() == 7


@pytest.mark.parametrize("layout", ["plain", "partitioned"])
def test_page_round_trip(spark, workdir, layout):
    from revlife.sources.pages import read_pages, write_pages

    d = _dir(workdir, f"src-{layout}")
    write_text(os.path.join(d, "g.xml"), GOLDEN_DUMP)
    pages = dumps.read_dump_pages(spark, d)
    out_a, out_b = os.path.join(workdir, f"a-{layout}"), os.path.join(workdir, f"b-{layout}")
    part = "id" if layout == "partitioned" else None
    write_pages(pages, out_a, partition_by=part)
    write_pages(pages, out_b, partition_by=part)
    with pytest.raises(Exception):
        write_pages(pages, out_a)
    back = read_pages(spark, [out_a, out_b])
    assert back.count() == 14
    assert dict(back.schema["id"].jsonValue()) == {"metadata": {}, "name": "id", "nullable": True, "type": "long"}
    expected = pages.select("id", "ns", "title", "revision.id")
    assert back.select("id", "ns", "title", "revision.id").exceptAll(expected.union(expected)).count() == 0


def test_partition_helpers(spark, workdir):
    from revlife.sources.pages import cap_partitions, cluster_pages

    d = _dir(workdir, "parts")
    write_text(os.path.join(d, "g.xml"), GOLDEN_DUMP)
    pages = dumps.read_dump_pages(spark, d)
    clustered = cluster_pages(pages, 3)
    assert clustered.rdd.getNumPartitions() == 3
    per_part = clustered.rdd.mapPartitions(lambda rows: [sorted({r.id for r in rows})]).collect()
    assert sorted(i for part in per_part for i in part) == [1, 2, 3, 4, 5, 6, 7]
    assert cap_partitions(clustered, 2).rdd.getNumPartitions() == 2
    assert cap_partitions(clustered, 5, shuffle=True).rdd.getNumPartitions() == 5


def test_credentials_come_from_the_environment(monkeypatch):
    from revlife.plans.jobs import jdbc_properties

    # Made-up credentials for the test.
    monkeypatch.setenv("REVLIFE_DB_USER", "reader")
    monkeypatch.setenv("REVLIFE_DB_PASSWORD", "not-a-real-secret")
    props = jdbc_properties(driver="org.example.Driver")
    assert props == {"user": "reader", "password": "not-a-real-secret", "driver": "org.example.Driver"}
    monkeypatch.delenv("REVLIFE_DB_PASSWORD")
    assert "password" not in jdbc_properties()


def test_file_of_two_joined_dumps_keeps_every_page(spark, workdir):
    d = _dir(workdir, "joined")
    write_text(os.path.join(d, "two.xml"), ODD_PAGE + ODD_PAGE)
    write_text(os.path.join(d, "none.xml"), "no pages here\n")
    write_text(os.path.join(d, "bare.xml"), "<page><title>T</title><ns>0</ns><id>9</id></page>\n")
    one = _dir(workdir, "one")
    write_text(os.path.join(one, "one.xml"), ODD_PAGE)
    count = lambda read: (read(spark, os.path.join(d, "two.xml")).count(), read(spark, one).count())
    for read in (dumps.split_pages, dumps.read_dump_pages, dumps.dump_revisions_flat):
        both, single = count(read)
        assert both == 2 * single > 0, read.__name__
    counts = {r.source_file: (r.n, r.n_incomplete) for r in dumps.count_dump_pages(spark, d).collect()}
    assert counts["none.xml"] == (0, 0) and counts["bare.xml"] == (1, 0) and counts["two.xml"][1] == 0


def test_damaged_texts(spark, workdir):
    """Made-up revisions: intact texts with entities and outer spaces, a damaged one, and some that are not checked."""

    def revision(number, text, stated, attributes=""):
        return f"<revision><id>{number}</id><contributor><id>9</id></contributor><text{attributes}>{text}</text><sha1>{stated}</sha1></revision>"

    def base36(text):
        number, digits = int(hashlib.sha1(text.encode()).hexdigest(), 16), ""
        while number:
            number, digit = divmod(number, 36)
            digits = "0123456789abcdefghijklmnopqrstuvwxyz"[digit] + digits
        return digits

    good = base36(" é <b> & \n")
    revisions = [
        revision(1, " é &lt;b&gt; &amp; \n", good),
        revision(2, " é &lt;b&gt; &#38; \n", "00" + good.upper()),
        revision(3, " é &lt;b&gt; &amp;", good, ' bytes="12"'),
        revision(4, "x", "not base 36", ' bytes="many"'),
        revision(5, "gone", good, ' deleted="deleted"'),
        revision(6, "unchecked", ""),
        f"<revision><id>7</id><text bytes=\"0\" /><sha1>{base36('')}</sha1></revision>",
        revision(8, "  ", base36("  ")),
    ]
    with open(f"{workdir}/dump.xml", "w") as file:
        file.write(f"<mediawiki><page><title>T</title><ns>0</ns><id>5</id>{''.join(revisions)}</page><page><id>6</id>{revision(9, 'cut', good)}")
    found = dumps.dump_damaged_texts(spark, workdir).orderBy("revision_id").collect()
    assert [tuple(r) for r in found] == [("dump.xml", 5, 3, 12, 9), ("dump.xml", 5, 4, None, 1)]


def test_revisions_do_not_carry_their_whole_page(spark, workdir):
    path = os.path.join(workdir, "one.xml")
    write_text(path, GOLDEN_DUMP)
    for find in (dumps.dump_bad_timestamps, dumps.dump_damaged_texts):
        plan = find(spark, path)._jdf.queryExecution().optimizedPlan().toString()
        above, taken_apart, _ = plan.partition("Generate explode")
        assert taken_apart and "page_xml" not in above
