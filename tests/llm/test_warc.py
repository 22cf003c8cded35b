import gzip
from base64 import b32encode
from hashlib import sha1

from revlife.llm import warc

ROWS = [  # made-up pages
    (5, "http://a.example/x y\r\nInjected: 1", "<p>one</p>"), (3, "http://a.example/é", "<p>one</p>"), (9, None, "<p>one</p>"),
    (1, "http://b.example/", None), (2, "http://b.example/2", ""), (-4, "http://c.example", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9),
    (7, "http://d.example", "long é " * 100_000), (8, "http://e.example", "two"),
]


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame([(*r, "x", 1) for r in ROWS] + [(None, "u", "no id", "x", 1)], "page_id bigint, url string, html string, digest string, id int").repartition(3)
    index = warc.write_archives(pages, f"file://{workdir}/archives")
    found = {r.id: r for r in warc.read_records(index).collect()}
    assert len(found) == index.count() == len(ROWS)
    first = {}
    for i, _, html in sorted(ROWS):
        first.setdefault(html or "", i)
    for i, _, html in ROWS:
        payload, row = (html or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        if first[html or ""] == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first[html or ""], None)
    assert found[9].url is None and found[8].url == "http://e.example" and "\n" not in found[5].url
    some = warc.read_records(index.where("url LIKE 'http://e%'")).collect()
    assert [bytes(r.payload) for r in some] == [b"two"]


def test_archives_are_plain_warc_files(spark, workdir):
    folder = f"{workdir}/archives"
    index = warc.write_archives(spark.createDataFrame(ROWS, "page_id bigint, url string, html string").coalesce(1), folder, revisit_from=4).collect()
    for name in {r.file for r in index}:
        text = gzip.open(name).read()
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")
    assert {r.id for r in index if r.record_type == "revisit"} == {5, 9}


def test_reads_are_joined(monkeypatch):
    rows = [{"file": f, "offset": o, "length": 10} for f, o in (("a", 0), ("a", 10), ("a", 25), ("a", 99_000), ("b", 99_010))]
    assert [len(g) for g in warc._ranges(iter(rows))] == [3, 1, 1]


def test_empty_table(spark, workdir):
    index = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{workdir}/none")
    assert warc.read_records(index).collect() == []
