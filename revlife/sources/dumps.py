"""MediaWiki XML history dumps: split, number, parse and flatten.

Dumps are read as text records cut at a tag (``<page>`` or ``<revision>``)
instead of line by line, so the layout of lines does not matter and Hadoop
splits each large file into many parallel pieces (plain and bzip2 files
split; gzip files are read whole). Escaped text never holds a raw ``<``, so
every tag found is markup.

File order is kept without moving a file into one task: each record carries
its split's start offset and its position in the scan, and per-split counts
give the offsets that turn positions within a split into positions within
the file.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlife.functions import parse_dump_time
from revlife.functions.columns import is_valid_dump_time
from revlife.operators.joins import join_checked

PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"
REV_OPEN = "<revision>"
REV_CLOSE = "</revision>"

# What precedes the first tag of a file begins so. A root further on in a
# record follows the end of a page, as in a file made of two dumps.
FILE_HEADER = r"^\x{FEFF}?\s*(<\?xml[^>]*>\s*)?<mediawiki"

# Page header and revision elements as parsed from the XML; the timestamp
# stays text so that one bad value never nulls its neighbours.
PAGE_HEADER_DDL = "id BIGINT, ns INT, title STRING"
REVISION_XML_DDL = (
    "id BIGINT, parentid BIGINT, timestamp STRING, "
    "contributor STRUCT<ip: STRING, username: STRING>, text STRING"
)
REVISION_XML_NO_TEXT_DDL = (
    "id BIGINT, parentid BIGINT, timestamp STRING, contributor STRUCT<ip: STRING, username: STRING>"
)

# Values are kept exactly as written, surrounding spaces included.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# Above this many splits the split table is joined rather than broadcast.
MAX_BROADCAST_SPLITS = 1_000_000

_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy)$"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_fragments(spark: SparkSession, paths: str | Sequence[str], tag: str) -> DataFrame:
    """Dump text cut before every ``tag``, with the record's place in its file.

    Columns: ``source_file`` (the file name without a compression suffix),
    ``_split`` (start offset of the split), ``_pos`` (increasing scan
    position within the split) and ``frag``. Record 0 of a file is what
    precedes its first tag; every later record follows one tag.
    """
    raw = spark.read.option("lineSep", tag).text(_paths(paths))
    return raw.select(
        F.regexp_replace(F.col("_metadata.file_name"), _COMPRESSION_SUFFIX, "").alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("frag"),
    )


def _occurrences(text: Column, token: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))) / len(token)).cast(
        "int"
    )


def _page_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return mark_page_fragments(read_fragments(spark, paths, PAGE_OPEN))


def mark_page_fragments(frags: DataFrame) -> DataFrame:
    """Flag which ``<page>``-cut records are pages and which of those are complete."""
    is_header = F.col("frag").rlike(FILE_HEADER)
    return frags.withColumn("_is_page", ~is_header).withColumn(
        "is_complete", ~is_header & F.col("frag").contains(PAGE_CLOSE)
    )


def split_pages(
    spark: SparkSession, paths: str | Sequence[str], keep_incomplete: bool = False
) -> DataFrame:
    """Whole page documents: the exact text from ``<page>`` through ``</page>``.

    Everything outside pages is dropped. A page with no closing tag before
    the end of its file is incomplete; it is left out unless
    ``keep_incomplete``, when it is returned as found with
    ``is_complete = false``.
    """
    return pages_from_fragments(_page_fragments(spark, paths), keep_incomplete)


def pages_from_fragments(marked: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Page documents from marked ``<page>``-cut records; no ordering is needed."""
    frags = marked.where(F.col("_is_page"))
    if not keep_incomplete:
        frags = frags.where(F.col("is_complete"))
    page_xml = F.when(
        F.col("is_complete"),
        F.concat(F.lit(PAGE_OPEN), F.substring_index("frag", PAGE_CLOSE, 1), F.lit(PAGE_CLOSE)),
    ).otherwise(F.concat(F.lit(PAGE_OPEN), F.col("frag")))
    place = [c for c in ("_file", "_split", "_pos") if c in frags.columns]
    return frags.select("source_file", *place, page_xml.alias("page_xml"), "is_complete")


def count_dump_pages(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Whole and cut-off pages per dump file; a file without pages gives zeros."""
    return count_marked_pages(_page_fragments(spark, paths))


def count_marked_pages(marked: DataFrame) -> DataFrame:
    """Whole and cut-off page counts per file from marked records.

    A file has one record more than it has page tags, whatever stands before
    the first.
    """
    n = F.count_if(F.col("is_complete"))
    return marked.groupBy("source_file").agg(
        n.cast("long").alias("n"),
        F.greatest(F.count(F.lit(1)) - 1 - n, F.lit(0)).cast("long").alias("n_incomplete"),
    )


def _join_split_table(big: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach per-split values, broadcasting the split table only when it is small.

    The split table has one row per input split, so its size follows the
    input volume divided by the split size; it is counted before it is
    broadcast, and joined by a shuffle beyond the limit.
    """
    return join_checked(big, splits, ["_file", "_split"], max_rows=MAX_BROADCAST_SPLITS)


def number_pages(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Complete pages numbered from 1 within each file, in file order, and named.

    ``page_name`` is the file name, ``_`` and the number padded to at least
    six digits. Positions within a split are consecutive in the scan; the
    few records that are not complete pages (the file header, cut-off pages)
    are listed per split and subtracted, and each split's offset is the
    number of complete pages in the earlier splits of its file. No page text
    is shuffled.
    """
    frags = _page_fragments(spark, paths)
    per_split = frags.groupBy("_file", "_split").agg(
        F.count_if(F.col("is_complete")).alias("_n_complete"),
        F.min("_pos").alias("_pos0"),
        F.array_sort(F.collect_list(F.when(~F.col("is_complete"), F.col("_pos")))).alias("_skips"),
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = per_split.withColumn(
        "_offset", F.coalesce(F.sum("_n_complete").over(earlier), F.lit(0)).cast("long")
    ).drop("_n_complete")
    pages = split_pages(spark, paths)
    joined = _join_split_table(pages, splits)
    skipped_before = F.size(F.filter("_skips", lambda p: p < F.col("_pos")))
    seq = F.col("_offset") + (F.col("_pos") - F.col("_pos0")) - skipped_before + 1
    return joined.select(
        "source_file",
        seq.cast("long").alias("page_seq"),
        F.format_string("%s_%06d", F.col("source_file"), seq.cast("long")).alias("page_name"),
        "page_xml",
    )


def select_shard(numbered: DataFrame, shard: int, n: int = 10) -> DataFrame:
    """Pages whose sequence number is ``shard`` modulo ``n``; the shards partition the pages."""
    return numbered.where(F.pmod(F.col("page_seq"), F.lit(n)) == F.lit(shard))


def page_documents(numbered: DataFrame) -> DataFrame:
    """Each page as its own well-formed document inside a ``mediawiki`` root."""
    return numbered.select(
        "page_name",
        F.concat(F.lit("<mediawiki>\n"), F.col("page_xml"), F.lit("\n</mediawiki>\n")).alias("document"),
    )


def write_page_documents(documents: DataFrame, path: str, mode: str = "error") -> None:
    """Write one XML document per page, in a folder named after the page.

    Each row is a whole document, so no text is shuffled; the name is the
    partition directory.
    """
    (
        documents.select(
            "page_name",
            # The text writer ends every record with a newline itself.
            F.expr("substring(document, 1, length(document) - 1)").alias("document"),
        )
        .write.mode(mode)
        .partitionBy("page_name")
        .text(path)
    )


def _revision_struct(rev_xml: Column, with_text: bool) -> Column:
    """Parse one ``<revision>`` element; timestamp read as UTC, deleted text NULL."""
    ddl = REVISION_XML_DDL if with_text else REVISION_XML_NO_TEXT_DDL
    parsed = F.from_xml(rev_xml, ddl, XML_OPTIONS)
    fields = [
        parsed["id"].alias("id"),
        parsed["parentid"].alias("parentid"),
        parse_dump_time(parsed["timestamp"]).alias("timestamp"),
        parsed["contributor"].alias("contributor"),
    ]
    if with_text:
        deleted = rev_xml.rlike(r"<text[^>]*\sdeleted=")
        fields.append(F.when(~deleted, parsed["text"]).alias("text"))
    return F.struct(*fields)


def parse_pages(pages: DataFrame, with_text: bool = True) -> DataFrame:
    """Nested page rows from page documents.

    The header before the first revision gives ``id``, ``ns`` and ``title``;
    each revision element is parsed on its own, so one bad value affects
    only its own field. Entities are decoded and white space inside values
    is kept; elements the schema does not name are ignored.
    """
    parts = F.split(F.col("page_xml"), REV_OPEN)
    header = F.from_xml(
        F.concat(F.substring_index(F.element_at(parts, 1), PAGE_CLOSE, 1), F.lit(PAGE_CLOSE)),
        PAGE_HEADER_DDL,
        XML_OPTIONS,
    )
    revs = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda frag: _revision_struct(
            F.concat(F.lit(REV_OPEN), F.substring_index(frag, REV_CLOSE, 1), F.lit(REV_CLOSE)),
            with_text,
        ),
    )
    return pages.select(
        header["id"].alias("id"),
        header["ns"].alias("ns"),
        header["title"].alias("title"),
        revs.alias("revision"),
    )


def read_dump_pages(spark: SparkSession, paths: str | Sequence[str], with_text: bool = True) -> DataFrame:
    """Complete pages of the dumps as nested page rows."""
    return parse_pages(split_pages(spark, paths), with_text=with_text)


def read_pages_xml(spark: SparkSession, paths: str | Sequence[str], with_text: bool = True) -> DataFrame:
    """One row per complete ``page`` element with the fixed nested schema.

    Works on whole dumps and on single-page documents alike, and splits
    large files, unlike a row-tag XML scan that reads each file in one task.
    """
    return read_dump_pages(spark, paths, with_text=with_text)


def write_page_xml(numbered: DataFrame, path: str, mode: str = "error") -> None:
    """Write each numbered page as its own document inside a ``mediawiki`` root."""
    write_page_documents(page_documents(numbered), path, mode=mode)


def _revision_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Revision records parsed without text, with what their tails open and close.

    A record after ``<revision>`` holds that revision and a tail: the
    closing of its page, the headers of following pages, or both.
    """
    frags = read_fragments(spark, paths, REV_OPEN)
    first = F.col("frag").rlike(FILE_HEADER)
    has_rev = ~first & F.col("frag").contains(REV_CLOSE)
    tail = F.when(has_rev, F.substring_index("frag", REV_CLOSE, -1)).otherwise(F.col("frag"))
    rev_xml = F.concat(F.lit(REV_OPEN), F.substring_index("frag", REV_CLOSE, 1), F.lit(REV_CLOSE))
    with_tail = frags.select(
        "source_file", "_file", "_split", "_pos", has_rev.alias("_has_rev"), tail.alias("_tail"),
        F.when(has_rev, _revision_struct(rev_xml, with_text=False)).alias("rev"),
    )
    head = F.substring_index(F.col("_tail"), PAGE_OPEN, 1)
    last_open = F.substring_index(F.col("_tail"), PAGE_OPEN, -1)
    n_open = _occurrences(F.col("_tail"), PAGE_OPEN)
    opened_header = F.when(
        (n_open > 0) & ~last_open.contains(PAGE_CLOSE),
        F.from_xml(F.concat(F.lit(PAGE_OPEN), last_open, F.lit(PAGE_CLOSE)), PAGE_HEADER_DDL, XML_OPTIONS),
    )
    return with_tail.select(
        "source_file", "_file", "_split", "_pos", "_has_rev", "rev",
        n_open.alias("_n_open"),
        head.contains(PAGE_CLOSE).alias("_closes"),
        opened_header.alias("_header"),
    )


def dump_revisions_flat(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Flat revision rows of complete pages, read without ever holding a page.

    Records are cut at ``<revision>`` and parsed at once without text, so
    only narrow rows move. In file order, a revision belongs to the page
    whose header was opened last before it, and that page is complete when
    the next page event after it is a closing tag rather than a new page or
    the end of the file. One window per split carries headers forward and
    events backward; a one-row-per-split table carries them across split
    boundaries. No join on pages is needed, so a page of any length costs
    only its own rows.
    """
    recs = _revision_fragments(spark, paths)
    event = F.when(F.col("_closes"), F.lit(True)).when(F.col("_n_open") > 0, F.lit(False))
    recs = recs.withColumn("_event", event)
    per_split = recs.groupBy("_file", "_split").agg(
        F.max(F.when(F.col("_header").isNotNull(), F.struct("_pos", "_header")))["_header"].alias("_split_header"),
        F.min(F.when(F.col("_event").isNotNull(), F.struct("_pos", "_event")))["_event"].alias("_split_event"),
    )
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_file").orderBy(F.col("_split").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = per_split.select(
        "_file",
        "_split",
        F.last("_split_header", ignorenulls=True).over(before).alias("_carried_header"),
        F.last("_split_event", ignorenulls=True).over(after).alias("_carried_event"),
    )
    # Both carries are running frames (a frame reaching to the end of the
    # partition would be re-evaluated for every row): the header forward in
    # file order, the next event forward in reverse file order.
    forward = Window.partitionBy("_file", "_split").orderBy("_pos")
    backward = Window.partitionBy("_file", "_split").orderBy(F.col("_pos").desc())
    placed = recs.select(
        "_file",
        "_split",
        "_has_rev",
        "rev",
        F.last("_header", ignorenulls=True)
        .over(forward.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_header_before"),
        F.last("_event", ignorenulls=True)
        .over(backward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_event_after"),
    ).where(F.col("_has_rev"))
    joined = _join_split_table(placed, splits)
    header = F.coalesce(F.col("_header_before"), F.col("_carried_header"))
    complete = F.coalesce(F.col("_event_after"), F.col("_carried_event"), F.lit(False))
    return joined.where(complete & header.isNotNull()).select(
        header["id"].alias("page_id"),
        header["title"].alias("title"),
        header["ns"].alias("ns"),
        F.col("rev")["id"].alias("revision_id"),
        F.col("rev")["parentid"].alias("parent_id"),
        F.col("rev")["timestamp"].alias("ts"),
        F.col("rev")["contributor"]["username"].alias("username"),
        F.col("rev")["contributor"]["ip"].alias("ip"),
    )


def _page_revisions(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The XML of every revision of complete pages: source_file, page_id and _frag, from after its opening tag."""
    parts = F.split(F.col("page_xml"), REV_OPEN)
    header = F.from_xml(
        F.concat(F.substring_index(F.element_at(parts, 1), PAGE_CLOSE, 1), F.lit(PAGE_CLOSE)),
        PAGE_HEADER_DDL,
        XML_OPTIONS,
    )
    # The header is parsed before the page is taken apart: once a page, and no
    # revision carries the whole page along.
    pages = split_pages(spark, paths).select(
        "source_file",
        header["id"].alias("page_id"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("_frags"),
    )
    return pages.select("source_file", "page_id", F.explode("_frags").alias("_frag"))


def dump_bad_timestamps(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Revisions of complete pages whose timestamp text is not a valid UTC time."""
    raw = _page_revisions(spark, paths).select(
        "source_file",
        "page_id",
        F.from_xml(
            F.concat(F.lit(REV_OPEN), F.substring_index("_frag", REV_CLOSE, 1), F.lit(REV_CLOSE)),
            "id BIGINT, timestamp STRING",
            XML_OPTIONS,
        ).alias("_r"),
    )
    return raw.where(~is_valid_dump_time(F.col("_r")["timestamp"]) & F.col("_r")["timestamp"].isNotNull()).select(
        "source_file",
        "page_id",
        F.col("_r")["id"].alias("revision_id"),
        F.col("_r")["timestamp"].alias("raw"),
    )


def _same_digest(digest: pd.Series, stated: pd.Series) -> pd.Series:
    """Whether a hexadecimal digest is the number that a base-36 text states."""
    return pd.Series([s.isascii() and s.isalnum() and int(d, 16) == int(s, 36) for d, s in zip(digest, stated, strict=True)], dtype=bool)


def dump_damaged_texts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Revisions of complete pages whose text does not match its checksum.

    The checksum is the SHA-1 of the text's UTF-8 bytes as a number in base
    36. Revisions without a text element or checksum, and deleted texts, are
    not checked. Returns source_file, page_id, revision_id, the length that
    the dump states (NULL if it is not a number) and the length found, in bytes.
    """
    frag = F.substring_index("_frag", REV_CLOSE, 1)
    opening = F.regexp_extract(frag, r"<text\b([^>]*)>", 1)
    content = F.when(~opening.endswith("/"), F.regexp_extract(frag, r"(?s)<text\b[^>]*>(.*?)</text>", 1)).otherwise("")
    # Marks at both ends keep the parser from dropping white space there.
    decoded = F.from_xml(F.concat(F.lit("<r><t>|"), content, F.lit("|</t></r>")), "t STRING", XML_OPTIONS)["t"]
    checked = _page_revisions(spark, paths).where(frag.rlike(r"<text\b") & ~opening.rlike(r"\sdeleted=")).select(
        "source_file",
        "page_id",
        F.regexp_extract(F.substring_index(frag, "<contributor", 1), r"<id>\s*(\d+)\s*</id>", 1).try_cast("bigint").alias("revision_id"),
        F.regexp_extract(opening, r'\sbytes="([^"]*)"', 1).try_cast("bigint").alias("stated_bytes"),
        F.regexp_extract(frag, r"<sha1>\s*([^<]*?)\s*</sha1>", 1).alias("_stated"),
        F.substring(decoded, F.lit(2), F.length(decoded) - 2).alias("_text"),
    ).where("_stated <> ''")
    found = checked.withColumn("found_bytes", F.octet_length("_text").cast("bigint")).withColumn("_digest", F.sha1("_text")).drop("_text")
    return found.where(~F.pandas_udf(_same_digest, "boolean")("_digest", "_stated")).drop("_digest", "_stated")
