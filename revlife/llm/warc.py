"""WARC archives written and read by Spark tasks, with an index of record positions.

Every record is a gzip member of its own, so it can be read from its offset
and length alone. The writer returns an index with a row per record; a reader
selects index rows first, then fetches the selected byte ranges in file order
and joins those that lie close together into one read.

Archives live in a folder every executor can reach, named by a path or URI
that pyarrow can open (file, hdfs, s3, gs). A task that fails leaves a file
that no index row names.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1_000_000_000
# Ranges at most this far apart are read together, up to READ_BYTES at a time.
GAP_BYTES = 64_000
READ_BYTES = 16_000_000
TASK_BYTES = 64_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "id bigint, url string, file string, offset bigint, length bigint, payload_digest string, record_type string"
RECORDS = "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def encode_record(record_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _header(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode().split("\r\n")[1:])}


def decode_record(record: bytes) -> tuple:
    """(id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _header(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    own = int(re.search(r"-?\d+", fields["warc-record-id"])[0])
    if fields["warc-type"] == "revisit":
        refers_to = int(re.search(r"-?\d+", fields["warc-refers-to"])[0])
        return own, fields.get("warc-target-uri"), "revisit", refers_to, int(_header(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), None
    return own, fields.get("warc-target-uri"), "response", None, len(payload), _digest(payload), payload


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for row in (r for k in range(0, len(batch), 64) for r in batch.slice(k, 64).to_pylist()):
                if out is None:
                    name, offset = f"records-{uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                payload = row["payload"] or b""
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                packed = packer.compress(encode_record(row["id"], row["url"], payload, row["refers_to"], date)) + packer.flush()
                out.write(packed)
                rows.append((row["id"], row["url"], f"{folder}/{name}", offset, len(packed), _digest(payload), "response" if row["refers_to"] is None else "revisit"))
                offset += len(packed)
                if offset > ARCHIVE_BYTES:
                    out.close()
                    out = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], ["id", "url", "file", "offset", "length", "payload_digest", "record_type"])
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_from: int = 0) -> DataFrame:
    """Write a record per page to archives in ``folder`` and return their stored index.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest id is a response and the others are revisits that refer
    to it. A null payload is written as an empty one; a null URL is left out,
    and characters a URL can't hold are percent-encoded. Pages without an id
    are left out. Rows that repeat id and payload are all responses.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    small = pages.where(F.octet_length("payload") >= revisit_from).select("id", "digest")
    first = small.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("last > refers_to").drop("last")
    revisits = small.join(first, "digest").where("id > refers_to").distinct()
    rows = pages.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "refers_to")
    root = fs.FileSystem.from_uri(folder)
    root[0].create_dir(root[1], recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_write(folder, date), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Rows in file order, grouped into the ranges that one read fetches."""
    held: list[dict] = []
    for row in rows:
        if held and (row["file"] != held[0]["file"] or row["offset"] > held[-1]["offset"] + held[-1]["length"] + GAP_BYTES or row["offset"] + row["length"] > held[0]["offset"] + READ_BYTES):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    name, source = None, None
    for group in _ranges(row for batch in batches for row in batch.to_pylist()):
        if group[0]["file"] != name:
            name = group[0]["file"]
            system, path = fs.FileSystem.from_uri(name)
            source = system.open_input_file(path)
        begin = group[0]["offset"]
        data = source.read_at(group[-1]["offset"] + group[-1]["length"] - begin, begin)
        found = [decode_record(zlib.decompress(data[r["offset"] - begin : r["offset"] - begin + r["length"]], 31)) for r in group]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows name, read by byte range in file order.

    Returns id, url, record_type, refers_to, payload_bytes, payload_digest
    (bare base32 SHA-1) and payload. For a revisit, size and digest are those
    of the payload it refers to, and payload is null.
    """
    # Index rows are small and the records behind them are not: tasks are dealt out by the bytes to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_read, RECORDS)
