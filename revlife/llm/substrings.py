"""Exact removal of word windows that occur earlier in the corpus.

Every window of ``window`` words belongs to its minimiser, the smallest hash
among its phrases of ``PHRASE`` words. Consecutive windows that share a
minimiser travel as one packed string to the minimiser's bucket, so the text
is sent about 1.5 times the compressed size instead of once per window. Equal
windows have equal minimisers and meet in one bucket, where sorting counts
them.

Skew: copies of a packed string within a task are sent once. Phrases shared by
very many different contexts are found on a sample first; their windows travel
singly, each to the bucket of its own hash, so no phrase fills a bucket. The
sample only chooses the route: every window is counted on either.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.llm.words import gather, sliding_min, span_hashes, split_words, text_chunks, word_hashes
from revlife.operators.joins import join_checked

PHRASE = 4
# Packed text a task holds before it sends it off.
FLUSH_BYTES = 48_000_000
# A phrase with over this share of sampled packed strings sends its windows singly.
HOT_SHARE = 0.001
HOT_SAMPLE = 0.02

PACKED = "bucket int, packed binary, size int, ids array<bigint>, starts array<int>, counts array<int>"
SPANS = "id bigint, start int, windows int"


def _packed_runs(texts: list[bytes], window: int, hot: np.ndarray):
    """Packed strings of some texts: text index, first word, windows, minimiser, two hashes, words, bounds."""
    words = split_words(texts)
    n = len(words.start) - window + 1
    if n <= 0:
        return None
    first, second = word_hashes(words, 1), word_hashes(words, 2)
    at = np.arange(len(first) - PHRASE + 1)
    least = sliding_min(span_hashes(first, at, at + PHRASE, 3), window - PHRASE + 1)
    whole = words.text[:n] == words.text[window - 1 :]
    begins = np.ones(n, bool)
    begins[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
    if len(hot):
        single = np.isin(least, hot)
        begins |= single
        at = np.arange(n)
        least = np.where(single, span_hashes(first, at, at + window, 4), least)
    begins &= whole
    head = np.flatnonzero(begins)
    if not len(head):
        return None
    # A run ends before the next run or the next window that crosses texts.
    stops = np.flatnonzero(np.concatenate([begins | ~whole, [True]]))
    count = stops[np.searchsorted(stops, head, "right")] - head
    tail = head + count + window - 1
    word_base = np.searchsorted(words.text, np.arange(len(texts)))
    text = words.text[head]
    return {
        "text": text, "start": (head - word_base[text]).astype(np.int32), "count": count.astype(np.int32), "least": least[head],
        "a": span_hashes(first, head, tail, 5), "b": span_hashes(second, head, tail, 6),
        "data": words.data, "from": words.start[head], "to": words.end[tail - 1] + 1,
    }


def _flush(runs: list[dict], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket, and one for copies whose first occurrence is sent."""
    joined = {k: np.concatenate([r[k] for r in runs]) for k in ("id", "start", "count", "least", "a", "b", "bytes")}
    order = np.lexsort((joined["start"], joined["id"], joined["b"], joined["a"]))
    a, b = joined["a"][order], joined["b"][order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    same_row = (joined["id"][order] == joined["id"][leader]) & (joined["start"][order] == joined["start"][leader])
    copies = order[~new & ~same_row]
    kept = np.sort(order[new])
    data = np.concatenate([r["packed"] for r in runs])
    to = np.cumsum(joined["bytes"])
    bucket = (joined["least"][kept] >> np.uint64(11)) % np.uint64(buckets)
    by_bucket = np.argsort(bucket, kind="stable")
    kept, bucket = kept[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    rows = []
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        own = kept[lo:hi]
        text = gather(data, to[own] - joined["bytes"][own], to[own])
        packed = pa.compress(text.tobytes(), "zstd", asbytes=True)
        rows.append((int(bucket[lo]), packed, len(text), joined["id"][own], joined["start"][own], joined["count"][own]))
    if len(copies):
        spread = int(joined["id"][copies[0]]) % buckets
        rows.append((spread, None, 0, joined["id"][copies], joined["start"][copies], joined["count"][copies]))
    lists = [pa.array([r[k] for r in rows], t) for k, t in ((3, pa.list_(pa.int64())), (4, pa.list_(pa.int32())), (5, pa.list_(pa.int32())))]
    columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int32()), *lists]
    yield pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "size", "ids", "starts", "counts"])


def _pack(window: int, buckets: int, hot: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = [], 0
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for row, texts in text_chunks(batch, "text"):
                run = _packed_runs(texts, window, hot)
                if run is None:
                    continue
                packed = gather(run["data"], run["from"], run["to"])
                size = run["to"] - run["from"]
                packed[np.cumsum(size) - 1] = 10  # a packed string ends with a newline
                runs.append({k: run[k] for k in ("start", "count", "least", "a", "b")} | {"id": ids[row + run["text"]], "bytes": size, "packed": packed})
                held += len(packed)
                if held > FLUSH_BYTES:
                    yield from _flush(runs, buckets)
                    runs, held = [], 0
        if runs:
            yield from _flush(runs, buckets)

    return pack


def _phrases(window: int):
    """Minimisers of the distinct packed strings of a batch, to find those of very many contexts."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch, "text"):
                if (run := _packed_runs(texts, window, np.empty(0, np.uint64))) is not None:
                    _, one = np.unique(run["a"], return_index=True)
                    least, n = np.unique(run["least"][one], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(n)], ["phrase", "n"])

    return phrases


def _hot_phrases(texts: DataFrame, window: int) -> np.ndarray:
    """Phrases that are the minimiser of over ``HOT_SHARE`` of sampled packed strings: at most 1 / HOT_SHARE."""
    counts = texts.sample(HOT_SAMPLE, seed=7).mapInArrow(_phrases(window), "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
    counts = counts.where("n >= 8").persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = [r.phrase for r in counts.where(F.col("n") > HOT_SHARE * total).orderBy(F.desc("n")).limit(int(1 / HOT_SHARE)).collect()]
    counts.unpersist()
    return np.array(found, np.int64).view(np.uint64)


def _count(window: int):
    """Spans of a bucket whose windows also start earlier."""

    def count(group: pa.Table) -> pa.Table:
        parts, spans = [], []
        for row in group.select(["packed", "size", "ids", "starts", "counts"]).to_batches(max_chunksize=1):
            ids, starts, counts = (row.column(k)[0].values.to_numpy(zero_copy_only=False) for k in ("ids", "starts", "counts"))
            if row.column("packed")[0].as_py() is None:
                spans.append((ids, starts, counts))
                continue
            data = np.frombuffer(pa.decompress(row.column("packed")[0].as_buffer(), row.column("size")[0].as_py(), "zstd"), np.uint8)
            ends = np.flatnonzero((data == 32) | (data == 10))  # other control characters are parts of words
            words = split_words([data.tobytes()])
            first, second = word_hashes(words, 1), word_hashes(words, 2)
            last = np.flatnonzero(data[ends] == 10)  # last word of each packed string
            head = last - counts - window + 2
            within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(head, counts) + within
            parts.append((span_hashes(first, at, at + window, 7), span_hashes(second, at, at + window, 8), np.repeat(ids, counts), (np.repeat(starts, counts) + within).astype(np.int32)))
        if parts:
            a, b, ids, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
            del parts
            order = np.argsort(a)
            equal = a[order][1:] == a[order][:-1]
            again = np.zeros(len(a), bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            again = np.flatnonzero(again)
            again = again[np.lexsort((starts[again], ids[again], b[again], a[again]))]
            a, b, ids, starts = a[again], b[again], ids[again], starts[again]
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
            late = (ids != ids[leader]) | (starts != starts[leader])
            ids, starts = ids[late], starts[late]
            order = np.lexsort((starts, ids))
            ids, starts = ids[order], starts[order]
            cuts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1), [True]])) if len(ids) else np.zeros(1, int)
            spans.append((ids[cuts[:-1]], starts[cuts[:-1]], np.diff(cuts)))
        ids, starts, counts = (np.concatenate(x) for x in zip(*spans, strict=True))
        return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int32()), "windows": pa.array(counts, pa.int32())})

    return count


def _shared_ids(texts: DataFrame) -> DataFrame:
    """Ids that belong to more than one text."""
    digest = F.xxhash64("text")
    return texts.groupBy("id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low <> high").select("id")


def repeated_windows(texts: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """Runs of windows that also start earlier, of a table (id, text).

    Returns (id, start, windows): ``windows`` consecutive windows from word
    ``start`` each equal a window of a smaller id, or of the same id at an
    earlier word. Words are runs of characters other than ASCII white space.
    Null and short texts have no windows; rows without an id are left out, and
    rows that share an id and text count as one. Different texts that share an
    id have no place in the order: they neither get runs nor give others any.
    ``buckets`` is how finely packed strings are dealt out, by default four to
    a shuffle partition.
    """
    if window < PHRASE:
        raise ValueError(f"a window needs at least {PHRASE} words")
    buckets = buckets or 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    texts = join_checked(texts, _shared_ids(texts), "id", "left_anti")
    packed = texts.mapInArrow(_pack(window, buckets, _hot_phrases(texts, window)), PACKED)
    return packed.groupBy("bucket").applyInArrow(_count(window), SPANS)


def _keep(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            n_words, n_removed, kept, digests = [], [], [], []
            for row, texts in text_chunks(batch, "text"):
                for i, text in enumerate(texts, row):
                    words = text.split()
                    n_words.append(len(words))
                    if spans[i]:
                        hit = np.zeros(len(words) + 1, np.int64)
                        for s in spans[i]:
                            hit[s["start"]] += 1
                            hit[s["start"] + s["windows"] + window - 1] -= 1
                        words = list(compress(words, np.cumsum(hit[:-1]) == 0))
                    n_removed.append(n_words[-1] - len(words))
                    text = b" ".join(words)
                    kept.append(text)
                    digests.append(sha256(text).hexdigest())
            columns = [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept", "kept_sha256"])

    return keep


def remove_repeated_windows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Delete every word covered by a window of ``window`` words that occurs earlier.

    Returns one row per document with an id: the id, n_words, n_removed, kept
    (the words left, joined by one space) and kept_sha256 (SHA-256 of kept in
    UTF-8). Earlier means a smaller id, or the same document at an earlier
    word. Null and empty texts have no words and keep the empty text. Rows
    stored twice give two equal results; different texts that share an id keep
    all their words. Other columns of ``documents`` are not read.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    spans = repeated_windows(texts, window).groupBy("id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    result = texts.join(spans, "id", "left").mapInArrow(_keep(window), "id bigint, n_words bigint, n_removed bigint, kept string, kept_sha256 string")
    return result.withColumnRenamed("id", id_col)
