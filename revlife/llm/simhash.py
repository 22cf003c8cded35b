"""SimHash fingerprints and groups of near duplicates within a few bits.

A fingerprint has 64 bits. Cut into ``max_bits + 2`` blocks, two fingerprints
within ``max_bits`` bits agree on at least two blocks, so the upper nodes of
the index are the masked patterns of every pair of blocks. Below such a node
the fingerprints stand in Gray order, where neighbours share most bits; runs of
them form nodes that hold the bits all their members share. A search compares
shared bits from the top down and drops whole groups as soon as the differences
add up to more than allowed.

Only distinct fingerprints are indexed, so copies of a text cost nothing, and a
node reports a spanning forest of its links rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlife.llm.components import connected_components
from revlife.llm.words import text_chunks
from revlife.session import materialize

FAN = 8
# Pairs of nodes looked at together within a task.
PAIRS = 1 << 17


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    votes, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, 1 << 16):
        stop = min(n, at + (1 << 16))
        parts = zip(*(words[at + k : stop + k] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every document with an id.

    A bit is set where over half of the XXH64 values (seed 42) of the
    document's shingles have it. Words are lower-cased in A-Z and separated by
    ASCII white space; a text of fewer words than a shingle is one shingle,
    and null or empty texts have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(t, shingle) for _, texts in text_chunks(batch, "text") for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    return texts.mapInArrow(run, "id bigint, fingerprint bigint")


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit value in the reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index each of ``n`` entries is linked to, directly or not."""
    root = np.arange(n)
    for a, b in links:
        while True:
            x, y = root[a], root[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _close_pairs(prints: np.ndarray, node: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries of the same upper node that differ in at most ``max_bits`` bits.

    ``prints`` stand in Gray order within each node of the sorted ``node``.
    """
    full = np.full(len(prints), 2**64 - 1, np.uint64)
    levels = [(prints, full, node, None)]  # pattern, mask of shared bits, upper node, first child
    while True:
        pattern, mask, owner, _ = levels[-1]
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        size = np.diff(np.append(begin, len(owner)))
        if size.max() <= FAN:
            break
        within = np.arange(len(owner)) - np.repeat(begin, size)
        child = np.flatnonzero(within % FAN == 0)
        first = pattern[child]
        spread = np.diff(np.append(child, len(owner)))
        differ = np.bitwise_or.reduceat((pattern ^ np.repeat(first, spread)) | ~mask, child)
        levels.append((first & ~differ, ~differ, owner[child], np.append(child, len(owner))))

    def near(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pattern, mask, _, _ = levels[level]
        return np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_bits

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 0:
            yield a[a != b], b[a != b]
            return
        first = levels[level][3]
        for at in range(0, len(a), PAIRS // FAN**2):
            x, y = a[at : at + PAIRS // FAN**2], b[at : at + PAIRS // FAN**2]
            i = first[x][:, None, None] + np.arange(FAN)[None, :, None]
            j = first[y][:, None, None] + np.arange(FAN)[None, None, :]
            real = (i < first[x + 1][:, None, None]) & (j < first[y + 1][:, None, None]) & (i <= j)
            i, j = (np.broadcast_to(k, real.shape)[real] for k in (i, j))
            good = near(level - 1, i, j)
            yield from descend(level - 1, i[good], j[good])

    top = len(levels) - 1
    owner = levels[top][2]
    for step in range(min(FAN, len(owner))):
        a = np.flatnonzero(owner[: len(owner) - step] == owner[step:])
        a = a[near(top, a, a + step)]
        yield from descend(top, a, a + step)


def _links(max_bits: int):
    def search(node: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        root = _roots(len(prints), _close_pairs(prints.view(np.uint64), node, max_bits))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            mask, pattern, prints = (batch.column(k).to_numpy() for k in ("mask", "pattern", "fingerprint"))
            rows = np.stack([mask.astype(np.int64), pattern, prints])
            new = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
            cut = new[-1] + 1 if len(new) else 0  # the last node may go on in the next batch
            held.append(rows[:, :cut])
            if cut:
                yield _search(np.concatenate(held, axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield _search(np.concatenate(held, axis=1))

    def _search(rows: np.ndarray) -> pa.RecordBatch:
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        node = np.cumsum(new)
        shared = np.bincount(node)[node] > 1
        if not shared.any():
            return search(np.zeros(1, int), np.zeros(1, np.int64))
        return search(node[shared], rows[2, shared])

    return run


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has each fingerprint once. The links span the same groups as
    all close pairs would, without listing every pair.
    """
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    bits = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [a | b for a, b in combinations(bits, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern")) for k, m in enumerate(signed)]))
    posted = prints.select("fingerprint", nodes.alias("node")).select("fingerprint", "node.mask", "node.pattern", gray_rank(F.col("fingerprint")).alias("gray"))
    return posted.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "gray").mapInArrow(_links(max_bits), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document with an id.

    Returns (id, fingerprint, component_id): the fingerprint as 16 hexadecimal
    digits, and the smallest id that can be reached over fingerprints that
    differ in at most ``max_bits`` bits; a document without near copies is its
    own group. Documents without words share fingerprint 0 and are linked like
    any other. An id that occurs in several rows gets a row for each.
    """
    found = materialize(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    members = placed.join(groups, "root").select("fingerprint", "component_id")
    return found.join(members, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
