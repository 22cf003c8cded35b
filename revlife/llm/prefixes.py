"""Shared beginnings of conversations as a trie over their turns.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Conversations are dealt out in ranges of their turn
sequences, so most nodes lie within one range. There a block of conversations
is a matrix with a row for each and a column for each turn, padded to the longest: sorted by
column, a row begins a node of depth d if any of its first d columns differs
from the row above. Sums over the rows between such beginnings give every depth
at once. Nodes on the first and last row of a block may go on in the next one,
so their parts are written apart and added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlife.session import materialize

# Cells of a block's matrix; a longer single conversation is a block of its own.
BLOCK_CELLS = 2_000_000
DIGEST = 16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
# Of a closed node, ``above`` is the key of its parent if that is open. Of the part of an open node, ``row`` is the
# conversation on whose matrix row it lies, ``size`` the bytes of its last turn, and ``ends`` the ids of the n_ends
# conversations that end there.
PARTS = NODES + ", above binary, key binary, row bigint, size bigint, n_ends bigint, ends binary"
SCHEMA = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (field.split() for field in PARTS.split(", "))])


def _sequences(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: id, path (a digest per turn, in order) and sizes (UTF-8 bytes per turn)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(2 * DIGEST))
    turns = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id")), allowMissingColumns=True)
    told = turns.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return told.select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[np.ndarray, list[bytes], list[np.ndarray]]]:
    """Consecutive conversations whose padded matrix has about ``cells`` cells at most."""
    ids, paths, sizes, longest = [], [], [], 1
    for batch in batches:
        rows = zip(batch.column("id").to_pylist(), batch.column("path").to_pylist(), batch.column("sizes"), strict=True)
        for one, path, size in rows:
            width = max(longest, len(path) // DIGEST)
            if ids and width * (len(ids) + 1) > cells:
                yield np.array(ids), paths, sizes
                ids, paths, sizes, width = [], [], [], max(1, len(path) // DIGEST)
            longest = width
            ids.append(one)
            paths.append(path)
            sizes.append(size.values.to_numpy())
    if ids:
        yield np.array(ids), paths, sizes


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, the empty one first."""
    keys = [bytes(DIGEST)]
    for at in range(0, len(path), DIGEST):
        keys.append(hashlib.blake2b(keys[-1] + path[at : at + DIGEST], digest_size=DIGEST).digest())
    return keys


def _turn_codes(paths: list[bytes]) -> np.ndarray:
    """A number for each turn of the paths, in the order of the digests."""
    high, low = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2).T
    order = np.lexsort((low, high))
    new = (np.diff(high[order], prepend=high[order][:1]) != 0) | (np.diff(low[order], prepend=low[order][:1]) != 0)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(new)
    return codes


def _joined(ids: np.ndarray) -> bytes:
    return b",".join([b"%d" % x for x in ids.tolist()])


def _block_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray]) -> pa.RecordBatch:
    """Closed nodes of a block, and the parts of the open nodes on its first and last row."""
    length = np.array([len(x) for x in sizes])
    filled = np.arange(length.max()) < length[:, None]
    turn, size = np.full(filled.shape, -1), np.zeros(filled.shape, np.int64)
    turn[filled], size[filled] = _turn_codes(paths), np.concatenate(sizes)
    order = np.lexsort((ids, *turn.T[::-1]))
    ids, turn, size, length = ids[order], turn[order], size[order], length[order]
    n = len(ids)
    begins = np.ones((n, turn.shape[1] + 1), bool)  # whether a row begins a node of each depth
    begins[1:, 0] = False
    begins[1:, 1:] = np.logical_or.accumulate(turn[1:] != turn[:-1], axis=1)
    edges = {row: _keys(paths[order[row]]) for row in (0, n - 1)}

    nodes = []
    # What the closed nodes so far add to their parents, on the row where each begins.
    children, leaves, saved = np.zeros((3, n), np.int64)
    start = np.flatnonzero(begins[:, -1])
    for depth in range(turn.shape[1], -1, -1):
        stop = np.append(start[1:], n)
        members, first, ends = stop - start, np.minimum.reduceat(ids, start), np.add.reduceat((length == depth).astype(np.int64), start)
        last_size = size[start, depth - 1] if depth else np.zeros(1, np.int64)
        real, is_open = length[start] >= depth, (start == 0) | (stop == n)
        closed = real & ~is_open
        saved[start] += closed * (members - 1) * last_size
        leaves[start] += closed & (ends == members)
        sums = np.array([members, *(np.add.reduceat(x, start) for x in (children, leaves, saved))])
        children = np.zeros(n, np.int64)
        children[start] = closed

        above = np.flatnonzero(begins[:, max(0, depth - 1)])
        parent = np.searchsorted(above, start, "right") - 1
        parent_id = np.minimum.reduceat(ids, above)[parent]
        for k in np.flatnonzero(closed):
            hashed = hashlib.sha256(_joined(ids[start[k] : start[k] + ends[k]])).hexdigest() if ends[k] else NO_MEMBERS
            row = 0 if parent[k] == 0 else n - 1 if parent[k] == len(above) - 1 else None
            known = (parent_id[k], None) if row is None else (None, edges[row][depth - 1])
            nodes.append((first[k], depth, known[0], *sums[:, k], hashed, known[1], None, None, None, None, None))
        for row, k in {0: 0, n - 1: len(start) - 1}.items():
            if real[k] and (row == 0 or k > 0):
                nodes.append((first[k], depth, None, *sums[:, k], None, None, edges[row][depth], ids[row], last_size[k], ends[k], _joined(ids[start[k] : start[k] + ends[k]]) or None))
            elif real[k]:  # counted on the first row
                nodes.append((None, depth, None, 0, 0, 0, 0, None, None, edges[row][depth], ids[row], last_size[k], 0, None))
        start = above
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*nodes, strict=True), SCHEMA, strict=True)], schema=SCHEMA)


def _join_open_nodes(parts: DataFrame) -> DataFrame:
    """Whole open nodes from their parts, with their key.

    Each node is counted on the smallest matrix row that holds it. Running
    sums up that row then add it to every node above it, once.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")]
    whole = parts.groupBy("key").agg(F.min("row").alias("counted_on"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), *sums)
    upwards = Window.partitionBy("row").orderBy(F.desc("depth"))
    counted = (F.col("counted_on") == F.col("row")).cast("bigint")
    placed = parts.select("key", "row").join(whole, "key").select(
        *whole.columns,
        F.lead("conv_id").over(upwards).alias("parent"),
        F.lag(counted, 1, 0).over(upwards).alias("child"),
        F.sum(counted * (F.col("n_convs") == F.col("n_ends")).cast("bigint")).over(upwards).alias("leaves"),
        F.sum(counted * (F.col("n_convs") - 1) * F.col("size")).over(upwards).alias("saved"),
    )
    summed = placed.groupBy("key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens").agg(F.max("parent").alias("parent_conv_id"), F.sum("child").alias("child"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    summed = summed.withColumns({"n_children": F.expr("n_children + child"), "n_leaves": F.expr("n_leaves + leaves"), "saved_tokens": F.expr("saved_tokens + saved")})

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            for one, ends in zip(batch.column("key").to_pylist(), batch.column("ends"), strict=True):
                if one != key:
                    if state:
                        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})
                    key, state = one, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.as_buffer())
        if state:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})

    first = F.substring_index(F.col("ends").cast("string"), ",", 1).cast("bigint")
    ends = parts.where("ends IS NOT NULL").select("key", first.alias("first"), "ends").repartition("key").sortWithinPartitions("key", "first")
    hashes = ends.select("key", "ends").mapInArrow(hash_ends, "key binary, ends_sha256 string")
    return summed.join(hashes, "key", "left").na.fill({"ends_sha256": NO_MEMBERS})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block_cells: int = BLOCK_CELLS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one at depth 0 included.

    Returns conv_id (the smallest member), depth in turns, parent_conv_id (the
    parent's conv_id, null for the root), n_convs (members), n_children,
    n_leaves (nodes without children at or below it), saved_tokens (bytes of
    text that the nodes at or below it share: each node's last text for every
    member but one) and ends_sha256 (SHA-256 of the ids of the conversations
    that end at the node, ascending and joined by commas).

    Turns are ordered by number, null first. Turns with the same number keep
    an order that depends only on their contents, and repeated rows are turns of their own. A null role or
    text is an empty one. Rows without an id are left out. ``conversations``
    may list further ids, which count as conversations without turns. Without
    any conversation there is no row.
    """
    told = _sequences(turns, conversations, id_col, turn_col, role_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_cells):
            yield _block_nodes(*block)

    dealt = told.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = materialize(dealt.mapInArrow(run, PARTS), "trie-nodes")
    columns = [field.split()[0] for field in NODES.split(", ")]
    opened = materialize(_join_open_nodes(nodes.where("key IS NOT NULL")), "trie-open-nodes")
    closed = nodes.where("key IS NULL")
    parents = opened.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    below_open = closed.where("above IS NOT NULL").join(parents, "above").withColumn("parent_conv_id", F.col("above_id"))
    return opened.select(columns).union(closed.where("above IS NULL").select(columns)).union(below_open.select(columns))
