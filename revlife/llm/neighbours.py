"""Approximate nearest neighbours through a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first. The index stores blocks of vectors with one posting list per
pivot: the place that each vector of the block gives it. A query walks its own
pivots through the lists and adds up how far the places differ (the footrule
distance); vectors near each other see the pivots in nearly the same order. The
best share of every block is then ranked by true distance.

Queries are packed into blocks as well, and every block of queries meets every
block of the index, so work is spread over any number of tasks, whatever copies
or clusters the vectors hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.session import materialize

PIVOTS = 128
BLOCK = 4_096
QUERY_BLOCK = 512
LEAST_RERANKED = 128

PACKED = "ids binary, vectors binary, places binary"


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of every pivot in each vector's order, one row per pivot."""
    order = np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.ascontiguousarray(places.T)


def build_index(vectors: DataFrame, pivots: np.ndarray, block: int = BLOCK) -> DataFrame:
    """Stored blocks of the vectors (id, vector) with their posting lists."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch.slice(at, block)
                ids = part.column("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                rows = part.column("vector").flatten().to_numpy().reshape(len(part), -1)[order]
                packed = (ids[order].tobytes(), rows.tobytes(), _places(rows, pivots).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], ["ids", "vectors", "places"])

    return materialize(vectors.mapInArrow(pack, PACKED), "vector-index")


def _search(size: int, k: int, share: float):
    def nearest(row: dict) -> tuple[np.ndarray, ...]:
        ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
        rows, queries = np.frombuffer(row["vectors"]).reshape(-1, size), np.frombuffer(row["query_vectors"]).reshape(-1, size)
        postings, wanted = np.frombuffer(row["places"], np.int16).reshape(-1, len(ids)), np.frombuffer(row["query_places"], np.int16).reshape(-1, len(own))
        n = max(LEAST_RERANKED, k + 1, int(np.ceil(share * len(ids))))
        found = []
        for q in range(len(own)):
            apart = np.abs(postings - wanted[:, q, None]).sum(0, dtype=np.int32)
            best = np.argsort(apart, kind="stable")[:n]
            best = best[ids[best] != own[q]]
            distance = np.sqrt(((rows[best] - queries[q]) ** 2).sum(1))
            top = np.lexsort((ids[best], distance))[:k]
            found.append((np.full(len(top), own[q]), ids[best][top], distance[top]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in nearest(batch.slice(at, 1).to_pylist()[0])], ["query_id", "id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, share: float = 0.2, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` nearest found of every row where ``queries`` holds, among all other rows.

    Returns (query_id, rank, id, score), nearest first and ties to the smaller
    id; score is the Euclidean distance of the original vectors in double
    precision. ``share`` is the part of every block that is ranked by true
    distance: 1 makes the search exact. Rows without an id and vectors that
    are null, zero, or hold null or non-finite components take no part, nor
    do those of another length than most.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    rows = rows.where(F.size("vector") == size)
    seen = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    points = np.array([r.vector for r in seen], float).reshape(-1, size)
    index = build_index(rows.select("id", "vector"), points)
    asked = build_index(rows.where("asks").select("id", "vector"), points, QUERY_BLOCK)
    asked = asked.toDF("query_ids", "query_vectors", "query_places")
    # Blocks, not rows, are combined: the stated queries against the whole index.
    found = index.repartition(index.sparkSession.sparkContext.defaultParallelism).crossJoin(asked).mapInArrow(_search(size, k, share), "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
