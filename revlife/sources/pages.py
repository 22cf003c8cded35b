"""Stored page tables in Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlife.schemas import page_schema

# Stored bytes of pages for which a set of datasets has a folder, as Spark estimates them.
FOLDER_BYTES = 64_000_000


def read_pages(
    spark: SparkSession,
    roots: str | Sequence[str],
    with_text: bool = False,
    extra_fields: Sequence[T.StructField] = (),
) -> DataFrame:
    """Scan one or more page datasets with a fixed schema and union them all.

    Without text the revision struct omits its ``text`` field, so the Parquet
    scan never reads the largest column. Every root is read and duplicates
    are kept: overlapping datasets count twice, as stored. Each root is its
    own scan, so roots laid out in partition directories are discovered
    separately and unioned by name; columns that only name directories are
    left out.
    """
    if isinstance(roots, str):
        roots = [roots]
    schema = page_schema(with_text)
    for field in extra_fields:
        schema = schema.add(field)
    frames = [spark.read.schema(schema).parquet(root).select(*schema.names) for root in roots]
    return union_pages(frames)


def find_pages(spark: SparkSession, roots: str | Sequence[str], ids: Sequence[int], with_text: bool = False) -> DataFrame:
    """Stored rows of a few pages.

    The ids reach the Parquet scan, which skips row groups whose Bloom filter
    rules them out; :func:`write_pages` stores these filters.
    """
    return read_pages(spark, roots, with_text).where(F.col("id").isin(list(ids)))


def union_pages(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate page frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def cluster_pages(pages: DataFrame, n: int | None = None, key: str = "id") -> DataFrame:
    """Hash-partition pages by id so each page's copies are written together."""
    return pages.repartition(n, key) if n else pages.repartition(key)


def cap_partitions(df: DataFrame, n: int = 1000, shuffle: bool = False) -> DataFrame:
    """Lower the partition count to at most ``n``; optionally with a shuffle."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def write_pages(
    pages: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    mode: str = "error",
    cluster_by: str | Sequence[str] | None = "id",
) -> None:
    """Write nested page rows as Parquet, failing if the target exists.

    Rows are clustered by page id, so every copy of a page lands in the same
    file and files hold contiguous pages. ``partition_by`` adds one directory
    per key value; per-page directories suit small inputs only. Row groups get
    a Bloom filter of their page ids, so that :func:`find_pages` can skip them.
    """
    out = pages
    if cluster_by:
        keys = [cluster_by] if isinstance(cluster_by, str) else list(cluster_by)
        out = out.repartition(*keys).sortWithinPartitions(*keys)
    writer = (
        out.write.mode(mode)
        .option("parquet.bloom.filter.enabled#id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the ids that a row group holds
    )
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_datasets_by_key(df: DataFrame, base: str, key: str, mode: str = "error", folder_bytes: int = FOLDER_BYTES) -> list[str]:
    """Write the pages of each distinct ``key`` value as a dataset of its own, partitioned by page id.

    Page ids are dealt over folders whose number follows the size of ``df``;
    a folder for every page would cost a file each. One job writes all
    datasets. The number of distinct keys must be small (dataset roots, not
    pages). Returns the written roots; rows without a key belong to none.
    """
    values = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).collect()]
    places = df.sparkSession.createDataFrame(list(enumerate(values)), f"dataset int, `{key}` {df.schema[key].dataType.simpleString()}")
    folders = 1 + df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() // folder_bytes
    placed = df.join(F.broadcast(places), key).drop(key).withColumn("id_folder", F.pmod(F.hash("id"), F.lit(folders)))
    layout = ["dataset", "id_folder"]
    write_pages(placed, base, partition_by=layout, mode=mode, cluster_by=layout)
    return [f"{base.rstrip('/')}/dataset={i}" for i in range(len(values))]
