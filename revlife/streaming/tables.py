"""Tables written one micro-batch at a time, safely replayable.

Each micro-batch writes its rows into its own ``batch_id=N`` partition with
dynamic partition overwrite, so a batch that is replayed after a failure
replaces exactly what it wrote before: nothing is lost or doubled.

Keyed tables are kept as versioned rows: every batch appends the new value
of each key it touched, and readers take each key's latest batch.

Histories are kept in bucket folders by key: a batch that needs the past of a
few keys opens only the buckets that these keys fall into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlife.operators.joins import join_checked

# Bucket folders of a history. A running job must keep its number.
HISTORY_BUCKETS = 64


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a replay.

    The number of files follows the size of the rows, not the number of tasks.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def publish_batch(df: DataFrame, batch_id: int, path: str, schema: str) -> None:
    """Write one micro-batch's rows once, for a table that other streams follow.

    A stream tells files apart by name, so rewriting a published batch under
    new names would deliver its rows again. The partition appears whole when
    its write commits; a replay that finds it leaves it as it is, but still
    computes the rows, because that also updates the state behind them.
    """
    written = read_batches_or_empty(df.sparkSession, path, schema)
    if written.where(F.col("batch_id") == batch_id).isEmpty():
        write_batch(df, batch_id, path)
    else:
        df.write.format("noop").mode("overwrite").save()


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest written version of every key, by a partial aggregation.

    A key rewritten in many batches sends one candidate per task, not all
    its versions, to the final step.
    """
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    )
    order = [c for c in versions.columns if c != "batch_id"]
    return latest.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in order])


def read_batches_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written so far, or no rows before the first batch has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_history(df: DataFrame, batch_id: int, path: str, key: str, buckets: int = HISTORY_BUCKETS) -> None:
    """Append one micro-batch's rows to a history, replacing a replay.

    Rows of a bucket are gathered into few files; a bucket with very many rows
    is split over several tasks.
    """
    (
        df.withColumn("bucket", _bucket_of(key, buckets))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch_id")
        .parquet(path)
    )


def read_history(
    keys: DataFrame, batch_id: int, path: str, schema: str, key: str, buckets: int = HISTORY_BUCKETS
) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote for the given keys, each with the columns of ``keys``.

    ``keys`` has one row per key. ``schema`` names the columns of the history.
    Buckets without any of the keys are never opened.
    """
    touched = [r.bucket for r in keys.select(_bucket_of(key, buckets).alias("bucket")).distinct().collect()]  # at most all buckets
    rows = read_batches_or_empty(keys.sparkSession, path, f"{schema}, bucket INT, batch_id BIGINT")
    rows = rows.where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
    return join_checked(rows.drop("bucket", "batch_id"), keys, key)
