"""Session settings the operators rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "revlife", **conf) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution.

    Lifetimes are differences of epoch seconds, so the session time zone must
    be UTC for timestamps without a zone to mean the same instant everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage there; it must be on storage every
    executor can reach, so it is taken from ``spark.checkpoint.dir`` and
    never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the checkpoint root.

    Jobs that read an expensive intermediate twice (a value and its range,
    rows and their per-group totals) read this copy instead of computing it
    again; the copy also cuts the lineage, so a lost executor never forces a
    recomputation from the raw tables. Column pruning still applies to the
    read-back.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
