"""Composed jobs: dump to Parquet, pages to scores, scores to a database."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlife.operators import revisions, scores
from revlife.schemas import DEFAULT_SNAPSHOT_S
from revlife.sources import dumps
from revlife.sources.pages import read_pages, write_pages
from revlife.sources.tables import read_table_jdbc, write_table_jdbc


def ingest_dump(
    spark: SparkSession,
    paths: str | Sequence[str],
    out: str,
    partition_by: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Convert XML dumps into nested page rows stored as Parquet.

    Complete pages are parsed with the fixed nested schema and written
    clustered by page id; an existing target is refused unless ``mode`` says
    otherwise. Returns the whole and cut-off page counts per file.
    """
    pages = dumps.read_dump_pages(spark, paths, with_text=True)
    write_pages(pages, out, partition_by=partition_by, mode=mode)
    return dumps.count_dump_pages(spark, paths)


def ingest_dump_revisions(spark: SparkSession, paths: str | Sequence[str], out: str, mode: str = "error") -> None:
    """Write dumps as flat revision rows, for pages too large to hold in one value."""
    flat = dumps.dump_revisions_flat(spark, paths)
    flat.write.mode(mode).parquet(out)  # in file order; a shuffle by page would put a hot page into one task


def score_pages(pages: DataFrame, snapshot_s: int = DEFAULT_SNAPSHOT_S, split_by_registration: bool = False) -> DataFrame:
    """Nested pages to ordered contributor scores, as one lazy plan."""
    lifetimes = revisions.revision_lifetimes(revisions.article_revisions(pages), snapshot_s)
    return scores.order_scores(scores.contributor_scores(lifetimes, split_by_registration))


def dump_to_scores(
    spark: SparkSession,
    paths: str | Sequence[str],
    pages_out: str,
    snapshot_s: int = DEFAULT_SNAPSHOT_S,
) -> DataFrame:
    """Score contributors straight from dumps, through Parquet page rows.

    The intermediate pages are written once and scored from the Parquet copy,
    without text. A page that occurs in several files forms one history.
    """
    ingest_dump(spark, paths, pages_out)
    return score_pages(read_pages(spark, pages_out), snapshot_s)


def jdbc_properties(user_var: str = "REVLIFE_DB_USER", password_var: str = "REVLIFE_DB_PASSWORD", driver: str | None = None) -> dict[str, str]:
    """Connection properties with credentials from the environment, never from code."""
    props = {}
    if user_var in os.environ:
        props["user"] = os.environ[user_var]
    if password_var in os.environ:
        props["password"] = os.environ[password_var]
    if driver:
        props["driver"] = driver
    return props


def publish_scores(
    score_rows: DataFrame, url: str, table: str, properties: dict[str, str], preview: int = 20
) -> DataFrame:
    """Replace the score table in a database, read it back and count the rows.

    The first ``preview`` rows are shown in score order, sorted after the
    read because a database does not keep the order rows were written in.
    """
    write_table_jdbc(score_rows, url, table, properties, mode="overwrite")
    back = read_table_jdbc(score_rows.sparkSession, url, table, properties)
    scores.order_scores(back).show(preview, truncate=False)
    return back.agg(F.count(F.lit(1)).alias("n"))


def stage_revisions(revision_rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Replace a working table with the flat article revisions and read it back."""
    write_table_jdbc(revision_rows, url, table, properties, mode="overwrite")
    return read_table_jdbc(revision_rows.sparkSession, url, table, properties)


def write_score_table(score_rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the score table in its stored order as Parquet.

    The global sort range-partitions the rows, so the part files hold
    consecutive ranges of the order and reading them back in file order
    gives the stored order.
    """
    scores.order_scores(score_rows).write.mode(mode).parquet(path)


def write_quarantine(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store quarantined rows in a table of their own; the scored input is untouched."""
    rows.write.mode(mode).parquet(path)
