"""From nested pages to flat revisions and their lifetimes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.functions import contributor_name, is_registered, live_seconds
from revlife.functions import epoch_seconds as epoch_seconds_of
from revlife.operators.successors import match_successor
from revlife.schemas import DEFAULT_SNAPSHOT_S


def filter_namespace(pages: DataFrame, namespaces: Iterable[int] = (0,)) -> DataFrame:
    """Keep pages in the given namespaces; a NULL namespace never matches.

    The predicate reaches the Parquet scan as a pushed filter.
    """
    return pages.where(F.col("ns").isin(list(namespaces)))


def explode_revisions(pages: DataFrame) -> DataFrame:
    """One row per element of ``revision``; NULL or empty histories give none.

    Page fields are copied onto each revision, the two ``id`` fields are
    renamed apart and the contributor struct is flattened. The text is not
    selected, so a page read with a text-free schema never reads it.
    """
    rev = F.col("_rev")
    return pages.select(
        F.col("id").alias("page_id"),
        F.col("title"),
        F.col("ns"),
        F.explode("revision").alias("_rev"),
    ).select(
        "page_id",
        "title",
        "ns",
        rev["id"].alias("revision_id"),
        rev["parentid"].alias("parent_id"),
        rev["timestamp"].alias("ts"),
        rev["contributor"]["username"].alias("username"),
        rev["contributor"]["ip"].alias("ip"),
    )


def flatten_revisions(pages: DataFrame) -> DataFrame:
    """Flat revision table of every namespace (alias of :func:`explode_revisions`)."""
    return explode_revisions(pages)


def flag_registered(revisions: DataFrame) -> DataFrame:
    """Add ``is_registered``: the username has non-zero length (NULL gives False)."""
    return revisions.withColumn("is_registered", is_registered("username"))


def resolve_contributor(revisions: DataFrame) -> DataFrame:
    """Add ``contributor``: the username if non-empty, else the IP, else NULL."""
    return revisions.withColumn("contributor", contributor_name("username", "ip"))


def epoch_seconds(revisions: DataFrame) -> DataFrame:
    """Add ``start_s``: the revision time in whole epoch seconds."""
    return revisions.withColumn("start_s", epoch_seconds_of("ts"))


def with_scoring_columns(revisions: DataFrame) -> DataFrame:
    """Add ``is_registered``, ``contributor`` and ``start_s`` to flat revisions."""
    return epoch_seconds(resolve_contributor(flag_registered(revisions)))


def scoring_columns(revisions: DataFrame) -> DataFrame:
    """The columns scoring needs: page, contributor, ids, start and flag."""
    return with_scoring_columns(revisions).select(
        "title",
        "page_id",
        "contributor",
        "revision_id",
        "parent_id",
        "start_s",
        "is_registered",
    )


def article_revisions(pages: DataFrame, namespaces: Iterable[int] | None = (0,)) -> DataFrame:
    """Scoring input: flat revisions of the chosen namespaces with scoring columns.

    ``namespaces=None`` keeps every page whose namespace is not NULL.
    """
    if namespaces is None:
        kept = pages.where(F.col("ns").isNotNull())
    else:
        kept = filter_namespace(pages, namespaces)
    return scoring_columns(explode_revisions(kept))


def revision_lifetimes(
    revisions: DataFrame,
    snapshot_s: int = DEFAULT_SNAPSHOT_S,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Lifetime of every revision: until the next one of its page, else the snapshot.

    Revisions of a page are ordered by start time with unknown times first,
    then by revision id, so revisions in the same second get a defined order.
    ``end_s`` is the next start; ``live_seconds`` is NULL when the start is.
    """
    matched = match_successor(revisions, max_group_rows=max_group_rows)
    return matched.withColumn("live_seconds", live_seconds("start_s", "end_s", snapshot_s))


def lifetime_table(lifetimes: DataFrame) -> DataFrame:
    """The stored column order of the lifetime table."""
    return lifetimes.select(
        "page_id",
        "title",
        "revision_id",
        "parent_id",
        "contributor",
        "is_registered",
        "start_s",
        "end_s",
        "live_seconds",
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_articles(pages: DataFrame) -> DataFrame:
    """Number of page rows in namespace 0, empty histories included."""
    return count_rows(filter_namespace(pages))


def count_revisions(pages: DataFrame) -> DataFrame:
    """Number of revisions of namespace-0 page rows.

    Summing array sizes counts every element without exploding the arrays;
    the scan reads one nested leaf column to learn the sizes.
    """
    sizes = filter_namespace(pages).select(F.size(F.col("revision")["id"]).alias("k"))
    return sizes.agg(
        F.coalesce(F.sum(F.when(F.col("k") > 0, F.col("k"))), F.lit(0)).cast("long").alias("n")
    )


def approx_revision_count(pages: DataFrame, sample_fraction: float | None = None) -> DataFrame:
    """A fast estimate of the number of article revisions.

    With no fraction, the estimate is the sum of history sizes, which needs
    no explode and no shuffle and is exact. With a fraction, page rows are
    sampled and the sampled sizes scaled up, for inputs too large to scan.
    """
    if sample_fraction is None:
        return count_revisions(pages)
    sizes = (
        filter_namespace(pages)
        .sample(withReplacement=False, fraction=sample_fraction, seed=17)
        .select(F.size(F.col("revision")["id"]).alias("k"))
    )
    return sizes.agg(
        F.round(
            F.coalesce(F.sum(F.when(F.col("k") > 0, F.col("k"))), F.lit(0)) / F.lit(sample_fraction)
        )
        .cast("long")
        .alias("n")
    )
