"""Edit trees: parent links, forks, roots and depths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.operators.successors import match_successor
from revlife.session import checkpoint_root, materialize


def revision_nodes(revisions: DataFrame) -> DataFrame:
    """Distinct (page_id, revision_id, parent_id) with a known revision id."""
    return (
        revisions.where(F.col("revision_id").isNotNull())
        .select("page_id", "revision_id", "parent_id")
        .distinct()
    )


def revision_forks(revisions: DataFrame) -> DataFrame:
    """Revisions that two or more distinct later revisions were based on.

    The parent may name no stored revision; it is reported as it is linked.
    """
    nodes = revision_nodes(revisions).where(F.col("parent_id").isNotNull())
    forks = nodes.groupBy("page_id", "parent_id").agg(
        F.count(F.lit(1)).alias("n_children"),
        F.array_sort(F.collect_list("revision_id")).alias("child_ids"),
    )
    return forks.where(F.col("n_children") >= 2).select(
        "page_id", F.col("parent_id").alias("revision_id"), "n_children", "child_ids"
    )


def successor_mismatches(revisions: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Revisions whose next revision in time is not one of their children.

    Revisions are taken once per distinct (page, id, parent, start). A
    revision with children but no successor, or whose successor is not a
    child, is where time order and parent links disagree.
    """
    distinct = materialize(
        revisions.where(F.col("revision_id").isNotNull())
        .select("page_id", "revision_id", "parent_id", "start_s")
        .distinct(),
        "distinct-links",
    )
    timed = match_successor(distinct, max_group_rows=max_group_rows, with_next_id=True)
    children = (
        distinct.where(F.col("parent_id").isNotNull())
        .groupBy("page_id", "parent_id")
        .agg(F.array_sort(F.collect_set("revision_id")).alias("child_ids"))
        .withColumnRenamed("parent_id", "revision_id")
    )
    joined = timed.join(children, ["page_id", "revision_id"], "left").withColumn(
        "child_ids", F.coalesce("child_ids", F.array().cast("array<bigint>"))
    )
    mismatch = (F.col("next_id").isNull() & (F.size("child_ids") > 0)) | (
        F.col("next_id").isNotNull() & ~F.array_contains("child_ids", F.col("next_id"))
    )
    return joined.where(mismatch).select("page_id", "revision_id", "next_id", "child_ids")


def revision_lineage(revisions: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root revision and depth of every revision in its page's edit tree.

    A revision links to the revision of its page whose id is its parent id
    (the smallest, if copies disagree). A root has no parent or a parent
    that names no revision of the page. Pointer jumping doubles the distance
    each link covers per round, so a chain of length L resolves in about
    log2(L) jumps; each jump is a join, and every second result is
    checkpointed to cut the lineage. When a round resolves nothing, the
    revisions left lead into a cycle and get NULL root and depth.
    """
    spark = revisions.sparkSession
    checkpoint_root(spark)
    # The smallest parent id is the same with or without repeated copies,
    # so one grouping (with partial aggregation) replaces a distinct.
    nodes = (
        revisions.where(F.col("revision_id").isNotNull())
        .groupBy("page_id", "revision_id")
        .agg(F.min("parent_id").alias("parent_id"))
    )
    keys = nodes.select(
        F.col("page_id").alias("_k_page"),
        F.col("revision_id").alias("_k_rev"),
        F.col("parent_id").alias("_k_parent"),
    )
    linked = nodes.join(
        keys,
        (F.col("page_id") == F.col("_k_page")) & (F.col("parent_id") == F.col("_k_rev")),
        "left",
    )
    # A parent id that names a stored revision of the page is a link.
    has_link = F.col("_k_rev").isNotNull()
    state = linked.select(
        "page_id",
        "revision_id",
        F.when(has_link, F.col("parent_id")).otherwise(F.col("revision_id")).alias("anc"),
        F.when(has_link, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("depth"),
        F.when(has_link, F.lit(None).cast("boolean")).otherwise(F.lit(True)).alias("done"),
    )
    # ``done`` is NULL for linked revisions until their ancestor is known to
    # be a root; one lookup settles the first link.
    state = _jump(state, first=True).checkpoint(eager=True)
    open_count = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if open_count == 0:
            break
        # Two jumps per checkpoint: each still resolves at least one
        # revision while chains remain, so the stopping rule holds.
        state = _jump(_jump(state, first=False), first=False).checkpoint(eager=True)
        remaining = state.where(~F.col("done")).count()
        if remaining == open_count:
            break
        open_count = remaining
    return state.select(
        "page_id",
        "revision_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def _jump(state: DataFrame, first: bool) -> DataFrame:
    """One pointer-jumping round over the revisions not yet at a root."""
    if first:
        pending = state.where(F.col("done").isNull())
    else:
        pending = state.where(~F.col("done"))
    settled = state.where(F.col("done")) if not first else state.where(F.col("done").isNotNull())
    target = state.select(
        F.col("page_id").alias("_t_page"),
        F.col("revision_id").alias("_t_rev"),
        F.col("anc").alias("_t_anc"),
        F.col("depth").alias("_t_depth"),
        F.col("done").alias("_t_done"),
    )
    joined = pending.join(
        target,
        (F.col("page_id") == F.col("_t_page")) & (F.col("anc") == F.col("_t_rev")),
        "left",
    )
    if first:
        # The ancestor is the parent; it is a root exactly when its own state
        # says it is its own ancestor at depth 0.
        advanced = joined.select(
            "page_id",
            "revision_id",
            "anc",
            "depth",
            F.coalesce(F.col("_t_depth") == 0, F.lit(False)).alias("done"),
        )
    else:
        advanced = joined.select(
            "page_id",
            "revision_id",
            F.col("_t_anc").alias("anc"),
            (F.col("depth") + F.col("_t_depth")).alias("depth"),
            F.coalesce(F.col("_t_done"), F.lit(False)).alias("done"),
        )
    return settled.unionByName(advanced)
