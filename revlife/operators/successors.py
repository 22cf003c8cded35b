"""Matching each revision with the one that replaced it.

Two methods exist. :func:`match_successor` takes the next revision of the
same page in time; :func:`match_successor_by_parent` follows parent links.
They agree only where a page's parent chain follows its time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.functions import live_seconds
from revlife.schemas import DEFAULT_SNAPSHOT_S
from revlife.session import materialize

# Above this many revisions a page is split into ordered chunks, so one
# window task never has to sort a whole hot page.
DEFAULT_MAX_GROUP_ROWS = 4_000_000

# Sampled keys per chunk; more samples give more even chunks.
SAMPLES_PER_CHUNK = 16

_LONG_MIN = -(2**63)
_HASH_SPACE = 1 << 30


def order_key() -> Column:
    """The page order as one comparable struct: start (unknown first), then id."""
    return F.struct(
        F.coalesce(F.col("start_s"), F.lit(_LONG_MIN)).alias("s"),
        F.coalesce(F.col("revision_id"), F.lit(_LONG_MIN)).alias("r"),
    )


def _hot_pages(keyed: DataFrame, group: list[str], max_group_rows: int) -> DataFrame | None:
    """The pages holding more than ``max_group_rows`` rows, with what splits them; None without any.

    Counting rows per page reads the page column alone. Only hot pages are
    then sampled: every ``SAMPLES_PER_CHUNK``-th of a hash-chosen set of
    order keys starts a chunk, and a key shared by very many rows, such as
    thousands of copies of one revision, recurs in a random sample of rows.
    In any other page the whole page already fits one window task.

    The result has at most rows / max_group_rows pages and boundaries and
    twice that many hot keys, which bounds what is broadcast. It is written
    and read back: a sample drawn again after a lost executor could differ,
    and rows would be dropped or repeated between the branches that use it.
    """
    large = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_group_rows).select(*group)
    if large.isEmpty():
        return None
    large = materialize(large, "large-pages")
    frac = min(1.0, SAMPLES_PER_CHUNK / float(max_group_rows))
    rows = keyed.join(F.broadcast(large), group)
    hashed = F.pmod(
        F.xxhash64(*[F.col(g) for g in group], F.col("start_s"), F.col("revision_id")),
        F.lit(_HASH_SPACE),
    ) < F.lit(int(frac * _HASH_SPACE))
    bounds = rows.where(hashed).groupBy(*group).agg(F.array_sort(F.collect_set("_k")).alias("_sample"))
    bounds = bounds.select(*group, F.filter("_sample", lambda k, i: (i + 1) % SAMPLES_PER_CHUNK == 0).alias("_bounds"))
    hits = rows.where(F.rand(29) < F.lit(frac)).groupBy(*group, "_k").agg(F.count(F.lit(1)).alias("_hits"))
    keys = hits.where(F.col("_hits") >= SAMPLES_PER_CHUNK // 2).groupBy(*group).agg(F.collect_list("_k").alias("_hot_keys"))
    return materialize(large.join(bounds, group, "left").join(keys, group, "left"), "hot-pages")


def _collapse_copies(keyed: DataFrame, group: list[str], hot_keys: DataFrame) -> DataFrame:
    """Rows with a ``_copies`` count: hot copy groups collapsed, others as they are.

    The hot rows are collapsed by a group-by over all their columns, whose
    partial aggregation merges copies before anything is shuffled.
    """
    flagged = keyed.join(F.broadcast(hot_keys.withColumn("_hot_copy", F.lit(True))), [*group, "_k"], "left")
    cols = list(keyed.columns)
    cold = flagged.where(F.col("_hot_copy").isNull()).select(*cols, F.lit(1).cast("long").alias("_copies"))
    hot = (
        flagged.where(F.col("_hot_copy").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return cold.unionByName(hot)


# Copies of one collapsed row are generated this many at a time.
_EXPAND_PIECE = 100_000


def _count_at_most(bounds: Column, key: Column, longest: int) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search.

    A fixed number of halving steps (enough for the longest array) replaces
    a scan of every boundary, so a row of a hot page costs O(log chunks).
    """
    steps = max(1, int(longest).bit_length())
    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def halve(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = ((lo + hi) / 2).cast("int")
        right = F.struct((mid + 1).alias("lo"), hi.alias("hi"))
        left = F.struct(lo.alias("lo"), mid.alias("hi"))
        probe = F.when(F.element_at(bounds, mid + 1) <= key, right).otherwise(left)
        return F.when(lo >= hi, acc).otherwise(probe)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["lo"]


def _page_window(group: list[str], extra: list[str]) -> Window:
    return Window.partitionBy(*group, *extra).orderBy(
        F.col("start_s").asc_nulls_first(), F.col("revision_id").asc_nulls_first()
    )


def match_successor(
    revisions: DataFrame,
    group: str | list[str] = "page_id",
    max_group_rows: int | None = None,
    with_next_id: bool = False,
) -> DataFrame:
    """Add ``end_s``: the start of the next revision of the same page.

    Pages are ordered by ``start_s`` with NULL first, then ``revision_id``.
    The last revision of a page gets a NULL ``end_s``. ``with_next_id`` also
    adds ``next_id``, the id of that next revision. ``group`` may name several
    columns, such as a dataset root and the page id.

    A small job first looks for pages with more than ``max_group_rows``
    revisions. Without such pages
    each page is one window partition and nothing else is added to the plan.
    A hot page is cut into contiguous chunks at sampled order keys, each
    chunk is its own window partition, and a chunk's last revision takes its
    end from the next chunk's first key, which is known exactly because
    every boundary is the key of a real revision.

    Rows tied on the whole order key cannot be cut apart, so a very large
    tie group in a hot page (many copies of one revision) is collapsed to
    one row with a copy count before the window and expanded after it: all
    copies but the last end at their own start, and the last ends at the
    next key.
    """
    limit = max_group_rows or DEFAULT_MAX_GROUP_ROWS
    group = [group] if isinstance(group, str) else list(group)
    keyed = revisions.withColumn("_k", order_key())
    hot = _hot_pages(keyed, group, limit)
    if hot is None:
        w = _page_window(group, [])
        out = keyed.withColumn("end_s", F.lead("start_s").over(w))
        if with_next_id:
            out = out.withColumn("next_id", F.lead("revision_id").over(w))
        return out.drop("_k")

    hot_keys = hot.select(*group, F.explode("_hot_keys").alias("_k"))
    work = _collapse_copies(keyed, group, hot_keys)
    most = hot.agg(F.max(F.size("_bounds"))).first()[0] or 0
    chunked = (
        work.join(F.broadcast(hot.select(*group, "_bounds")), group, "left")
        .withColumn(
            "_chunk",
            F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(
                _count_at_most(F.col("_bounds"), F.col("_k"), most)
            ),
        )
        .withColumn(
            "_chunk_next",
            F.when(F.col("_chunk") < F.size("_bounds"), F.element_at("_bounds", F.col("_chunk") + 1)),
        )
        .drop("_bounds")
    )
    w = _page_window(group, ["_chunk"])
    nxt = chunked.withColumn("_next_s", F.lead("start_s").over(w)).withColumn(
        "_is_last", F.lead(F.lit(True)).over(w).isNull()
    )
    if with_next_id:
        nxt = nxt.withColumn("_next_r", F.lead("revision_id").over(w))

    def _from_bound(field: str) -> Column:
        v = F.col("_chunk_next")[field]
        return F.when(v != F.lit(_LONG_MIN), v)

    last_end = F.when(F.col("_is_last"), _from_bound("s")).otherwise(F.col("_next_s"))
    # Copy j of a row with c copies: every copy but the last is followed by
    # another copy of itself. Copies are generated in bounded pieces.
    piece = F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / F.lit(_EXPAND_PIECE)).cast("long"))
    )
    expanded = nxt.withColumn("_piece", piece).withColumn(
        "_j",
        F.explode(
            F.sequence(
                F.col("_piece") * _EXPAND_PIECE,
                F.least(F.col("_copies"), (F.col("_piece") + 1) * _EXPAND_PIECE) - 1,
            )
        ),
    )
    is_final_copy = F.col("_j") == F.col("_copies") - 1
    out = expanded.withColumn("end_s", F.when(is_final_copy, last_end).otherwise(F.col("start_s")))
    if with_next_id:
        last_next = F.when(F.col("_is_last"), _from_bound("r")).otherwise(F.col("_next_r"))
        out = out.withColumn("next_id", F.when(is_final_copy, last_next).otherwise(F.col("revision_id")))
    helpers = ["_k", "_copies", "_chunk", "_chunk_next", "_next_s", "_next_r", "_is_last", "_piece", "_j"]
    return out.drop(*[h for h in helpers if h in out.columns])


def match_successor_by_parent(revisions: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each revision with every revision based on it, through parent links.

    An equi-join on page id and ``parent_id = revision_id``; the child's start
    becomes ``end_s`` and its id ``child_id``. NULL ids never match, a
    revision with two children gives two rows and copies multiply pairs.
    ``how='left'`` keeps revisions without children, with NULL child fields.
    """
    a = revisions.alias("a")
    children = revisions.select(
        F.col("page_id").alias("_c_page"),
        F.col("parent_id").alias("_c_parent"),
        F.col("revision_id").alias("child_id"),
        F.col("start_s").alias("end_s"),
    ).where(F.col("_c_parent").isNotNull())
    joined = a.join(
        children,
        (F.col("a.page_id") == F.col("_c_page")) & (F.col("a.revision_id") == F.col("_c_parent")),
        how,
    )
    return joined.drop("_c_page", "_c_parent")


def parent_lifetimes(revisions: DataFrame, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Lifetimes through parent links: until each child, else until the snapshot."""
    matched = match_successor_by_parent(revisions, how="left")
    return matched.withColumn("live_seconds", live_seconds("start_s", "end_s", snapshot_s))


def parent_lifetime_totals(revisions: DataFrame, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Each revision once, with its lifetimes through parent links added up.

    ``live_seconds`` is their sum and ``n_lives`` their number. Children are
    added up before the join, so copies of a page never multiply into pairs.
    """
    children = revisions.where(F.col("parent_id").isNotNull()).groupBy(
        F.col("page_id").alias("_c_page"), F.col("parent_id").alias("_c_parent")
    ).agg(F.count(F.lit(1)).alias("n_lives"), F.sum(F.coalesce("start_s", F.lit(snapshot_s))).alias("_ends"))
    joined = revisions.join(
        children, (F.col("page_id") == F.col("_c_page")) & (F.col("revision_id") == F.col("_c_parent")), "left"
    ).withColumn("n_lives", F.coalesce("n_lives", F.lit(1)))
    total = F.coalesce("_ends", F.lit(snapshot_s)) - F.col("n_lives") * F.col("start_s")
    return joined.withColumn("live_seconds", total).drop("_c_page", "_c_parent", "_ends")
