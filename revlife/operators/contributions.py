"""How much of contributors' work is undone, and how much of it persists."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.functions import contributor_name
from revlife.operators.joins import join_checked
from revlife.operators.revisions import filter_namespace
from revlife.operators.timeline import place_in_page
from revlife.session import materialize

_LONG_MIN = -(2**63)
DAY_MICROS = 86_400_000_000

# Edits of one page that a window task takes at a time.
BLOCK_ROWS = 100_000
# Steps towards the reputations between two written tables.
STEPS_A_JOB = 4


def _edits_with_text(pages: DataFrame) -> DataFrame:
    """Article edits with their text; an unknown time or id sorts first."""
    rev = F.col("rev")
    return filter_namespace(pages).select(F.col("id").alias("page_id"), F.explode("revision").alias("rev")).select(
        "page_id",
        F.coalesce(F.unix_micros(rev["timestamp"]), F.lit(_LONG_MIN)).alias("at"),
        F.coalesce(rev["id"], F.lit(_LONG_MIN)).alias("revision_id"),
        rev["contributor"]["username"].alias("username"),
        rev["contributor"]["ip"].alias("ip"),
        rev["text"].alias("text"),
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def _distinct_edits(pages: DataFrame) -> DataFrame:
    """Each distinct edit once, with a digest for its text and ``text_order`` among its ties.

    Texts decide the order only between copies of one revision that differ in
    their text. Those few are read again to be compared; no other text is
    shuffled.
    """
    edits = _edits_with_text(pages)
    same = ["page_id", "at", "revision_id"]
    narrow = materialize(edits.select(*same, "username", "ip", _digest("text").alias("digest")).distinct(), "distinct-edits")
    mark = F.xxhash64("digest")
    tied = narrow.where("digest IS NOT NULL").groupBy(*same).agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low <> high").select(*same)
    texts = join_checked(edits.where("text IS NOT NULL"), tied, same, "left_semi").select(*same, "text").distinct()
    places = texts.select(*same, _digest("text").alias("digest"), F.row_number().over(Window.partitionBy(*same).orderBy("text")).alias("place"))
    order = F.when(F.col("digest").isNull(), 0).otherwise(F.coalesce("place", F.lit(1)))
    return narrow.join(places, [*same, "digest"], "left").withColumn("text_order", order).drop("place")


def _outcomes(pages: DataFrame, within: int) -> DataFrame:
    """Each distinct article edit: its contributor, whether another name undid it, and the edits ``after`` it.

    An edit restores a text if one of the ``within`` edits of the page before
    it has the same text; it reverts the edits between itself and the nearest
    of these. Edits are ordered by time, id, text, username and IP.

    Edits get their position in the page first. Blocks of positions, each
    with the few neighbours its edges need, then bound what one task sorts,
    however long the history.
    """
    order = ["at", "revision_id", "text_order", F.col("username").asc_nulls_first(), F.col("ip").asc_nulls_first()]
    edits = materialize(_distinct_edits(pages), "ordered-edits")
    placed = place_in_page(edits, "at", DAY_MICROS, order).select(
        "page_id", "position", contributor_name("username", "ip").alias("contributor"), "digest"
    )
    home, offset = F.floor(F.col("position") / BLOCK_ROWS), F.col("position") % BLOCK_ROWS
    blocks = F.array_compact(
        F.array(home, F.when((home > 0) & (offset < within), home - 1), F.when(offset >= BLOCK_ROWS - within, home + 1))
    )
    shared = placed.withColumn("home", home).withColumn("block", F.explode(blocks))
    history = Window.partitionBy("page_id", "block").orderBy("position")
    before = F.array(*[F.lag("digest", k).over(history) for k in range(1, within + 1)])
    restored = shared.withColumn("before", before).withColumn("back", F.coalesce(F.array_position("before", F.col("digest")), F.lit(0))).drop("before")
    after = F.collect_list(F.struct("back", "contributor")).over(history.rowsBetween(1, within - 1))
    undone = F.exists(
        F.transform("after", lambda b, i: (b["back"] > i + 1) & ~b["contributor"].eqNullSafe(F.col("contributor"))), lambda x: x
    )
    return restored.withColumn("after", after).where("block = home").select("contributor", undone.alias("undone"), "after")


def revert_rates(pages: DataFrame, within: int = 15) -> DataFrame:
    """Share of each contributor's article edits that someone else reverted.

    Reverting is restoring a text that the page had at most ``within`` edits
    before. Undoing one's own edits does not count, and an edit stored twice
    counts once.
    """
    marked = _outcomes(pages, within).select("contributor", F.col("undone").cast("long").alias("undone"))
    return marked.groupBy("contributor").agg(F.count("*").alias("n_revisions"), F.sum("undone").alias("n_reverted")).withColumn(
        "revert_rate", F.col("n_reverted") / F.col("n_revisions")
    )


def reputations(pages: DataFrame, within: int = 15, error: float = 1e-10) -> DataFrame:
    """How far others let each contributor's article edits stand, weighted by their own reputation.

    An edit that another name reverted is worth 0. One that another name
    built on is worth between a half and 1, the more the higher that name's
    reputation. Others, the last of a page or followed by an edit of the same
    name, are not judged. The reputation is the mean worth of the judged
    edits (``n_judged``), 0.5 without any.

    Reputations depend on each other. Each step computes all of them from
    those before and at least halves how far they are off, so the number of
    steps follows from ``error`` alone. Edits are counted per pair of names
    once; steps read only these counts.
    """
    # Keys that are never null: the unknown contributor is one of the names.
    key = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    following = F.get("after", F.lit(0))
    built_on = following.isNotNull() & ~following["contributor"].eqNullSafe(F.col("contributor"))
    edits = _outcomes(pages, within).select(
        key(F.col("contributor")).alias("name"),
        F.when(~F.col("undone") & built_on, key(following["contributor"])).alias("judge"),
        (F.col("undone") | built_on).cast("long").alias("judged"),
    )
    pairs = materialize(edits.groupBy("name", "judge").agg(F.sum("judged").alias("n")), "judged-pairs")
    names = materialize(pairs.groupBy("name").agg(F.sum("n").alias("n_judged")), "judged-names")
    links = pairs.where("judge IS NOT NULL").join(names, "name").select("name", "judge", (F.col("n") / F.col("n_judged")).alias("share"))
    links = materialize(links, "judged-shares")
    unjudged = names.select("name", F.when(F.col("n_judged") == 0, 0.5).otherwise(0.0).alias("worth"))
    found = names.select("name", F.lit(0.5).alias("reputation"))
    steps = ceil(-log2(error))
    for step in range(1, steps + 1):
        judges = found.select(F.col("name").alias("judge"), "reputation")
        worth = links.join(judges, "judge").select("name", (F.col("share") * (1 + F.col("reputation")) / 2).alias("worth"))
        found = worth.union(unjudged).groupBy("name").agg(F.sum("worth").alias("reputation"))
        if step % STEPS_A_JOB == 0:
            found = materialize(found, "reputations")
    return found.join(names, "name").select(F.expr("CASE WHEN name <> '' THEN substring(name, 2) END").alias("contributor"), "n_judged", "reputation")


def _words(edits: DataFrame) -> DataFrame:
    """The distinct words of each edit's text, in place of the text."""
    return edits.withColumn("word", F.explode(F.array_distinct(F.split("text", "[ \t\n\r]+")))).drop("text").where("word <> ''")


def text_survival(pages: DataFrame) -> DataFrame:
    """Share of the words each contributor brought into articles that the latest text holds.

    Each distinct word of a page is credited to the contributor of the
    earliest revision with it (by time, id, then name), so blanking a page
    and restoring it moves no credit. A word survives if a copy of the page's
    latest revision holds it. Revisions without id, time or text are left out.

    One aggregation by page and word finds the first and the last time that
    the page held the word, so a long history is spread over its words. Only
    edits of one page at the same time are read again, to tell them apart.
    """
    edits = _edits_with_text(pages).where(f"at <> {_LONG_MIN} AND revision_id <> {_LONG_MIN} AND text IS NOT NULL")
    edits = edits.select("page_id", "at", "revision_id", contributor_name("username", "ip").alias("contributor"), "text")
    spans = _words(edits).groupBy("page_id", "word").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    authors = materialize(edits.drop("text").distinct(), "edit-authors")
    latest = authors.groupBy("page_id").agg(F.max(F.struct("at", "revision_id")).alias("latest"))
    moments = authors.groupBy("page_id", F.col("at").alias("first_at")).agg(F.count("*").alias("n"), F.min("contributor").alias("contributor"))
    tied = moments.where("n > 1").select("page_id", F.col("first_at").alias("at"))
    told = _words(join_checked(edits, tied, ["page_id", "at"], "left_semi")).groupBy("page_id", "at", "word").agg(
        F.min(F.struct("revision_id", "contributor")).alias("earliest"), F.max("revision_id").alias("last_id")
    )
    told = materialize(told, "words-of-ties")
    firsts = told.select("page_id", F.col("at").alias("first_at"), "word", "earliest")
    lasts = told.select("page_id", F.col("at").alias("last_at"), "word", "last_id")
    found = spans.join(moments.drop("n"), ["page_id", "first_at"]).join(latest, "page_id")
    found = join_checked(join_checked(found, firsts, ["page_id", "first_at", "word"], "left"), lasts, ["page_id", "last_at", "word"], "left")
    last_id = F.coalesce("last_id", F.col("latest")["revision_id"])
    survives = (F.col("last_at") == F.col("latest")["at"]) & (last_id == F.col("latest")["revision_id"])
    credited = found.select(
        F.when(F.col("earliest").isNotNull(), F.col("earliest")["contributor"]).otherwise(F.col("contributor")).alias("contributor"),
        survives.cast("long").alias("survives"),
    )
    return credited.groupBy("contributor").agg(F.count("*").alias("n_words"), F.sum("survives").alias("n_surviving")).withColumn(
        "survival_rate", F.col("n_surviving") / F.col("n_words")
    )
