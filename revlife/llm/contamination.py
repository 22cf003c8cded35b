"""Find passages of test items in training text through a positional inverted index.

The index holds a posting (term, document, position) for every place where two
consecutive training words are also consecutive in a test item; a term is such
a pair of words, which is far rarer than either word. A passage is looked up by
its rarest term first. That term's postings, moved back by its place in the
passage, give the candidate starts; the postings of the other terms, moved in
the same way, must then agree. Everything is DataFrame joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.session import materialize

# Terms of the test items that may be broadcast to the index build; more are joined by a shuffle.
MAX_BROADCAST_TERMS = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: A-Z in lower case; ASCII other than letters and digits separates them."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """(word, next) of an array of words; the last word has a null next."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def _small(df: DataFrame, limit: int) -> DataFrame:
    """Marked for broadcast if it has at most ``limit`` rows. ``df`` is read from a written table."""
    return F.broadcast(df) if df.count() <= limit else df


def test_passages(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 13) -> tuple[DataFrame, DataFrame]:
    """Distinct passages (passage, size, word, next, at) by term, and which items hold them (passage, item).

    A passage is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one passage. Its terms are its pairs of consecutive
    words, or its only word with a null next. Items without id or words have none.
    """
    words = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words")).where("item IS NOT NULL AND size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    held = words.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), window).alias("words"))
    distinct = held.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("passage", F.monotonically_increasing_id())
    distinct = materialize(distinct, "passages")
    terms = distinct.select("passage", F.size("words").alias("size"), F.posexplode(_pairs(F.col("words"))).alias("at", "term"))
    terms = terms.where("term.next IS NOT NULL OR size = 1").select("passage", "size", F.col("term.word").alias("word"), F.col("term.next").alias("next"), "at")
    return terms, distinct.select("passage", F.explode("items").alias("item"))


def build_index(documents: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored postings (term, doc, position) of the given terms (term, word, next) in all documents.

    A posting is stored once, however many rows repeat its document, because matches count postings.
    """
    pairs, singles = terms.where("next IS NOT NULL"), terms.where("next IS NULL").select("term", "word")
    tokens = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.posexplode(_pairs(words_of(F.col(text_col)))).alias("position", "token"))
    tokens = tokens.select("doc", "position", F.col("token.word").alias("word"), F.col("token.next").alias("next"))
    postings = tokens.join(_small(pairs, MAX_BROADCAST_TERMS), ["word", "next"]).select("term", "doc", "position")
    if singles.count():
        postings = postings.union(tokens.join(_small(singles, MAX_BROADCAST_TERMS), "word").select("term", "doc", "position"))
    return materialize(postings.distinct(), "postings")


def find_passages(documents: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text", slack: int = 0, share: float = 1.0) -> DataFrame:
    """Occurrences (doc, passage, start, size, found) of passages in documents.

    With ``slack`` 0 and ``share`` 1 these are the exact phrase matches. For
    proximity matches, a term may stand up to ``slack`` words from its place
    as seen from the rarest term, and ``share`` of the terms must be found.
    """
    vocabulary = materialize(terms.select("word", "next").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    terms = materialize(terms.join(vocabulary, terms.word.eqNullSafe(vocabulary.word) & terms.next.eqNullSafe(vocabulary.next)).select("passage", "size", "at", "term"), "passage-terms")
    postings = build_index(documents, vocabulary, id_col, text_col)
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ranked = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    by_rarity = Window.partitionBy("passage").orderBy("n", "at")
    ranked = materialize(ranked.withColumn("rank", F.row_number().over(by_rarity)), "ranked-terms")
    few = ranked.count() <= MAX_BROADCAST_TERMS
    hint = F.broadcast if few else lambda df: df
    needed = F.greatest(F.lit(1), F.ceil(F.lit(share) * (F.col("size") - 1)))
    # If m terms may be missing, one of the m + 1 rarest is present.
    rarest = ranked.where((F.col("n") > 0) & (F.col("rank") <= F.greatest(F.lit(1), F.col("size") - needed)))
    rarest = rarest.select("passage", "size", "term", F.col("at").alias("from"))
    begun = postings.join(hint(rarest), "term").select("passage", "size", "doc", "from", (F.col("position") - F.col("from")).alias("start"))
    begun = begun.where("start >= 0") if share == 1 else begun
    others = ranked.select("passage", "term", "at")
    wanted = begun.join(hint(others), "passage").where("at <> from").select("passage", "doc", "start", "from", "term", "at", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift"))
    wanted = wanted.withColumn("position", F.col("start") + F.col("at") + F.col("shift"))
    agreed = wanted.join(postings, ["doc", "position", "term"]).groupBy("doc", "passage", "start", "from").agg((F.count_distinct("at") if slack else F.count("*")).alias("others"))
    found = begun.join(agreed, ["doc", "passage", "start", "from"], "left").withColumn("found", 1 + F.coalesce("others", F.lit(0)))
    return found.where(F.col("found") >= needed).select("doc", "passage", "start", "size", "found")


def contaminated_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13, one_in: int = 20) -> DataFrame:
    """How much of each document is passages of test items.

    Returns one row per document with an id: the id, n_words, n_hit (words
    inside any occurrence of a passage), n_items (items with an occurring
    passage), items_sha256 (SHA-256 of their ids, sorted as strings and joined
    by commas) and contaminated (words are hit, and they are at least one
    in ``one_in``). Null and empty texts have no words. Rows that
    share an id are read as one document, and each gets its row.
    """
    terms, holders = test_passages(items, item_id_col, item_text_col, window)
    found = materialize(find_passages(documents, terms, id_col, text_col).select("doc", "passage", "start", "size").distinct(), "occurrences")
    before = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = found.select("doc", "start", "size").distinct().withColumn("seen", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = covered.groupBy("doc").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("seen", "start"))).alias("n_hit"))
    held = found.select("doc", "passage").distinct().join(holders, "passage").groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    marks = hits.join(held, "doc").select(F.col("doc").alias("marked"), "n_hit", "items")
    sizes = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.greatest(F.size(words_of(F.col(text_col))), F.lit(0)).cast("bigint").alias("n_words"))
    result = sizes.join(marks, sizes.id == marks.marked, "left")
    n_hit, items = F.coalesce("n_hit", F.lit(0)).cast("bigint"), F.coalesce("items", F.array().cast("array<string>"))
    return result.select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
