"""How the words of each source differ from the other sources of its language.

Every group (language, source) gives each kept term a smoothed share ``p`` of a
billion, and two shares differ by ``(p - q)^2 / q``, all in whole numbers. Terms
with equal counts have equal differences, so differences are worked out for
cells of counts with the number of terms in them, not for terms. Cells are
ranked by difference, their sizes are added up from the top, equal differences
are merged, and only the cells that reach the report are expanded into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.llm.words import text_chunks
from revlife.session import materialize

SCALE = 1_000_000_000
# Each byte of a text: A-Z in lower case, all other ASCII is a separator, everything beyond ASCII belongs to a letter.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
# Text that a task counts at a time; a longer single text is taken whole.
CHUNK_BYTES = 4_000_000

COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text that each is in."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(LETTERS), np.uint8)
    letter = data != 0x20
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    start, end = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(end - start))
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[letter]))
    return terms.dictionary_encode(), np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), start, "right")


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its length."""
    start = np.flatnonzero(np.diff(ordered, prepend=-1))
    return start, np.diff(np.append(start, len(ordered)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group, and the number of rows that hold it."""
    for batch in batches:
        names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
        codes = {name: code for code, name in enumerate(dict.fromkeys(names))}
        groups = np.array([codes[name] for name in names], np.int64)
        langs, sources = (pa.array([name[k] for name in codes], pa.string()) for k in (0, 1))
        for row, texts in text_chunks(batch, "text", CHUNK_BYTES):
            terms, text = _terms(texts)
            in_text = np.sort(text << 32 | terms.indices.to_numpy())
            first, n = _runs(in_text)
            in_group = groups[row + (in_text[first] >> 32)] << 32 | in_text[first] & 0xFFFFFFFF
            order = np.argsort(in_group, kind="stable")
            first, docs = _runs(in_group[order])
            group, term = (pa.array(x) for x in (in_group[order][first] >> 32, in_group[order][first] & 0xFFFFFFFF))
            counts = np.add.reduceat(n[order], first) if len(first) else n
            columns = [langs.take(group), sources.take(group), terms.dictionary.take(term).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(docs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def count_terms(documents: DataFrame, min_docs: int = 3) -> DataFrame:
    """Terms in at least ``min_docs`` rows of their language: lang, term, n and groups (source, n), sorted by source.

    ``documents`` has lang, source and text without nulls.
    """
    counted = documents.select("lang", "source", "text").mapInArrow(_count_batches, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("groups"))
    return kept.where(F.col("docs") >= min_docs).drop("docs")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a billion; null where no term is kept."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * ({n} + 1) div nullif({total} + {terms}, 0)")


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def count_cells(kept: DataFrame) -> DataFrame:
    """Cells of equal counts: lang, source, n (in the group), lang_n (in the language) and size, the number of terms."""
    placed = kept.select("lang", F.col("n").alias("lang_n"), F.inline("groups"))
    return placed.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size"))


def _group_sizes(documents: DataFrame, kept: DataFrame, cells: DataFrame) -> DataFrame:
    """Every group of the documents with its count of kept terms, its language's count and number of terms, and its share of an absent term."""
    totals = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("size")).alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    return groups.withColumn("absent", _share("0", "total", "terms"))


def rank_terms(kept: DataFrame, cells: DataFrame, sizes: DataFrame, limit: int = 200) -> DataFrame:
    """The ``limit`` terms that stand out most in each group against its language."""
    cells = cells.join(sizes, ["lang", "source"]).withColumn("p", _share("n", "total", "terms")).withColumn("q", _share("lang_n", "lang_total", "terms"))
    cells = cells.where("p > q").withColumn("value", F.expr(_gap("p", "q"))).select("lang", "source", "n", "lang_n", "size", "value")
    from_top = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size")).withColumn("above", F.coalesce(F.sum("size").over(from_top), F.lit(0)))
    reached = cells.drop("size").join(values.where(F.col("above") < limit).drop("size", "above"), ["lang", "source", "value"])
    placed = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("groups"))
    ranked = placed.join(reached, ["lang", "source", "n", "lang_n"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return ranked.withColumn("rank", _rank()).where(F.col("rank") <= limit)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def rank_sources(kept: DataFrame, cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """All other sources of each group's language, by how far the group's words are from theirs.

    Most terms are absent from most sources. The sum over all terms therefore
    starts from each source's own cells as if the other lacked every term, and
    cells of terms that both have correct it.
    """
    one = sizes.select("lang", "source", "terms", "total", "absent")
    other = sizes.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("absent").alias("item_absent"))
    pairs = one.join(other, "lang").where("source <> item")

    def added(value: str, size: str) -> Column:
        return F.expr(f"CAST({value} AS DECIMAL(20, 0)) * {size}").alias("value")

    neither = _gap("absent", "item_absent")
    start = pairs.select("lang", "source", "item", F.coalesce(added(neither, "terms"), F.lit(0)).alias("value"))
    cells = cells.groupBy("lang", "source", "n").agg(F.sum("size").alias("size"))
    mine = pairs.join(cells, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    mine = mine.select("lang", "source", "item", added(f"({_gap('p', 'item_absent')} - {neither})", "size"))
    theirs = pairs.join(cells.withColumnRenamed("source", "item"), ["lang", "item"]).withColumn("q", _share("n", "item_total", "terms"))
    theirs = theirs.select("lang", "source", "item", added(f"({_gap('absent', 'q')} - {neither})", "size"))

    later = F.expr("slice(groups, place + 2, size(groups))")
    both = kept.select("lang", "groups", F.posexplode("groups").alias("place", "a")).select("lang", "a", F.explode(later).alias("b"))
    both = both.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), F.col("a.n").alias("n"), F.col("b.n").alias("item_n")).agg(F.count("*").alias("size"))
    ways = [F.struct(F.col(s).alias("source"), F.col(i).alias("item"), F.col(n).alias("n"), F.col(m).alias("item_n"), "size") for s, i, n, m in (("source", "item", "n", "item_n"), ("item", "source", "item_n", "n"))]
    both = both.select("lang", F.inline(F.array(*ways)))
    both = both.join(pairs, ["lang", "source", "item"]).withColumn("p", _share("n", "total", "terms")).withColumn("q", _share("item_n", "item_total", "terms"))
    both = both.select("lang", "source", "item", added(f"({_gap('p', 'q')} - {_gap('p', 'item_absent')} - {_gap('absent', 'q')} + {neither})", "size"))

    summed = start.union(mine).union(theirs).union(both).groupBy("lang", "source", "item").agg(F.sum("value").cast("bigint").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", _rank())


def audit_sources(documents: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 3, limit: int = 200) -> DataFrame:
    """What sets each source apart: lang, source, part, item, value and rank, from 1 a group and part.

    Part ``pair`` lists the other sources of the language, part ``term`` up to
    ``limit`` terms that the group uses more than its language does; the
    largest value comes first, ties in the order of the items' UTF-8 bytes. A
    null language, source or text counts as an empty one. Every row is a
    document of its own, also if it repeats another. A group without kept terms still
    has its pairs, with value 0 if the whole language has none.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    documents = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    kept = materialize(count_terms(documents, min_docs), "source-terms")
    cells = materialize(count_cells(kept), "source-cells")
    sizes = materialize(_group_sizes(documents, kept, cells), "source-sizes")
    return rank_sources(kept, cells, sizes).union(rank_terms(kept, cells, sizes, limit))
