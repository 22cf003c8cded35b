"""Delete runs of lines that occur earlier in the corpus.

Every document is a sequence of line ids. Prefix doubling names the runs of 1, 2,
4, ... lines from every line: the name of twice the length is made of a run's own
name and the name of the run that many lines on. From each line, and to each line,
the shortest run with ``min_words`` words is named. The first of equal runs keeps
its lines, the others lose theirs. Longer repeated runs are unions of these, so no
suffixes are ordered, no common prefixes are measured and no longest runs are formed.

Names are 128-bit digests rather than ranks: they need no global sort and deal hot
lines out evenly. No run needs more than ``min_words`` lines to reach as many words,
so doubling stops there.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlife.session import materialize

BLANKS = " \t\r\f\v"
# Scripts written without spaces: two letters of the first kind, or four of the second, count as a word.
IDEOGRAPHS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー"
SPACELESS = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"


def _name(*parts: Column) -> Column:
    """Digest of the parts; null if one is."""
    return F.unhex(F.md5(F.concat(*parts)))


def _weight(line: Column, enough: int) -> Column:
    """Words of a line that isn't blank, counted up to ``enough``."""
    count = lambda x: F.size(F.split(x, r"\s+"))
    spaced = F.regexp_replace(line, f"([{IDEOGRAPHS}]{{2}}|[{SPACELESS}]{{4}})(?=[{IDEOGRAPHS}{SPACELESS}])", "$1 ")
    return F.when(count(line) >= enough, F.lit(enough)).otherwise(F.least(count(spaced), F.lit(enough)))


def repeated_runs(texts: DataFrame, min_words: int = 5) -> DataFrame:
    """Line ranges (id, first, last) of a table (id, text) that also occur earlier.

    Each is the shortest run from its first line, or to its last, with
    ``min_words`` words; together they cover every longer repeated run. Lines
    end at newlines and are compared without blanks around them; blank lines
    are passed over.
    """
    line = F.btrim(F.col("line"), F.lit(BLANKS))
    lines = texts.where("id IS NOT NULL").select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select("id", "at", line.alias("line")).where("line <> ''")
    lines = lines.select("id", "at", _name(F.col("line").cast("binary")).alias("name1"), _weight(F.col("line"), min_words).alias("words"))
    lines = lines.repartition("id").distinct()
    order = Window.partitionBy("id").orderBy("at")
    length = 1
    while length * 2 <= min_words:
        lines = lines.withColumn(f"name{2 * length}", _name(F.col(f"name{length}"), F.lead(f"name{length}", length).over(order)))
        length *= 2
    # Each line begins a shortest run of min_words words and ends one; its name is made of two that overlap or meet.
    ahead = [(F.sum("words").over(order.rowsBetween(0, k)) < min_words).cast("int") for k in range(min_words - 1)]
    back = [(F.sum("words").over(order.rowsBetween(-k, 0)) < min_words).cast("int") for k in range(min_words - 1)]
    lines = lines.withColumn("ahead", reduce(add, ahead, F.lit(1))).withColumn("back", reduce(add, back, F.lit(1)))
    empty = F.struct(F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"), F.lit(None).cast("binary").alias("run"))
    begun = ended = empty
    for n in range(1, min_words + 1):
        half = 1 << (n.bit_length() - 1)
        at = lambda column, step: F.lead(column, step).over(order) if step else F.col(column)  # also backwards
        named = lambda start: at(f"name{half}", start) if n == half else _name(at(f"name{half}", start), at(f"name{half}", start + n - half))
        begun = F.when(F.col("ahead") == n, F.struct(F.col("at").alias("first"), at("at", n - 1).alias("last"), named(0).alias("run"))).otherwise(begun)
        ended = F.when((F.col("back") == n) & (n > 1), F.struct(at("at", 1 - n).alias("first"), F.col("at").alias("last"), named(1 - n).alias("run"))).otherwise(ended)
    runs = lines.select("id", begun.alias("begun"), ended.alias("ended")).select("id", F.explode(F.array("begun", "ended")).alias("x")).select("id", "x.*")
    runs = runs.where("first IS NOT NULL AND last IS NOT NULL AND run IS NOT NULL")
    within = Window.partitionBy("id", "run").orderBy("first")
    runs = materialize(runs.withColumn("again", F.rank().over(within) > 1), "line-runs")
    source = runs.groupBy("run").agg(F.min("id").alias("source"), F.count("*").alias("n")).where("n > 1").select("run", "source")
    return runs.join(source, "run").where("again OR id > source").select("id", "first", "last")


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """Documents without the runs of lines that an earlier document, or the same one before, holds.

    Returns the id, the text left (text), n_lines and n_removed for every row
    with an id. Earlier means a smaller id. Lines of fewer than ``min_words``
    words go only as part of a longer run, and blank lines with the run around
    them. Where a script has no spaces, words are counted by letters. A null text stays null with no lines. Ids are taken to be unique;
    rows that are repeated whole are read once and each get their result. The
    other columns of the source row are returned in the struct ``rest``.
    """
    rest = [documents[c] for c in documents.columns if c != text_col]
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*rest).alias("rest"))
    gone = repeated_runs(texts.select("id", "text"), min_words).groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    lines = F.split("text", "\n")
    gone = gone.select("id", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("gone"))
    # Inside the function the lines are a value: each is looked up by its place, in time that grows with their number only.
    left = F.struct(lines.alias("lines"), F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone").alias("at"))
    kept = F.transform(F.array(left), lambda x: F.array_join(F.transform(x["at"], lambda at: F.get(x["lines"], at)), "\n"))[0]
    result = texts.join(gone, "id", "left")
    return result.select(
        F.col("id").alias(id_col),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.greatest(F.size(lines), F.lit(0)).alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"),
        "rest",
    )
