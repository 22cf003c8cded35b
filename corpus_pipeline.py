"""Prepare a corpus of documents for training a language model.

The stages run in order, each on what the one before kept: documents in no
known language go, repeated runs of lines are cut, one document of each group
of near copies stays, documents with passages of benchmark items go, and the
rest are encoded to subword pieces. Each stage's result is written and read
again, so a lost executor never sends the work back to the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlife.llm import contamination, language, lines, pieces, queries, simhash
from revlife.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those of which no language has at least two fifths of the letters."""
    found = language.identify(docs, queries.language_model(docs), with_row=True)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.4)).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; documents with nothing left go.

    ``n_chars`` is the length of the text that is left. Rows without an id have
    no place in the order of documents and stay as they are.
    """
    found = lines.remove_repeated_lines(docs).where("n_removed = 0 OR trim(text) <> ''")
    values = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("rest.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)}
    cut = found.select(*[values.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])
    return cut.union(docs.where("doc_id IS NULL"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is passages of benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = contamination.contaminated_documents(docs, items).where("contaminated").select("doc_id")
    return docs.join(marked, "doc_id", "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text they decode to."""
    model = pieces.load_model(pieces.default_model_path())
    return pieces.encode(docs, model, decoded=True)


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("subword pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
