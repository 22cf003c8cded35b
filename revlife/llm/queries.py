"""The operators of this package over a folder of tables, with production parameters.

Each takes a session and a folder that holds the tables as
``<folder>/<table>.parquet``, reads whole tables and returns a row for every
document, page or query vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlife.llm import contamination, divergence, language, licences, lines, neighbours, pieces, quality, simhash, substrings, toxicity, warc
from revlife.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove windows of 20 words that occur earlier in the documents."""
    found = substrings.remove_repeated_windows(_table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents of which at least a twentieth is passages of 13 words of benchmark items."""
    return contamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Languages learned from the documents outside the held-out fold, 2 of 4."""
    return language.train(documents.where(_fold(4) != 2))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    documents = _table(spark, folder, "documents")
    found = language.identify(documents, language_model(documents))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds."""
    documents = _table(spark, folder, "documents")
    found = quality.score(documents, quality.train(documents, _table(spark, folder, "labels").where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def warc_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives under the checkpoint folder and read all records back."""
    index = warc.write_archives(_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return warc.read_records(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines of at least 5 words that occur earlier."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents"), min_words=5).drop("rest")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.find_licences(_table(spark, folder, "documents"))


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they spell when decoded."""
    model = pieces.load_model(pieces.default_model_path())
    return pieces.encode(_table(spark, folder, "documents"), model, decoded=True)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of each language, how far its words are from every other source, and the 200 terms that stand out most."""
    return divergence.audit_sources(_table(spark, folder, "documents"), min_docs=3, limit=200)


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    documents = _table(spark, folder, "documents")
    found = toxicity.score(documents, toxicity.train(documents, _table(spark, folder, "labels").where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")
