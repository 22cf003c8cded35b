"""Text quality by Bradley-Terry ranking of document pairs.

A document's worth is a weighted sum of its features. The chance that one
document is preferred to another is the logistic function of the difference of
their worths, and the weights minimise the logistic loss over preference pairs:
a good document against a poor one. A quantile of the worths then separates
poor from good.

Features describe form, not topic or language: how often each kind of character
follows each other kind, how much the text repeats itself, and its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.llm.words import split_words, text_chunks, word_hashes
from revlife.session import materialize

# Kinds of bytes in UTF-8: the characters that make up each kind.
KINDS = ["\n", "\t\r\x0b\x0c ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",;:", "!?", "'\"-", "()[]{}<>", "|/\\", "#$%&*+=@^_`~"]
CONTROL, CONTINUED_LOW, CONTINUED_HIGH, LEAD = 12, 13, 14, 15
# Documents that learn together in one task, and the pairs drawn from them.
BLOCK_ROWS = 20_000
PAIRS = 400_000
# The cut is off by at most one in this many of all documents.
CUT_ACCURACY = 100_000


def _kinds() -> np.ndarray:
    kind = np.full(256, CONTROL, np.uint8)
    for k, letters in enumerate(KINDS):
        kind[list(letters.encode())] = k
    kind[0x80:0xA0], kind[0xA0:0xC0], kind[0xC0:] = CONTINUED_LOW, CONTINUED_HIGH, LEAD
    return kind


def features(texts: list[bytes]) -> np.ndarray:
    """One row of features per text, from the whole text."""
    kind = _kinds()[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    follows = np.append(kind[:-1] << 4 | kind[1:], np.uint8(0))
    limits = np.cumsum([len(x) + 1 for x in texts])
    counts = np.array([np.bincount(follows[hi - len(x) - 1 : hi - 1], minlength=256) for x, hi in zip(texts, limits, strict=True)])
    size = np.maximum(1, counts.sum(1))
    words = split_words(texts)
    n = np.bincount(words.text, minlength=len(texts))
    seen = np.sort(words.text.astype(np.uint64) << np.uint64(40) | word_hashes(words, 1) >> np.uint64(24))
    new = seen[np.diff(seen, prepend=np.uint64(2**64 - 1)) != 0]
    variety = np.log1p(np.bincount((new >> np.uint64(40)).astype(np.int64), minlength=len(texts))) - np.log1p(n)
    return np.column_stack([np.log1p(1000 * counts / size[:, None]), variety, np.log1p(n), np.log1p(size) - np.log1p(n)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the centred features, and the worth below which a text is poor."""

    centre: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) @ self.weights


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Centre and weights of the features, learned from rows that have both labels."""
    centre, scale = rows.mean(0), rows.std(0) + 0.05
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    scaled = ((rows - centre) / scale).astype(np.float32)
    weights, slope, size = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 2_000
    for step in range(pairs // size):
        apart = scaled[rng.choice(better, size)] - scaled[rng.choice(worse, size)]
        chance = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = 0.9 * slope + 0.1 * (apart.T @ chance / size - 1e-4 * weights)
        weights += 2.0 / (1 + step / 50) * slope
    return centre, weights / scale


def _unpack(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(len(packed), -1)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", block_rows: int = BLOCK_ROWS) -> QualityModel:
    """Learn from every labelled document; label 1 is good, 0 poor, null is left out.

    Documents are dealt at random over blocks of about ``block_rows``. Each
    block learns weights from pairs of its own documents, and the model has
    their mean, in which a block counts by its documents of the rarer label.
    The worth that separates poor from good is found among all documents.
    Without both labels every text is worth the same.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch, "text"):
                packed = [x.tobytes() for x in features(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)), pa.array(packed, pa.binary())], ["id", "features"])

    kind = documents.schema[id_col].dataType.simpleString()
    described = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL").mapInArrow(describe, f"id {kind}, features binary")
    labelled = materialize(described.join(labels, "id"), "quality-features")
    n, n_good = labelled.agg(F.count("*"), F.count_if("good")).first()
    if n_good in (0, n):
        size = features([b""]).shape[1]
        return QualityModel(np.zeros(size), np.zeros(size), 0.0 if n_good or not n else 1e-9)

    def learn(block: pa.Table) -> pa.Table:
        block = block.sort_by([("features", "ascending"), ("good", "ascending")])  # the same model whatever order the rows come in
        good = block.column("good").to_numpy().astype(bool)
        rarer = int(min(good.sum(), (~good).sum()))
        found = [x.tolist() for x in fit(_unpack(block.column("features")), good)] if rarer else [[], []]
        return pa.table({"rarer": [rarer], "centre": [found[0]], "weights": [found[1]]}, pa.schema({"rarer": pa.int64(), "centre": pa.list_(pa.float64()), "weights": pa.list_(pa.float64())}))

    block = F.pmod(F.xxhash64("id", "features"), F.lit(1 + n // block_rows))
    learned = labelled.select(block.alias("block"), "features", "good").groupBy("block").applyInArrow(learn, "rarer bigint, centre array<double>, weights array<double>")
    learned = sorted(tuple(x) for x in learned.where("rarer > 0").collect())  # one row a block
    shares = [x[0] for x in learned]
    model = QualityModel(*(np.average([x[k] for x in learned], axis=0, weights=shares) for k in (1, 2)), 0.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(model.worth(_unpack(batch.column("features"))))], ["worth"])

    worths = labelled.select("features").mapInArrow(judge, "worth double")
    return replace(model, cut=worths.agg(F.percentile_approx("worth", F.lit((n - n_good) / n), F.lit(CUT_ACCURACY))).first()[0])


def score(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Quality of every row's whole text: the id, score (0 to 1) and predicted (1 if good, else 0).

    The score is the logistic of the worth, shifted so that the worth at the
    quantile that separates poor from good scores ``threshold``. Null texts
    are scored as empty ones.
    """
    shift = np.log(threshold / (1 - threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch, "text"):
                chance = 1 / (1 + np.exp(-np.clip(model.worth(features(texts)) - model.cut + shift, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)), pa.array(chance), pa.array((chance >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
