"""Toxic texts by a linear classifier over character n-grams.

A feature is whether a text holds an n-gram, so a single insult in a long text
counts as much as in a short one. Each feature is scaled by its naive Bayes
log-count ratio: how much more often toxic texts hold it than clean ones.
Logistic regression then weighs the scaled features. Both are learned from a
bounded sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.llm.words import mix, text_chunks

SIZES = (4, 5)  # bytes an n-gram has
BITS = 18  # n-grams share 2^18 places
FEATURES = 8_192
TRAIN_ROWS = 20_000
STEPS = 100
BLOCK_PLACES = 500_000  # features of the sample that are weighed at a time
# A-Z in lower case; white space and control characters are all the same.
FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else max(b, 0x20) for b in range(256))


def places(texts: list[bytes], kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text and place of every n-gram, once a text; only of the places that ``kept`` marks, if given."""
    data = np.frombuffer(b"".join(b" %b " % x for x in texts).translate(FOLDED), np.uint8)
    text = np.repeat(np.arange(len(texts)), [len(x) + 2 for x in texts])
    found, rolled = [], np.zeros(len(data), np.uint64)
    for size in range(1, max(SIZES) + 1):
        rolled = rolled[: len(data) - size + 1] << np.uint64(8) | data[size - 1 :]
        if size in SIZES:
            place = (mix(rolled + np.uint64(size << 56)) >> np.uint64(64 - BITS)).astype(np.int64)
            inside = text[: len(place)] == text[size - 1 :]
            inside = inside if kept is None else inside & kept[place]
            found.append(text[: len(place)][inside] << BITS | place[inside])
    found = np.sort(np.concatenate(found))
    found = found[np.diff(found, prepend=-1) != 0]
    return found >> BITS, found & (1 << BITS) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """The log-count ratio and weight of each place (0 where it isn't a feature), and the score of a text without features."""

    ratio: np.ndarray
    weight: np.ndarray
    base: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        text, place = places(texts, self.ratio != 0)
        length = np.sqrt(np.bincount(text, self.ratio[place] ** 2, minlength=len(texts)))
        worth = np.bincount(text, (self.ratio * self.weight)[place], minlength=len(texts)) / np.maximum(1, length) + self.base
        return 1 / (1 + np.exp(-np.clip(worth, -30, 30)))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, features: int = FEATURES) -> np.ndarray:
    """Smoothed log-count ratio of the ``features`` places whose ratio is surest; 0 elsewhere."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    sure = np.abs(ratio) / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    ratio[np.argsort(-sure, kind="stable")[features:]] = 0
    return ratio


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Weigh the scaled features by logistic regression; both labels count alike, however rare one is.

    ``rows`` has the places of each text's features.
    """
    if toxic.all() or not toxic.any():  # nothing to tell apart
        return ToxicityModel(np.zeros_like(ratio), np.zeros_like(ratio), 30.0 if toxic.any() else -30.0)
    length = np.array([max(1.0, np.sqrt(np.square(ratio[x]).sum())) for x in rows])
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weight, base = np.zeros(len(ratio)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    speed, base_speed = np.zeros(len(ratio)), 0.0
    blocks = np.searchsorted(np.cumsum([len(x) for x in rows]), np.arange(0, sum(map(len, rows)) + 1, BLOCK_PLACES))
    blocks = [slice(a, b) for a, b in zip(blocks, [*blocks[1:], len(rows)], strict=True) if a < b]
    for _ in range(steps):
        slope, base_slope, scaled = 1e-5 * weight, 0.0, ratio * weight
        for some in blocks:
            place, text = np.concatenate(rows[some]), np.repeat(np.arange(some.stop - some.start), [len(x) for x in rows[some]])
            worth = np.bincount(text, scaled[place], minlength=some.stop - some.start) / length[some] + base
            miss = (1 / (1 + np.exp(-np.clip(worth, -30, 30))) - toxic[some]) * share[some]
            slope += ratio * np.bincount(place, (miss / length[some])[text], minlength=len(ratio))
            base_slope += miss.sum()
        speed, base_speed = 0.9 * speed - 20 * slope, 0.9 * base_speed - 2 * base_slope
        weight, base = weight + speed, base + base_speed
    return ToxicityModel(ratio, weight, base)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from about ``max_rows`` labelled documents, chosen by a hash of the id.

    Label 1 is toxic, 0 clean, and null is left out.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labels), "id")  # about max_rows labels at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, (1 << BITS) + 1), np.int64)  # clean and toxic texts with each place; the last is all texts
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for row, texts in text_chunks(batch, "text"):
                text, place = places(texts)
                for label in (0, 1):
                    held[label, :-1] += np.bincount(place[toxic[row + text] == label], minlength=1 << BITS)
                    held[label, -1] += (toxic[row : row + len(texts)] == label).sum()
        some = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in held)], ["place", "clean", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "place bigint, clean bigint, toxic bigint").groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = counted.toPandas()  # one row a place at most
    clean, toxic = np.zeros((2, (1 << BITS) + 1), np.int64)
    clean[counted.place], toxic[counted.place] = counted.clean, counted.toxic
    ratio = log_count_ratios(toxic[:-1], clean[:-1], toxic[-1], clean[-1])
    kept = ratio != 0

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch, "text"):
                text, place = places(texts, kept)
                rows = np.split(place.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(row, len(texts)) for c in ("id", "toxic")] + [pa.array([x.tobytes() for x in rows], pa.binary())], ["id", "toxic", "places"])

    sample = labelled.mapInArrow(pick, f"id {documents.schema[id_col].dataType.simpleString()}, toxic boolean, places binary").toPandas().sort_values(["id", "places"])
    return fit([np.frombuffer(x, np.int32) for x in sample.places], sample.toxic.to_numpy(bool), ratio)


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Toxicity of every row's whole text: the id, score (0 to 1) and predicted (1 from ``threshold`` up, else 0).

    Null texts are scored as empty ones. Rows that repeat an id or have none are scored like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch, "text"):
                chance = model.scores(texts)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)), pa.array(chance), pa.array((chance >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
