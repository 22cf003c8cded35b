"""Language identification of whole texts, with spans where a text changes language.

The script of a word narrows the languages it can be in; a word in a script that
no learned language uses is in none of them. Within them a word is scored by
its letter trigrams, counted from labelled texts. The best path through the
words' scores, with a penalty for every change of language, labels the spans of a
text; a text's language is that of most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlife.llm.words import text_chunks

# First code point of Unicode ranges and the script written in each; 0 is common to all scripts.
COMMON, LATIN, GREEK, CYRILLIC, ARMENIAN, HEBREW, ARABIC, INDIC, THAI, GEORGIAN, HANGUL, KANA, HAN, OTHER = range(14)
SCRIPT_RANGES = [
    (0x0000, COMMON), (0x0041, LATIN), (0x005B, COMMON), (0x0061, LATIN), (0x007B, COMMON), (0x00C0, LATIN), (0x02B0, COMMON),
    (0x0370, GREEK), (0x0400, CYRILLIC), (0x0530, ARMENIAN), (0x0590, HEBREW), (0x0600, ARABIC), (0x0780, OTHER), (0x08A0, ARABIC),
    (0x0900, INDIC), (0x0E00, THAI), (0x0E80, OTHER), (0x10A0, GEORGIAN), (0x1100, HANGUL), (0x1200, OTHER), (0x1D00, LATIN),
    (0x1DC0, COMMON), (0x1E00, LATIN), (0x1F00, GREEK), (0x2000, COMMON), (0x2C00, OTHER), (0x2C60, LATIN), (0x2C80, OTHER),
    (0x2E00, COMMON), (0x2E80, HAN), (0x2FF0, COMMON), (0x3040, KANA), (0x3100, OTHER), (0x3130, HANGUL), (0x3190, OTHER),
    (0x3200, COMMON), (0x3400, HAN), (0xA000, OTHER), (0xA720, LATIN), (0xA800, OTHER), (0xAC00, HANGUL), (0xD800, COMMON),
    (0xF900, HAN), (0xFB00, LATIN), (0xFB07, OTHER), (0xFB1D, HEBREW), (0xFB50, ARABIC), (0xFE00, COMMON), (0xFE70, ARABIC),
    (0xFEFF, COMMON), (0xFF21, LATIN), (0xFF3B, COMMON), (0xFF41, LATIN), (0xFF5B, COMMON), (0xFF66, KANA), (0xFFA0, HANGUL),
    (0xFFE0, COMMON), (0x10000, OTHER), (0x1D000, COMMON), (0x1E000, OTHER), (0x1F000, COMMON), (0x20000, HAN), (0xE0000, COMMON),
]
TRIGRAMS = 1 << 16
CHUNK_BYTES = 2_500_000
# Texts a model is learned from at most.
TRAIN_ROWS = 20_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram scores (trigram, language) and the languages written in each script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


def _letter_runs(texts: list[bytes]):
    """Words as runs of letters, each followed by a space, with text index, trigrams by byte, script and number of letters."""
    raw = np.frombuffer(b" " + b"\n".join([*texts, b""]), np.uint8)
    letter = (raw >= 0x80) | ((raw | 0x20) - np.uint8(97) < 26)
    after = np.zeros(len(raw), bool)
    after[1:] = ~letter[1:] & letter[:-1]
    limits = np.cumsum([len(x) + 1 for x in texts])
    text = np.searchsorted(limits, np.flatnonzero(after) - 1, "right")
    data = np.concatenate([[np.uint8(32)], np.where(letter, raw, np.uint8(32))[letter | after]])
    end = np.flatnonzero(data[1:] == 32) + 1
    start = np.concatenate([[1], end[:-1] + 1])[: len(end)]
    wide = data.astype(np.uint32)
    gram = ((wide[:-2] * 65537 + wide[1:-1] * 257 + wide[2:]) * np.uint32(2654435761)) >> np.uint32(16) if len(data) > 2 else np.zeros(0, np.uint32)
    point = wide.copy()
    follow = np.concatenate([wide[1:], np.full(3, 32, np.uint32)]) & 0x3F
    two, three, four = (data >= 0xC0) & (data < 0xE0), (data >= 0xE0) & (data < 0xF0), data >= 0xF0
    point[(data >= 0x80) & (data < 0xC0)] = 0
    point[two] = (wide[two] & 0x1F) << 6 | follow[:-2][two]
    point[three] = (wide[three] & 0x0F) << 12 | follow[:-2][three] << 6 | follow[1:-1][three]
    point[four] = (wide[four] & 0x07) << 18 | follow[:-2][four] << 12 | follow[1:-1][four] << 6 | follow[2:][four]
    begins, scripts = np.array(SCRIPT_RANGES).T
    script = scripts.astype(np.uint8)[np.searchsorted(begins.astype(np.uint32), point, "right") - 1]
    letters = np.add.reduceat(script != COMMON, start, dtype=np.int64) if len(start) else np.zeros(0, int)
    script = np.maximum.reduceat(script, start) if len(start) else np.zeros(0, int)
    return start, end, text, gram, script, letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts, and word counts by script (after the trigrams), of labelled texts."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for row, texts in text_chunks(batch, "text", CHUNK_BYTES):
            own = langs[row : row + len(texts)]
            for lang in sorted(set(own)):
                start, _, _, gram, script, _ = _letter_runs([t for t, x in zip(texts, own, strict=True) if x == lang])
                counts = np.concatenate([np.bincount(gram, minlength=TRIGRAMS), np.bincount(script, minlength=OTHER + 1)])
                key = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key, pa.int32()), pa.array(counts[key], pa.int64())], ["lang", "key", "n"])


def train(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn the languages that ``lang_col`` names, from about ``max_rows`` texts drawn at random.

    Rows without a text or a language are left out. The model has 65,536
    numbers a language, whatever the input's size.
    """
    texts = texts.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, max_rows / max(1, texts.count()))
    sample = texts.sample(share, seed=11) if share < 1 else texts
    sample = sample.select(F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = sample.mapInArrow(_count, "lang string, key int, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts.lang))
    table = np.zeros((TRIGRAMS + OTHER + 1, len(languages)))
    table[counts.key, np.searchsorted(languages, counts.lang)] = counts.n
    grams, scripts = table[:TRIGRAMS] + 0.5, table[TRIGRAMS:]
    scores = np.log(grams / grams.sum(0)) if languages else grams
    scores = scores - scores.mean(1, keepdims=True) if languages else scores
    scores[table[:TRIGRAMS].sum(1) == 0] = 0
    written = scripts >= 0.01 * np.maximum(1, scripts.sum(0))
    written[COMMON] = True
    return LanguageModel(languages, scores.astype(np.float32), written)


def _best_path(scores: np.ndarray, first: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word, for texts of ``size`` words from ``first``; all texts advance together."""
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    active = np.searchsorted(-size, -np.arange(size.max()), "left") if len(size) else []
    label = np.zeros(len(scores), np.int16)
    came = np.empty(scores.shape, np.int16)  # the language before, on the best path to each
    here = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        now, at = total[:n], first[:n] + step
        top = now.argmax(1)
        jump = now[np.arange(n), top][:, None] - np.float32(penalty)
        came[at] = np.where(now >= jump, here, top[:, None].astype(np.int16))
        total[:n] = np.maximum(now, jump) + scores[at]
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        label[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return label


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0, with_row: bool = False) -> DataFrame:
    """Language of every row's whole text.

    Returns, for each row: the id, lang_pred (a language of the model),
    score (the share of the text's letters in that language, from 0 to 1) and
    spans (lang, first word, words), where words are runs of letters. Letters
    in scripts that no language of the model is written in belong to none, and
    their spans are ``und``; a text that has only such letters gets a language
    of the model with score 0 and no spans. Texts that are null or have no letter, and
    all texts if the model has no language, get ``und``, score 0 and no spans. ``with_row`` adds the source
    row as the struct ``row``, which saves a join back to the documents.
    """
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    foreign = ~model.written.any(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            whole = pa.RecordBatch.from_arrays([batch.column("row").field(text_col)], ["text"]) if with_row else batch
            for row, texts in text_chunks(whole, "text", CHUNK_BYTES):
                if with_row:
                    texts = [x.decode("utf-8", "replace").lower().encode() for x in texts]
                start, end, text, gram, script, count = _letter_runs(texts)
                words = np.zeros((len(start), len(model.languages)), np.float32)
                for k in range(len(model.languages)):
                    total = np.zeros(len(gram) + 1)
                    np.cumsum(model.scores[:, k][gram], out=total[1:], dtype=np.float64)
                    words[:, k] = total[end - 1] - total[start - 1]  # trigrams from the space before to the space after
                words[~model.written[script]] -= 100
                words[foreign[script]] = 0  # says nothing about the words beside it
                size = np.bincount(text, minlength=len(texts))
                first = np.cumsum(size) - size
                label = _best_path(words, first, size, penalty)
                label[foreign[script]] = len(model.languages)
                letters = np.bincount(text * len(names) + label, count, len(texts) * len(names)).reshape(len(texts), -1)
                best = letters[:, :-1].argmax(1)
                most = letters[:, :-1].max(1)
                known = lettered[row : row + len(texts)] & (most > 0)
                score = np.where(known, most / np.maximum(1, letters.sum(1)), 0.0)
                change = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (label[1:] != label[:-1]), [True]])) if len(text) else np.zeros(1, int)
                begin = change[:-1][known[text[change[:-1]]]]
                length = np.diff(change)[known[text[change[:-1]]]]
                spans = pa.StructArray.from_arrays([names.take(pa.array(label[begin])), pa.array((begin - first[text[begin]]).astype(np.int32)), pa.array(length.astype(np.int32))], ["lang", "start", "words"])
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text[begin], minlength=len(texts)))])
                predicted = pa.array(np.where(lettered[row : row + len(texts)], np.array(model.languages, object)[best], UNDETERMINED), pa.string())
                columns = [batch.column("row").slice(row, len(texts)), predicted, pa.array(score), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "spans"])

    spans = "array<struct<lang:string,start:int,words:int>>"
    source = F.struct(*[documents[c] for c in (documents.columns if with_row else [id_col])]).alias("row")
    if model.languages:
        lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
        texts = documents.select(source, lettered, *([] if with_row else [F.lower(text_col).alias("text")]))  # each text once
        kind = texts.schema["row"].dataType.simpleString()
        found = texts.mapInArrow(run, f"row {kind}, lang_pred string, score double, spans {spans}")
    else:
        found = documents.select(source, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    return found.select(F.col(f"row.{id_col}").alias(id_col), "lang_pred", "score", "spans", *(["row"] if with_row else []))
