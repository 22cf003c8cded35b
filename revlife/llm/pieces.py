"""Encode texts to subword pieces and decode them, for SentencePiece BPE models.

A batch's distinct words are laid end to end and indexed by a suffix array.
Every piece of the vocabulary is looked up in it by binary search, which gives
all its occurrences as edges from a position to the position behind the piece.
Sorted by their ends, the edges are relaxed from the left: a position's best
edge is the one that may follow the best edge of the position where it starts.

BPE has no additive cost. One piece may follow another if merging the two
side by side would never join them across their border; exactly one edge into
each position passes that test, and the pieces on the way are those that
merging the whole word gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from revlife.llm.words import gather, text_chunks

SPACE = "▁"
CHUNK_BYTES = 5_000_000
# Letters of distinct words that are indexed together; their edges take about 300 bytes a letter.
INDEX_LETTERS = 400_000
NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id, and what merging needs to know of them."""

    pieces: list[str]
    byte_ids: np.ndarray  # id of each single byte
    prefix: bool  # texts are encoded with a space before them
    rank: np.ndarray  # order in which merges make a piece; -1 for single characters
    left: np.ndarray  # the two pieces its last merge joins
    right: np.ndarray
    pairs: np.ndarray  # sorted keys left * size + right of all pairs that can merge
    merged: np.ndarray  # and the rank of the piece each makes
    runs: list[list[int]]  # ids of the pieces of n spaces, by n up to the longest piece; runs of spaces merge last
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # code points and ids of reachable pieces


def _last_merge(piece: str, ids: dict[str, int], rank: dict[str, float]) -> tuple[str, str] | None:
    """The last two parts that merging the characters of a piece joins; none if it ends in other pieces."""
    parts = list(piece)
    while len(parts) > 2:
        options = [(rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not options:
            return None
        k = min(options)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def _run(spaces: int, ids: dict[str, int]) -> list[int]:
    """Pieces of a run of spaces: all merges rank alike, so the leftmost comes first."""
    parts, k = [SPACE] * spaces, 0
    while k < len(parts) - 1:
        if parts[k] + parts[k + 1] in ids:
            parts[k : k + 2], k = [parts[k] + parts[k + 1]], 0
        else:
            k += 1
    return [ids[p] for p in parts]


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model with byte fallback and no text normalisation."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kinds = proto.SentencePiece
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only BPE models that keep the text as it is are supported")
    size, names = len(proto.pieces), [p.piece for p in proto.pieces]
    normal = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    byte_ids = np.array([k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE], np.int32)
    scores = {p: -proto.pieces[k].score for p, k in normal.items()}
    blank = {p for p in normal if len(p) > 1 and not p.strip(SPACE)}
    words = {p: k for p, k in normal.items() if p not in blank}
    merges = [p for p in words if len(p) > 1]
    runs = [_run(n, normal) for n in range(max([1, *map(len, blank)]) + 1)] if SPACE in normal else []
    if len(byte_ids) != 256 or not runs or len({scores[p] for p in merges}) < len(merges) or any(SPACE in p[1:] for p in merges) or blank and min(scores[p] for p in blank) <= max(scores[p] for p in merges):
        raise ValueError("the model lacks bytes, ranks pieces alike, or joins words across spaces")
    order = {p: k for k, p in enumerate(sorted(merges, key=scores.get))}
    rank, left, right = np.full(size + 1, -1, np.int64), np.arange(size + 1), np.arange(size + 1)
    reachable = [p for p in words if len(p) == 1]
    for p in merges:
        if parts := _last_merge(p, words, scores):
            if parts[0] in words and parts[1] in words:
                rank[words[p]], left[words[p]], right[words[p]] = order[p], words[parts[0]], words[parts[1]]
                reachable.append(p)
    pairs = sorted((words[p[:k]] * (size + 1) + words[p[k:]], order[p]) for p in merges for k in range(1, len(p)) if p[:k] in words and p[k:] in words)
    by_length = {}
    for n in sorted({len(p) for p in reachable}):
        own = [p for p in reachable if len(p) == n]
        by_length[n] = np.array([[ord(c) for c in p] for p in own], np.int64), np.array([words[p] for p in own])
    keys, ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
    return PieceModel(names, byte_ids, proto.normalizer_spec.add_dummy_prefix, rank, left, right, keys, ranks, runs, by_length)


def _may_follow(model: PieceModel, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Whether merging leaves the pieces u and v side by side.

    Their merges are undone, the latest first. Two parts that meet at the
    border would have joined if their merge came before the next one of
    either; of equal merges, the one further left comes first.
    """
    good = np.ones(len(u), bool)
    row, size = np.arange(len(u)), len(model.rank)
    before = np.full(len(u), NEVER)
    while len(row):
        key = u * size + v
        at = np.minimum(np.searchsorted(model.pairs, key), len(model.pairs) - 1)
        joined = (model.pairs[at] == key) & (2 * model.merged[at] < before) if len(model.pairs) else np.zeros(len(row), bool)
        good[row[joined]] = False
        a, b = model.rank[u], model.rank[v]
        on = ~joined & ((a >= 0) | (b >= 0))
        row, u, v, a, b = row[on], u[on], v[on], a[on], b[on]
        undo = a > b
        before = np.where(undo, 2 * a, 2 * b + 1)
        u, v = np.where(undo, model.right[u], u), np.where(undo, v, model.left[v])
    return good


class SuffixIndex:
    """Suffixes of a text in order of their first ``depth`` characters, by prefix doubling."""

    def __init__(self, points: np.ndarray, depth: int):
        self.alphabet, rank = np.unique(points, return_inverse=True)
        self.levels, cover = [], 1
        rank = rank.astype(np.int64) + 1
        bits = len(self.alphabet).bit_length()
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-cover] = rank[cover:]
            rank = rank << bits | ahead
            if 2 * cover >= depth:
                self.levels.append((cover, bits, None))
                self.order = np.argsort(rank)
                self.sorted = rank[self.order]
                return
            if 2 * bits <= 31:  # ranks may have gaps while they are short
                self.levels.append((cover, bits, None))
                bits *= 2
            else:
                keys, rank = np.unique(rank, return_inverse=True)
                rank += 1
                self.levels.append((cover, bits, keys))
                bits = len(keys).bit_length()
            cover *= 2

    def _ranks(self, level: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the ranks at a level of suffixes that begin with each part."""
        if level == 0:
            return parts[:, 0], parts[:, 0] + 1
        cover, bits, keys = self.levels[level - 1]
        low, high = self._ranks(level - 1, parts[:, :cover])
        if parts.shape[1] <= cover:
            low, high = low << bits, high << bits
        else:
            below, above = self._ranks(level - 1, parts[:, cover:])
            found, low = high == low + 1, low << bits
            low, high = low + below, np.where(found, low + above, low + below)
        return (low, high) if keys is None else (np.searchsorted(keys, low) + 1, np.searchsorted(keys, high) + 1)

    def occurrences(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which part, and where, for all occurrences of parts of equal length."""
        ids = np.minimum(np.searchsorted(self.alphabet, parts), len(self.alphabet) - 1)
        known = np.flatnonzero((self.alphabet[ids] == parts).all(1))
        low, high = self._ranks(len(self.levels), ids[known].astype(np.int64) + 1)
        low, high = np.searchsorted(self.sorted, low), np.searchsorted(self.sorted, np.maximum(low, high))
        return np.repeat(known, high - low), gather(self.order, low, high)


def _encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of distinct words one after the other, and how many each word has."""
    text = "\n".join(words) + "\n"
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    end = np.flatnonzero(points == 10)
    begin = np.concatenate([[0], end[:-1] + 1])
    index = SuffixIndex(points, max(model.by_length))
    offset = np.arange(len(points)) - np.repeat(begin, end - begin + 1)
    known = np.zeros(len(points), bool)
    starts, ids, sizes = [], [], []
    for n, (parts, own) in model.by_length.items():
        which, at = index.occurrences(parts)
        known[at] |= n == 1
        starts.append(at)
        ids.append(own[which])
        sizes.append(np.full(len(at), n))
    known[end] = True
    lost = np.flatnonzero(~known)  # characters without a piece become bytes
    starts, ids, sizes = (np.concatenate([*x, y]) for x, y in ((starts, lost), (ids, np.full(len(lost), len(model.pieces))), (sizes, np.ones(len(lost), int))))
    stop = offset[starts] + sizes
    order = np.argsort(stop.astype(np.uint16) if stop.max() < 1 << 16 else stop, kind="stable")
    starts, ids, sizes, stop = starts[order], ids[order], sizes[order], stop[order]
    best, length = np.full(len(points) + 1, -1, np.int64), np.zeros(len(points) + 1, np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], stop[1:] != stop[:-1], [True]])) if len(stop) else []
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        at, piece, size = starts[lo:hi], ids[lo:hi], sizes[lo:hi]
        good = offset[at] == 0
        inner = np.flatnonzero(~good)
        good[inner] = _may_follow(model, best[at[inner]], piece[inner])
        best[at[good] + size[good]], length[at[good] + size[good]] = piece[good], size[good]
        # best[p] is the piece that ends before p; the first position of a word is never read.
    word, at, found, owner = np.arange(len(words)), end.copy(), [], []
    while len(word):
        on = at > begin[word]
        word, at = word[on], at[on]
        piece = best[at]
        at = at - length[at]
        found.append(np.where(piece == len(model.pieces), -1 - points[at], piece))
        owner.append(word)
    found, owner = np.concatenate(found)[::-1], np.concatenate(owner)[::-1]
    found = found[np.argsort(owner, kind="stable")]
    counts = np.bincount(owner, minlength=len(words))
    if (found < 0).any():
        lost = np.flatnonzero(found < 0)
        as_bytes = [model.byte_ids[list(chr(-1 - c).encode("utf-8", "replace"))] for c in found[lost]]
        extra = np.ones(len(found), np.int64)
        extra[lost] = [len(b) for b in as_bytes]
        word = np.repeat(np.repeat(np.arange(len(words)), counts), extra)
        found = np.repeat(found, extra)
        found[found < 0] = np.concatenate(as_bytes)
        counts = np.bincount(word, minlength=len(words))
    return found.astype(np.int32), counts


def encode_texts(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the texts one after the other, and how many each text has.

    Texts are cut before spaces and around newlines, where no piece reaches
    across; each distinct word is encoded once.
    """
    place: dict[str, int] = {}
    tokens, sizes = [], []
    for text in texts:
        text = (" " + text if model.prefix and text else text).replace(SPACE, " ")
        lines = text.split("\n")
        before = len(tokens)
        for k, line in enumerate(lines):
            if k:
                tokens.append(-1)
            first, *rest = line.split(" ")
            if first:
                tokens.append(place.setdefault(first, len(place)))
            gap = 1
            for word in rest:
                if word:
                    tokens.append(place.setdefault(" " * gap + word, len(place)))
                    gap = 1
                else:
                    gap += 1
            if gap > 1:
                tokens.append(place.setdefault(" " * (gap - 1), len(place)))
        sizes.append(len(tokens) - before)
    words = list(place)
    # Spaces before the last one join no word; how a run of them merges is known.
    plain = [SPACE + w.lstrip(" ") if w[0] == " " else w for w in words] or [SPACE]
    block = np.cumsum([len(w) for w in plain]) // INDEX_LETTERS
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
    ids, counts = (np.concatenate(x) for x in zip(*(_encode_words(model, plain[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))
    first = np.cumsum(counts) - counts
    wide = [k for k, w in enumerate(words) if w.startswith("  ")]
    if wide:
        extra, sizes_now = [], len(ids)
        for k in wide:
            own = ids[first[k] : first[k] + counts[k]]
            alone = int(own[0] == model.runs[1][0])
            spaces = len(words[k]) - len(words[k].lstrip(" ")) - 1 + alone
            longest = len(model.runs) - 1
            run = model.runs[longest] * (spaces // longest) + model.runs[spaces % longest]
            extra.append(np.concatenate([np.array(run, np.int32), own[alone:]]))
            first[k], counts[k] = sizes_now, len(extra[-1])
            sizes_now += len(extra[-1])
        ids = np.concatenate([ids, *extra])
    newline = np.array([model.byte_ids[10]], np.int32)
    ids, first, counts = np.append(ids, newline), np.append(first, len(ids)), np.append(counts, 1)
    tokens = np.array(tokens, np.int64)
    total = np.concatenate([[0], np.cumsum(counts[tokens])])
    limits = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    return gather(ids, first[tokens], first[tokens] + counts[tokens]), np.diff(total[limits])


def _spelling(model: PieceModel) -> tuple[np.ndarray, np.ndarray, bool]:
    """The bytes of all pieces, where each begins, and whether a text's first space is added."""
    spelt = [p.replace(SPACE, " ").encode() for p in model.pieces]
    for byte, k in enumerate(model.byte_ids):
        spelt[k] = bytes([byte])
    return np.frombuffer(b"".join(spelt), np.uint8), np.cumsum([0, *map(len, spelt)]), model.prefix


def _spell(ids: np.ndarray, spelling: tuple[np.ndarray, np.ndarray, bool]) -> str:
    """The text that piece ids spell; ids the model lacks spell nothing."""
    letters, ends, prefix = spelling
    ids = ids[(ids >= 0) & (ids < len(ends) - 1)].astype(np.int64)
    text = gather(letters, ends[ids], ends[ids + 1]).tobytes().decode("utf-8", "replace")
    return text[1:] if prefix and text.startswith(" ") else text


def encode(documents: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(id, pieces) of every row's whole text; null and empty texts have no pieces.

    ``decoded`` adds the text that the pieces spell, as :func:`decode` does,
    in the same pass.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model, _spelling(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_chunks(batch, "text", CHUNK_BYTES):
                model, spelling = shared.value
                ids, counts = encode_texts(model, [t.decode("utf-8", "replace") for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids))
                spelt = [pa.array([_spell(x, spelling) for x in np.split(ids, np.cumsum(counts)[:-1])], pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)), lists, *spelt], names)

    names = ["id", "pieces", *(["text"] if decoded else [])]
    kinds = f"id {documents.schema[id_col].dataType.simpleString()}, pieces array<int>" + (", text string" if decoded else "")
    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, kinds)
    return found.toDF(id_col, "pieces", *([text_col] if decoded else []))


def decode(encoded: DataFrame, model: PieceModel, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text its pieces spell; null for null. Ids the model lacks spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(_spelling(model))

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else _spell(ids, shared.value) for ids in column], index=column.index, dtype=object)

    return encoded.withColumn(text_col, text(pieces_col))


def default_model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
