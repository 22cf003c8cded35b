"""Word tables of text batches as flat arrays, with rolling hashes over words.

A task receives documents in Arrow batches. These helpers turn a batch into
one byte buffer with an array of word positions, so that hashing, sliding
minima and windows are array operations rather than loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time within a task; a longer single document is taken whole.
CHUNK_BYTES = 2_000_000
LONG_WORD = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: ``data`` holds each word followed by one space."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # index of the text that holds the word


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch as UTF-8 in runs of about ``limit`` bytes, with the row each run begins at."""
    texts = batch.column(column).cast(pa.large_binary())
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        base = sizes[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield row, [x or b"" for x in texts.slice(row, stop - row).to_pylist()]
        row = stop


def split_words(texts: list[bytes]) -> Words:
    """Words of the texts, separated by ASCII white space (space, tab to carriage return)."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    gap = (raw == 32) | ((raw - np.uint8(9)) < 5)
    after_word = np.zeros(len(raw), bool)
    after_word[1:] = gap[1:] & ~gap[:-1]
    limits = np.cumsum([len(x) + 1 for x in texts])
    text = np.searchsorted(limits, np.flatnonzero(after_word), "right")
    data = np.where(gap, np.uint8(32), raw)[~gap | after_word]
    end = np.flatnonzero(data == 32)
    start = np.empty_like(end)
    start[:1] = 0
    start[1:] = end[:-1] + 1
    return Words(data, start, end, text)


@lru_cache(maxsize=8)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    base = (seed * 2654435761 + 0x5851F42D4C957F2D) & (2**64 - 1) | 5
    inverse = pow(base, -1, 2**64)
    with np.errstate(over="ignore"):
        up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (base, inverse))
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, in constant time a span."""
    size = 1 << int(max(len(values), 2) - 1).bit_length()
    up, down = _powers(seed, size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64) * _MIX)


def word_hashes(words: Words, seed: int) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Sums of powers are fast, but long words with opposite patterns of two
    letters collide in them, so words over LONG_WORD bytes are hashed whole.
    """
    letters = mix(np.arange(1, 257, dtype=np.uint64) * _MIX + np.uint64(seed))
    hashes = span_hashes(letters[words.data], words.start, words.end, seed)
    for k in np.flatnonzero(words.end - words.start > LONG_WORD):
        hashes[k] = int.from_bytes(blake2b(words.data[words.start[k] : words.end[k]], digest_size=8, key=b"%d" % seed).digest(), "little")
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of the given spans, one after the other."""
    size = end - start
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(int(size.sum()))]
