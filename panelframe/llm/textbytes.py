"""Words and n-grams of whole Arrow columns of text as 64-bit hashes, computed on their UTF-8 bytes.

All functions work on a :class:`Words` table of about half a megabyte of text, so the
memory of a task does not depend on how many rows a batch has.  A single text
longer than that forms a table of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 500_000

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)


def lowered(data: np.ndarray) -> np.ndarray:
    """``data`` with the bytes of A-Z lower-cased."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64."""
    return _powers(base, 1 << max(n, 1 << 12).bit_length())[: n + 1]


@dataclass
class Words:
    """The words of ``n_texts`` consecutive texts: first and past-the-end byte, and the text of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    n_texts: int

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A hash of each word, of its ASCII-lower-cased form if ``lower``."""
        return span_hashes(lowered(self.data) if lower else self.data, self.start, self.end)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from ``start`` to ``end`` for every span."""
    rolled = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data))[:-1], out=rolled[1:])
    return mix((rolled[end] - rolled[start]) * powers(_INVERSE, len(data))[start])


def words_of(texts: pa.Array) -> Words:
    """The words of an Arrow string array; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if values is None or not len(texts):
        data = np.zeros(0, dtype=np.uint8)
        bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    else:
        data = np.frombuffer(values, dtype=np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word also ends where its text ends, even if the next text begins with a word.
    joined = bounds[1:-1][(inside[bounds[1:-1]]) & (inside[bounds[1:-1] + 1])]
    first[joined] = last[joined] = True
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last), np.searchsorted(bounds, start, side="right") - 1, len(texts))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut record batches into pieces of about ``most`` bytes of text, each with its words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(lengths) - 1).clip(0) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            piece = batch.slice(a, b - a)
            yield piece, words_of(column.slice(a, b - a))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct ``k``-word shingles of every text, sorted by text and hash.

    A text with fewer words gives one shingle, its whole sequence of words; a
    text without words gives none.
    """
    h, text = words.hashes(), words.text
    counts = words.counts()
    rolled = np.zeros(max(len(h) - k + 1, 0), dtype=np.uint64)
    for i in range(k):
        rolled = mix(rolled + h[i : i + len(rolled)])
    whole = text[: len(rolled)] == text[k - 1 :] if len(rolled) else np.zeros(0, dtype=bool)
    owner, value = text[: len(rolled)][whole], rolled[whole]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        first = np.concatenate(([0], np.cumsum(counts)))[short]
        single = np.full(len(short), 0xA5A5A5A5, dtype=np.uint64) + counts[short].astype(np.uint64)
        for i in range(k - 1):
            more = counts[short] > i
            single[more] = mix(single[more] + h[first[more] + i])
        owner, value = np.concatenate([owner, short]), np.concatenate([value, single])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]
