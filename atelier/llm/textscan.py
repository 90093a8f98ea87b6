"""Vectorised scanning of Arrow text columns: words, lines and their hashes.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. Those
separators are single bytes in UTF-8, so words are found on the raw buffer of a
whole group of documents at once and no text is decoded.

Hashes are 64-bit polynomials over the bytes (or over word hashes), read off a
running sum and then mixed. They are the same in every process and on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd multipliers; both leave remainder 3 when divided by 8, so powers of them stay far from 1.
BYTE_BASE = 0x9E3779B97F4A7C13
WORD_BASE = 0xC2B2AE3D27D4EB4B

# Bytes of text scanned at once: bounds the memory of a task, whatever the batch size.
GROUP_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, max(10, int(n - 1).bit_length()))[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


class RollingHash:
    """Hashes of any span of a sequence in constant time per span."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)) if len(values) else values, out=self.sums[1:])
        self.back = powers(inverse(base), len(values) + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of values[start:end]; equal spans of equal length hash alike wherever they stand."""
        length = (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + length)


class Texts:
    """Words of a group of documents.

    ``doc_words[i]:doc_words[i + 1]`` are the words of document i, with byte
    ranges ``start`` and ``end`` in ``data``; ``offsets`` are the documents'.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.data = LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        self.in_word = inside = ~separators[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.doc_words = np.searchsorted(self.start, self.offsets)
        self.n_words = np.diff(self.doc_words)

    @property
    def bytes_hash(self) -> RollingHash:
        if not hasattr(self, "_bytes_hash"):
            self._bytes_hash = RollingHash(_BYTE_VALUES[self.data], BYTE_BASE)
        return self._bytes_hash

    @property
    def word_hash(self) -> np.ndarray:
        if not hasattr(self, "_word_hash"):
            self._word_hash = self.bytes_hash.spans(self.start, self.end)
        return self._word_hash

    @property
    def words_hash(self) -> RollingHash:
        if not hasattr(self, "_words_hash"):
            self._words_hash = RollingHash(self.word_hash, WORD_BASE)
        return self._words_hash

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word of every run of ``size`` words that lies in one document, and its document."""
        n = np.maximum(self.n_words - size + 1, 0)
        doc = np.repeat(np.arange(len(n)), n)
        skipped = self.doc_words[:-1] - np.concatenate(([0], np.cumsum(n)[:-1]))
        return np.arange(len(doc)) + skipped[doc], doc

    def per_doc(self, per_byte: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each document."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return np.diff(total[self.offsets])


def groups(batch: pa.RecordBatch, column: str = "text", limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
