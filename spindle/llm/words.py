"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters
(tab, line feed, vertical tab, form feed, carriage return and space). All
texts of a slice are hashed together in numpy, so short texts cost no Python
call each. Hashes are 64-bit polynomials in Python-independent arithmetic:
every executor gives the same text the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACE.copy()
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_EXACT = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, _U)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES = _Powers(0x9E3779B97F4A7C15)
_GRAMS = _Powers(0xD6E8FEB86659FD93)


def range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray,
               powers: _Powers = _GRAMS) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds, equal for equal runs."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """Words of several texts: ``hash``, byte bounds, and each text's first word in ``first``.

    ``first`` has one entry more than there are texts, so text ``i`` owns
    words ``first[i]:first[i + 1]``.
    """

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offset of each; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, fold_case: bool, split_marks: bool = False) -> Words:
    """Split and hash every text.

    ``fold_case`` makes A-Z equal to a-z; ``split_marks`` also splits at ASCII punctuation.
    """
    raw, bounds = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~(_MARKS if split_marks else _SPACE)[raw]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a text's end closes its last word, even where the next text starts with one
    seams = bounds[1:-1]
    joined = seams[inside[seams] & inside[seams + 1]]
    starts[joined] = ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    codes = (_FOLDED if fold_case else _EXACT)[raw]
    return Words(range_hash(codes, start, end, _BYTES), start, end, np.searchsorted(start, bounds))


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, at least one row each."""
    lengths = batch.column(column).cast(pa.large_string()).fill_null("")
    _, offsets, _ = lengths.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(batch) + 1, lengths.offset * 8)
    at = 0
    while at < len(batch):
        to = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        to = min(max(to, at + 1), len(batch))
        yield batch.slice(at, to - at)
        at = to


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words; a shorter text is one run of all its words."""
    room = words.room()
    at = np.flatnonzero(room >= size)
    owner = words.owner()
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    start = np.concatenate([at, words.first[short]])
    end = np.concatenate([at + size, words.first[short + 1]])
    return np.concatenate([owner[at], short]), range_hash(words.hash, start, end)
