"""Benchmark passages inside documents.

Benchmark items are looked up by the 64-bit SimHashes of several windows, which
cover half of the item or more each: its beginning, middle and end, and the places in
between if it is long. A changed passage leaves some of them as they were. Windows
come in a few lengths, and every run of words of such a length in a document gets
a fingerprint too. The fingerprint is cut into four blocks, and a window is filed
under every block value within one bit of its own. Two fingerprints that differ in
at most seven bits agree in some block up to one bit, so the lookup finds all of
them. The words around a hit are then compared with the item itself: weighted
Jaccard similarity of five-word shingles, where shingles that many items share
weigh less.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spindle.llm.corpus import id_and_text, read_corpus, without_rows
from spindle.llm.words import Words, find_words, range_hash, slices

SHINGLE = 5
THRESHOLD = 0.8
RADIUS = 7
SHORTEST_WINDOW, LONGEST_WINDOW = 8, 120
ITEMS_PER_PASS = 20_000
_U = np.uint64
# byte value -> eight byte-wide counters, one per bit
_SPREAD = np.array([sum(1 << 8 * b for b in range(8) if v >> b & 1) for v in range(256)], _U)
_HIGH, _ONES, _GATHER = _U(0x8080808080808080), _U(0x0101010101010101), _U(0x0102040810204080)


def counters(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the words' bits: 64 byte-wide counters per word, eight to an integer.

    Sums run modulo 2**64, but the difference of two of them is exact for up
    to 255 words.
    """
    sums = np.zeros((len(hashes) + 1, 8), _U)
    np.cumsum(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], axis=0, out=sums[1:])
    return sums


def simhashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every window of ``length`` words: bits that most words have."""
    if len(sums) <= length:
        return np.zeros(0, _U)
    many = (sums[length:] - sums[:-length] + _ONES * _U(127 - length // 2)) & _HIGH
    return ((many >> _U(7)) * _GATHER >> _U(56)).astype(np.uint8).view(_U).reshape(-1)


def window_length(words: int) -> int:
    """Length of the windows of an item: about half of it, in steps that grow by a fifth."""
    size, most = 1, min(words, max(SHORTEST_WINDOW, words // 2), LONGEST_WINDOW)
    while (larger := max(size + 1, size * 6 // 5)) <= most:
        size = larger
    return size


class Windows:
    """Item windows of one length, filed by the blocks of their fingerprints."""

    def __init__(self, length: int, places: list[tuple[int, int]], prints: np.ndarray):
        self.length, self.prints = length, prints
        self.item, self.offset = np.array(places).T
        near = np.array([0, *(1 << b for b in range(16))], np.uint16)
        self.index = []
        for values in prints.view(np.uint16).reshape(-1, 4).T:
            keys = (values[:, None] ^ near).ravel()
            order = keys.argsort(kind="stable")
            filed = np.zeros(1 << 16, bool)
            filed[keys] = True
            self.index.append((filed, keys[order], order // len(near)))

    def near(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of every run of words within the radius of a window."""
        found = simhashes(sums, self.length)
        windows, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for (filed, keys, owner), values in zip(self.index, found.view(np.uint16).reshape(-1, 4).T):
            at = np.flatnonzero(filed[values])
            last = np.searchsorted(keys, values[at], "right")
            n = last - np.searchsorted(keys, values[at])
            window = owner[np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())]
            at = np.repeat(at, n)
            close = np.bitwise_count(found[at] ^ self.prints[window]) <= RADIUS
            windows.append(window[close])
            starts.append(at[close])
        return np.concatenate(windows), np.concatenate(starts)


class Items:
    """Benchmark items with their windows and shingles."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = find_words(pa.array(texts, pa.string()), fold_case=True, split_marks=True)
        self.hashes = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        self.ids = ids
        self.shingles = [set(self.cut(h).tolist()) for h in self.hashes]
        self.held = Counter(s for own in self.shingles for s in own)
        places: dict[int, list[tuple[int, int]]] = {}
        for i, own in enumerate(self.hashes):
            if n := len(own):
                length = window_length(n)
                offsets = np.linspace(0, n - length, max(3, -(-n // length))).round().astype(int)
                places.setdefault(length, []).extend((i, at) for at in np.unique(offsets).tolist())
        self.groups = [Windows(length, own, np.array([
            simhashes(counters(self.hashes[i][at:at + length]), length)[0] for i, at in own], _U))
            for length, own in sorted(places.items())]

    @staticmethod
    def cut(hashes: np.ndarray) -> np.ndarray:
        """Five-word shingles in text order; fewer words are one shingle."""
        at = np.arange(max(1, len(hashes) - SHINGLE + 1)) if len(hashes) else np.zeros(0, np.int64)
        return range_hash(hashes, at, np.minimum(at + SHINGLE, len(hashes)))

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a run of words."""
        weight = lambda shingles: sum(1 / max(1, self.held[s]) for s in shingles)
        own, other = self.shingles[item], set(self.cut(window).tolist())
        return weight(own & other) / weight(own | other)

    def near(self, words: Words) -> np.ndarray:
        """Rows (text, item, first word if the text held the whole item), each once."""
        sums, found = counters(words.hash), [np.zeros((0, 3), np.int64)]
        for group in self.groups:
            window, at = group.near(sums)
            text = np.searchsorted(words.first, at, "right") - 1
            inside = at + group.length <= words.first[text + 1]
            found.append(np.column_stack([text, group.item[window], at - group.offset[window]])[inside])
        return np.unique(np.concatenate(found), axis=0)

    def best_run(self, item: int, words: np.ndarray, place: int) -> tuple[float, int, int]:
        """(similarity, start, end) of the run of a text's ``words`` around ``place`` that is most like the item.

        The run is either as long as the item or, as words may be missing or added, goes from the first
        to the last shingle that both have.
        """
        n = len(self.hashes[item])
        runs = [(max(0, place), min(len(words), place + n))]
        low, high = max(0, place - n // 8), min(len(words), place + n + n // 8)
        shared = np.flatnonzero([s in self.shingles[item] for s in self.cut(words[low:high]).tolist()])
        if len(shared):
            runs.append((low + int(shared[0]), min(high, low + int(shared[-1]) + SHINGLE)))
        return max((self.similarity(item, words[a:b]), a, b) for a, b in runs)


def _matches(ids: list[int], texts: list[str | None], threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, texts)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), fold_case=True, split_marks=True)
                best: dict[tuple[int, int], tuple] = {}
                for doc, item, place in items.near(words).tolist():
                    first = int(words.first[doc])
                    score, start, end = items.best_run(item, words.hash[first:words.first[doc + 1]], place - first)
                    if score >= threshold and score > best.get((doc, item), (0,))[0]:
                        best[doc, item] = score, start, end - start
                docs = part.column("doc_id").take(pa.array([d for d, _ in best], pa.int64()))
                rows = list(zip(*best.values())) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [docs, part.column("text_key").take(pa.array([d for d, _ in best], pa.int64())),
                     pa.array([ids[i] for _, i in best], pa.int64()), pa.array(rows[0], pa.float64()),
                     pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.int64())],
                    ["doc_id", "text_key", "item_id", "similarity", "start", "words"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item.

    Returns ``doc_id, text_key, item_id, similarity, start, words``: the best match of the
    item, its first word and length (words without case and punctuation). Null or
    empty texts and items match nothing; repeated rows are judged each for itself.
    The benchmark is read in blocks of ``ITEMS_PER_PASS`` items, each with its own
    pass over the documents.
    """
    docs = id_and_text(docs)
    rows = ((r.item_id, r.text) for r in benchmark.select("item_id", "text").toLocalIterator())
    schema = "doc_id long, text_key long, item_id long, similarity double, start long, words long"
    passes = [docs.mapInArrow(_matches(*map(list, zip(*block)), threshold), schema)
              for block in batched(rows, ITEMS_PER_PASS)]
    return reduce(DataFrame.union, passes or [docs.sparkSession.createDataFrame([], schema)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return without_rows(docs, find_leaks(docs, benchmark, threshold).select("doc_id", "text_key"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, with the place of each item."""
    return find_leaks(read_corpus(spark, base), read_corpus(spark, base, "benchmark")).drop("text_key")
