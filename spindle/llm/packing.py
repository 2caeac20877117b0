"""Packing of tokenised documents into training sequences with little padding.

Each document's tokens are cut into full windows and one tail. A histogram of
piece lengths (one entry per length up to the window) decides everything else:
length combinations that fill a window exactly are enumerated, non-negative
least squares finds how often to repeat each so that the histogram is used up,
the counts are rounded down to what is there, and a greedy pass packs the
residual lengths. The plan says which pieces of a length, counted over the
whole corpus, go to which sequence and offset, so every task places its own
pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.corpus import read_corpus
from spindle.session import checkpoint_table

WINDOW = 1024
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
# how the byte-level vocabulary splits text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(folder: str | None = None) -> bytes:
    """Rank file of the byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer for a rank file; the end-of-text string is one token, as in its vocabulary."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text`` followed by the end id, as little-endian 32-bit integers."""
    special = {END_OF_TEXT} if END_OF_TEXT in text else set()
    return np.array(tokenizer.encode(text, allowed_special=special, disallowed_special=()) + [END_ID]
                    if special else tokenizer.encode_ordinary(text) + [END_ID], "<u4")


def _cut(ranks: bytes, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = encoder(ranks), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(tokenizer, text.as_py() or "")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), part,
                                 seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])
    return run


@dataclass
class Plan:
    """Where pieces go: piece number ``first[i] + k`` of ``length[i]``, for k below the next entry
    of that length, goes to sequence ``sequence[i] + k`` at ``offset[i]``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def combinations(present: np.ndarray, window: int) -> list[dict[int, int]]:
    """Combinations of one to four pieces with at most two different lengths that fill the window."""
    found = [{window: 1}] if present[window] else []
    for short in np.flatnonzero(present[:window // 2 + 1]):
        for many in range(1, 4):
            rest = window - many * int(short)
            if rest > 0 and present[rest]:
                found.append({int(short): many + 1} if rest == short else {int(short): many, rest: 1})
    return found


def solve_counts(combos: list[dict[int, int]], histogram: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Non-negative repeat counts whose piece lengths match the histogram in least squares."""
    counts, residual = np.zeros(len(combos)), histogram.astype(float)
    columns = [(np.array(list(c)), np.array(list(c.values()), float)) for c in combos]
    for _ in range(sweeps):
        for i, (lengths, times) in enumerate(columns):
            new = max(0.0, counts[i] + residual[lengths] @ times / (times @ times))
            residual[lengths] -= (new - counts[i]) * times
            counts[i] = new
    return counts


def plan_packing(histogram: np.ndarray, window: int) -> Plan:
    """Assign every piece counted in ``histogram`` (index: length) to a sequence and offset."""
    left = histogram.astype(np.int64).copy()
    taken, rows, sequence = np.zeros_like(left), [], 0

    def use(pattern: dict[int, int], wanted: int) -> None:
        nonlocal sequence
        times = min([wanted, *(int(left[length]) // n for length, n in pattern.items())])
        if times <= 0:
            return
        offset = 0
        for length, n in pattern.items():
            for _ in range(n):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += times
                left[length] -= times
                offset += length
        sequence += times

    combos = combinations(left > 0, window)
    counts = solve_counts(combos, left)
    for i in np.argsort(-counts, kind="stable"):
        use(combos[i], int(counts[i] + 0.5))
    while left.any():
        pattern, room = {}, window
        while room and len(fits := np.flatnonzero(left[:room + 1])):
            length = next((int(x) for x in fits[::-1] if left[x] > pattern.get(int(x), 0)), 0)
            if not length:
                break
            pattern[length] = pattern.get(length, 0) + 1
            room -= length
        use(pattern, int(left.max()))
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T)


def _place(plan: Plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of = np.searchsorted(plan.length, np.arange(plan.length.max(initial=0) + 2))
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.zeros(len(batch), np.int64)
            for value in np.unique(length):
                own, (low, high) = length == value, first_of[value:value + 2]
                at[own] = low + np.searchsorted(plan.first[low:high], number[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                 pa.array(plan.sequence[at] + number - plan.first[at]), pa.array(plan.offset[at])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence of ``window`` tokens.

    A document is its token ids and one end id; a null text is empty and has
    the end id only. Returns one row per piece: ``doc_id``, ``start`` (tokens
    before it in its document), ``length``, ``ids_crc32`` of its ids,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Pieces fill a sequence from
    offset 0 without gaps; what is missing at its end is padding. Repeated rows
    are packed each for itself.
    """
    pieces = checkpoint_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _cut(vocabulary_file(tokenizer_dir), window),
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"),
        "pieces")
    # pieces were numbered inside each task; add those of the tasks before it
    per_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.expr("before + nth"))
    return numbered.drop("part", "nth", "before").mapInArrow(
        _place(plan_packing(histogram, window)),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 1,024 tokens."""
    return pack(read_corpus(spark, base))
