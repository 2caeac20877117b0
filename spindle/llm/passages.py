"""Removal of passages that an earlier document already holds.

Seed and extend: every window of ``min_words`` words selects one seed, the
smallest hash among its short word runs (winnowing), so equal windows select
equal seeds. Documents meet on seeds that two of them share. Around a seed,
all windows that chose it form its context. A context that equals one of an
earlier document is a match over its whole length; where contexts differ, the
match is extended word by word in both directions by comparing the windows
themselves. Overlapping matches add up to maximal repeats.

Matches are found by minimum aggregation and never by listing pairs, so a
passage in a thousand documents costs a thousand rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import id_and_text, read_corpus
from spindle.llm.words import Words, find_words, range_hash, slices
from spindle.session import checkpoint_table

MIN_WORDS = 50
SEED_WORDS = 10
_POSITION = np.uint64((1 << 28) - 1)


def seed_runs(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that select the same seed.

    Returns the seed's hash, the first window's word and the number of windows
    of each run. Of equal smallest hashes in a window the leftmost counts.
    """
    gram = min(SEED_WORDS, min_words)
    total, span = len(words.hash), min_words - gram + 1
    if total < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(total - gram + 1)
    grams = range_hash(words.hash, at, at + gram)
    least, width = (grams & ~_POSITION) | at.astype(np.uint64), 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    last = total - min_words + 1
    least = np.minimum(least[:last], least[span - width:span - width + last])
    windows = np.flatnonzero(words.room()[:last] >= min_words)
    seeds = (least[windows] & _POSITION).astype(np.int64)
    if not len(seeds):
        return np.zeros(0, np.uint64), seeds, seeds
    begin = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
    return grams[seeds[begin]], windows[begin], np.diff(np.append(begin, len(seeds)))


def _contexts(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), fold_case=False)
                seed, start, windows = seed_runs(words, min_words)
                owner = np.searchsorted(words.first, start, "right") - 1
                context = range_hash(words.hash, start, start + windows + min_words - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed.view(np.int64)), pa.array(context.view(np.int64)),
                    part.column("doc_id").take(pa.array(owner)),
                    part.column("text_key").take(pa.array(owner)),
                    pa.array((start - words.first[owner]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                ], ["seed", "context", "doc_id", "text_key", "start", "windows"])
    return run


def _single_windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), fold_case=False)
                runs = part.column("runs")
                owner = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                flat = runs.flatten()
                seed, start, windows = (flat.field(i).to_numpy() for i in range(3))
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                start = np.repeat(start, windows) + step
                seed, owner = np.repeat(seed, windows), np.repeat(owner, windows)
                at = words.first[owner] + start
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed), pa.array(range_hash(words.hash, at, at + min_words).view(np.int64)),
                    part.column("doc_id").take(pa.array(owner)),
                    part.column("text_key").take(pa.array(owner)),
                    pa.array(start.astype(np.int32)),
                ], ["seed", "window", "doc_id", "text_key", "start"])
    return run


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller ``doc_id``.

    Returns ``doc_id, text_key, start, windows``: the ``windows`` windows of
    ``min_words`` words that start at word ``start`` and after are repeats. Rows
    without a ``doc_id`` take no part; rows with the same ``doc_id`` do not
    repeat each other.
    """
    docs = id_and_text(docs).where("doc_id is not null")
    seeds = checkpoint_table(docs.mapInArrow(
        _contexts(min_words),
        "seed long, context long, doc_id long, text_key long, start int, windows int"), "seeds")
    # what is summed up per key is written before it is joined, so that Spark can split the rows of a very common key
    common = checkpoint_table(
        seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("seed"), "common_seeds")
    shared = checkpoint_table(seeds.join(common, "seed"), "shared_seeds")
    owners = checkpoint_table(shared.groupBy("seed", "context").agg(F.min("doc_id").alias("earliest")), "owners")
    varied = checkpoint_table(
        owners.groupBy("seed").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1"), "varied_seeds")
    judged = checkpoint_table(
        shared.join(owners, ["seed", "context"]).join(varied, "seed", "left")
        .where("earliest < doc_id or contexts > 1"), "judged_seeds")
    whole = judged.where("earliest < doc_id").select("doc_id", "text_key", "start", "windows")

    edges = judged.where("earliest = doc_id").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("seed", "start", "windows")).alias("runs"))
    windows = checkpoint_table(
        docs.join(edges, ["doc_id", "text_key"]).mapInArrow(
            _single_windows(min_words),
            "seed long, window long, doc_id long, text_key long, start int"), "windows")
    first = checkpoint_table(
        windows.groupBy("seed", "window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .where("earliest < latest").drop("latest"), "first_windows")
    partly = (windows.join(first, ["seed", "window"]).where("earliest < doc_id")
              .select("doc_id", "text_key", "start", F.lit(1).alias("windows")))
    return whole.unionByName(partly)


def _keep_rest(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, kept_texts = [], [], [], []
            texts = batch.column("text").cast(pa.binary())
            for text, runs in zip(texts, batch.column("runs")):
                words = text.as_py().split()
                counts.append(len(words))
                if runs.is_valid:
                    flat = runs.values
                    start, windows = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + min_words - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept = b" ".join(words)
                removed.append(counts[-1] - len(words))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(digests, pa.string()), pa.array(kept_texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Drop every word inside a passage that an earlier document (smaller ``doc_id``) holds.

    A passage is ``min_words`` or more consecutive words. Repeats are judged on
    the input, not on what is left of it. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_sha256, kept_text``, the kept words
    joined by one space. A null or empty text has no words and keeps the empty
    text; a row without ``doc_id`` is returned whole.
    """
    runs = repeated_windows(docs, min_words).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    return id_and_text(docs).join(runs, ["doc_id", "text_key"], "left").mapInArrow(
        _keep_rest(min_words),
        "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def drop_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages of earlier documents, as a digest."""
    return remove_repeats(read_corpus(spark, base)).drop("kept_text")
