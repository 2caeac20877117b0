"""Groups of near-duplicate documents by Jaccard similarity of word shingles.

Shingles are ordered from rare to frequent. Two sets can only reach the
threshold if they share a shingle within a short prefix of that order, so
documents are joined on prefix shingles alone. Length, positional and suffix
filters drop pairs that cannot reach the threshold, and each pair that is left
is verified once on the full sets.

Large groups of near copies would form a pair for every two members. Since
links only matter for who can reach whom, each shingle's documents are first
compared with one typical member; after that only pairs whose documents are
not connected yet are formed. No link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.components import connected
from spindle.llm.corpus import id_and_text, read_corpus
from spindle.llm.words import find_words, mix, shingle_hashes, slices
from spindle.session import checkpoint_table

SLOT_BITS = 18


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                _, hashes = shingle_hashes(find_words(part.column("text"), fold_case=True), size)
                total += np.bincount(_slots(hashes), minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])
    return run


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each hash slot occur in all documents.

    The table has a fixed number of slots, so it can go to every task. A
    frequent shingle makes its slot frequent; a rare one may share a slot with
    it and then ranks later, which costs time but no result.
    """
    counts = docs.select("text").mapInArrow(_slot_counts(size), "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    found = np.zeros(1 << SLOT_BITS, np.int64)
    found[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return found


def sorted_sets(texts: pa.Array, size: int, frequency: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare first, and where each text's set begins."""
    owner, hashes = shingle_hashes(find_words(texts, fold_case=True), size)
    keys = [hashes, owner] if frequency is None else [hashes, frequency[_slots(hashes)], owner]
    order = np.lexsort(keys)
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def parities(hashes: np.ndarray, owner: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, one bit per shingle slot that says whether the slot holds an odd number.

    Two sets differ in at least as many shingles as their bits differ. A set of ``n`` shingles has
    between ``n`` and ``2 * n`` bits, in a power of two of 64-bit words. Returns all words and where each set's begin.
    """
    words = 1 << np.ceil(np.log2(np.maximum(n / 64, 1))).astype(np.int64)
    first = np.append(0, np.cumsum(words))
    bits = np.zeros(first[-1], np.uint64)
    at = first[owner] + ((hashes >> np.uint64(6)).astype(np.int64) & (words[owner] - 1))
    np.bitwise_xor.at(bits, at, np.uint64(1) << (hashes & np.uint64(63)))
    return bits, first


def _profiles(size: int, percent: int, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = sorted_sets(part.column("text"), size, frequency)
                n = np.diff(first)
                owner = np.repeat(np.arange(len(n)), n)
                prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                near = np.arange(len(hashes)) - first[owner] < prefix[owner]
                bits, words = parities(hashes, owner, n)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)))) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n),
                    *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    _lists(hashes[near].view(np.int64), np.append(0, np.cumsum(prefix))),
                    _lists(bits.view(np.int64), words),
                ], ["doc_id", "size", "set_a", "set_b", "prefix", "parity"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = sorted_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(hashes.view(np.int64), first)], ["doc_id", "shingles"])
    return run


def verified_links(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Those candidate ``pairs`` (``a, b``) whose full shingle sets reach the threshold.

    The suffix filter comes first: the parity bits of the two sets show how many shingles
    they differ in at least. The longer row of bits is folded onto the shorter.
    """
    side = lambda df, id_name, *names: df.select(
        F.col("doc_id").alias(id_name), *(F.col(n).alias(f"{n}_{id_name}") for n in names))
    word = lambda x, y: f"if(size({x}) > size({y}), {x}[i] ^ {x}[i + size({y})], {x}[i])"
    apart = ("aggregate(sequence(0, least(size(parity_a), size(parity_b)) - 1), 0, (n, i) -> "
             f"n + bit_count({word('parity_a', 'parity_b')} ^ {word('parity_b', 'parity_a')}))")
    pairs = checkpoint_table(
        pairs.join(side(profiles, "a", "size", "parity"), "a").join(side(profiles, "b", "size", "parity"), "b")
        .where(f"{apart} * {100 + percent}L <= {100 - percent}L * (size_a + size_b)")
        .select("a", "b", "size_a", "size_b").distinct(), "candidates")
    needed = checkpoint_table(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = checkpoint_table(docs.join(needed, "doc_id").select("doc_id", "text").mapInArrow(
        _full_sets(size), "doc_id long, shingles array<long>"), "shingle_sets")
    shared = "size(array_intersect(shingles_a, shingles_b))"
    return checkpoint_table(
        pairs.join(side(sets, "b", "shingles"), "b").join(side(sets, "a", "shingles"), "a")
        .where(f"100L * {shared} >= {percent}L * (size(shingles_a) + size(shingles_b) - {shared})")
        .select("a", "b"), "similar")


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document.

    Two documents link when their sets of distinct ``size``-word shingles
    (A-Z lower-cased; a shorter text is one shingle) have a Jaccard similarity
    of ``percent`` or more. Returns ``doc_id, n_shingles, component_id`` per input
    row: the set size and the smallest ``doc_id`` that links reach, its own
    included. A text without words has no shingles and links with nothing. Rows
    that share a ``doc_id`` are one document to links; one without a ``doc_id``
    has no component.
    """
    docs = id_and_text(docs)
    profiles = checkpoint_table(docs.mapInArrow(
        _profiles(size, percent, shingle_frequencies(docs, size)),
        "doc_id long, size long, set_a long, set_b long, prefix array<long>, parity array<long>"), "profiles")
    known = profiles.where("doc_id is not null and size > 0")
    # written before they are joined, so that Spark can split the rows of a very common set or shingle
    earliest = checkpoint_table(known.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated_sets")
    copies = checkpoint_table(known.select("set_a", "set_b", F.col("doc_id").alias("a"))
                              .join(earliest, ["set_a", "set_b"]).where("a <> b"), "copies")

    entries = known.join(copies.withColumnRenamed("a", "doc_id"), ["doc_id", "set_a", "set_b"], "left_anti").select(
        "doc_id", "size", F.posexplode("prefix").alias("place", "shingle"))
    common = checkpoint_table(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle"),
                              "common_shingles")
    index = checkpoint_table(entries.join(common, "shingle"), "prefix_index")

    # the member with the fewest rarer shingles of its own is the most typical one
    typical = index.groupBy("shingle").agg(
        F.min(F.struct("place", F.col("doc_id").alias("id"), "size")).alias("other"))
    reach = (f"least(size, other.size) * 100L >= {percent}L * greatest(size, other.size) and "
             f"least(size - place, other.size - other.place) * {100 + percent}L >= {percent}L * (size + other.size)")
    pair = (F.col("other.id").alias("a"), F.col("doc_id").alias("b"))
    links = verified_links(index.join(typical, "shingle").where(f"doc_id <> other.id and {reach}")
                           .select(*pair).distinct(), docs, profiles, size, percent)
    groups = connected(links)

    # what is left: pairs across groups, with at least one side outside the typical member's group
    grouped = checkpoint_table(index.join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")), "grouped_index")
    main = grouped.groupBy("shingle").agg(
        F.min(F.struct("place", "doc_id", "component_id"))["component_id"].alias("main"),
        F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    mixed = grouped.join(main.select("shingle", "main"), "shingle")
    outside = mixed.where("component_id <> main").select(
        "shingle", F.struct("place", F.col("doc_id").alias("id"), "size", "component_id").alias("other"))
    rest = (mixed.join(outside, "shingle")
            .where("component_id <> other.component_id and (component_id = main or doc_id < other.id)")
            .where(reach).select(*pair).distinct())
    links = links.union(verified_links(rest, docs, profiles, size, percent)).union(copies.select("a", "b"))
    return profiles.select("doc_id", F.col("size").alias("n_shingles")).join(
        connected(links), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return group_similar(read_corpus(spark, base), size=4, percent=85)
