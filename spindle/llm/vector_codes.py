"""Product quantisation: each vector becomes a few one-byte codes.

Vectors are cut into equal parts, and every part position has a codebook that
Lloyd's rounds fit to all vectors: parts go to their nearest entry, entries move
to the mean of their parts. All arithmetic is on whole numbers, so results do
not depend on how the table is partitioned.

Each task keeps its parts in cover trees: a node is a centre with every part
within a radius, and its children cover it with half the radius. By the triangle
inequality, a node whose centre is nearer to one entry than to any other by more
than twice its radius belongs to that entry whole; cumulative sums then give
its total without looking at its parts. Only the other nodes are opened. The
trees are written once and serve all rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import integer_vectors, read_corpus
from spindle.session import checkpoint_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
TREE_ROWS, LEAF_ROWS = 4096, 32


@dataclass
class Forest:
    """Cover trees over the parts of several vectors, one tree per part position.

    ``points`` holds all parts, tree by tree, and ``order`` where each came from. A node owns
    ``points[first:last]``, its centre first, and the nodes ``child:child_end``. The first nodes are
    the roots.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray


def grow(vectors: np.ndarray, parts: int) -> Forest:
    """Cover trees of the parts of ``vectors``."""
    rows = len(vectors)
    points = vectors.reshape(rows, parts, -1).swapaxes(0, 1).reshape(rows * parts, -1).astype(float)
    order = np.arange(rows * parts)
    distance = lambda at: np.sqrt(((points[at] - points[at[0]]) ** 2).sum(1))
    nodes = [[p * rows, (p + 1) * rows, distance(order[p * rows:(p + 1) * rows]).max(), 0, 0] for p in range(parts)]
    for node in nodes:  # grows while it is read
        at, last, radius, *_ = node
        if last - at <= LEAF_ROWS or not radius:
            continue
        node[3] = len(nodes)
        rest = order[at:last].copy()
        while len(rest):
            away = distance(rest)
            near = away <= radius / 2
            end = at + np.count_nonzero(near)
            order[at:end] = rest[near]
            nodes.append([at, end, away[near].max(), 0, 0])
            rest, at = rest[~near], end
        node[4] = len(nodes)
    first, last, radius, child, child_end = map(np.array, zip(*nodes))
    return Forest(points[order], order, first, last, radius, child, child_end)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def assign(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(first, last, entry)`` of points that share their nearest entry; ties go to the lower one."""
    rows = len(forest.points) // len(books)
    squares = lambda at: ((forest.points[at][:, None] - books[at // rows]) ** 2).sum(2)
    nodes, runs = np.arange(len(books)), []
    while len(nodes):
        first, last, radius = forest.first[nodes], forest.last[nodes], forest.radius[nodes]
        away = squares(first)
        entry = away.argmin(1)
        nearest = np.sqrt(np.partition(away, min(1, away.shape[1] - 1), axis=1))
        lead = nearest[:, 1] - nearest[:, 0] if away.shape[1] > 1 else np.full(len(nodes), np.inf)
        whole = (radius == 0) | (lead > 2 * radius + 1e-9 * (1 + nearest[:, -1]))
        runs.append((first[whole], last[whole], entry[whole]))
        nodes = nodes[~whole]
        leaf = forest.child[nodes] == 0
        single = _ranges(forest.first[nodes[leaf]], forest.last[nodes[leaf]])
        runs.append((single, single + 1, squares(single).argmin(1)))
        nodes = _ranges(forest.child[nodes[~leaf]], forest.child_end[nodes[~leaf]])
    return tuple(np.concatenate(x) for x in zip(*runs))


NODES = ("first", "last", "radius", "child", "child_end")


def _grown(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], "int32"), values)
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                rows = batch.slice(at, TREE_ROWS)
                vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
                forest = grow(vectors.reshape(len(rows), -1), parts)
                yield pa.RecordBatch.from_arrays([
                    whole(rows.column("vec_id")), whole(rows.column("label")),
                    whole(pa.array(forest.points.ravel().astype(np.int64))), whole(pa.array(forest.order)),
                    *(whole(pa.array(getattr(forest, name))) for name in NODES)],
                    ["vec_id", "label", "points", "order", *NODES])
    return run


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, Forest]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].values for name in batch.schema.names}
            array = {name: row[name].to_numpy(zero_copy_only=False) for name in ("points", "order", *NODES)}
            array["points"] = array["points"].astype(float).reshape(len(array["order"]), -1)
            yield row["vec_id"], row["label"], Forest(**array)


def _totals(books: np.ndarray):
    """Per entry and component, the sum and number of the parts nearest to the entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((books.shape[0] * books.shape[1], books.shape[2]), np.int64)
        count = np.zeros(len(total), np.int64)
        for _, _, forest in _forests(batches):
            first, last, entry = assign(forest, books)
            upto = np.zeros((len(forest.points) + 1, books.shape[2]), np.int64)
            np.cumsum(forest.points.astype(np.int64), axis=0, out=upto[1:])
            slot = first // (len(forest.points) // len(books)) * books.shape[1] + entry
            np.add.at(total, slot, upto[last] - upto[first])
            np.add.at(count, slot, last - first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(np.repeat(count, books.shape[2]))],
            ["slot", "total", "n"])
    return run


def _coded(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, forest in _forests(batches):
            first, last, entry = assign(forest, books)
            at = _ranges(first, last)
            code = np.zeros(len(at), np.uint8)
            error = np.zeros(len(at), np.int64)
            code[forest.order[at]] = np.repeat(entry, last - first)
            points = np.empty_like(forest.points)
            points[forest.order] = forest.points
            part = np.arange(len(at)) // len(ids)
            error[:] = ((points - books[part, code]) ** 2).sum(1)
            text = code.reshape(len(books), -1).T.tobytes().hex()
            width = 2 * len(books)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([text[i:i + width] for i in range(0, len(text), width)], "string"),
                pa.array(error.reshape(len(books), -1).sum(0)), labels], ["vec_id", "code", "error", "label"])
    return run


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors (vec_id, vector, label)`` and the codebooks behind them.

    Codebooks are indexed by part, entry and component, and begin with the vectors of the smallest ids;
    an entry that no part is nearest to stays. The codes have ``vec_id, code, error, label``: two hex
    digits per part (so at most 256 entries) and the squared distance to the coded vector. All vectors need
    the length of the first one, which ``parts`` must divide; others are left out. Components
    are whole numbers below 2**25, which keeps distances exact.
    """
    start = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    label = vectors.schema["label"].dataType.simpleString()
    coded = f"vec_id long, code string, error long, label {label}"
    if not start:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([v for v in start if len(v) == length], np.int64)
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1)
    trees = checkpoint_table(vectors.where(F.size("vector") == length).select("vec_id", "vector", "label").mapInArrow(
        _grown(parts), f"vec_id array<long>, label array<{label}>, points array<long>, order array<long>, first array<long>, "
        "last array<long>, radius array<double>, child array<long>, child_end array<long>"), "cover_trees")
    for _ in range(rounds):
        sums = (trees.mapInArrow(_totals(books), "slot long, total long, n long").groupBy("slot")
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("slot").toArrow())
        total, n = (sums.column(c).to_numpy().reshape(books.shape) for c in ("total", "n"))
        books = np.where(n > 0, total // np.maximum(n, 1), books)
    return checkpoint_table(trees.mapInArrow(_coded(books), coded), "codes"), books


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Eight-part codes of all embeddings, on components in 4096ths.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``; ``label_error`` adds up the errors of
    all vectors with the same label, those without one together.
    """
    codes, books = compress(integer_vectors(read_corpus(spark, base, "embeddings"), 4096, "label"))
    labels = checkpoint_table(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return codes.join(labels, codes["label"].eqNullSafe(labels["label"])).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
