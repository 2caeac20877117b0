"""Exact search for the vectors with the largest inner products.

Cutting two vectors into the same segments bounds their inner product: a
segment of length n adds at most n * (mean * mean + deviation * deviation). The
same figures bound the distance of the two from below. Candidates are tested on
a few long segments first, then on more and shorter ones, and only those that
could still enter a query's best are multiplied out.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched by one task, so memory does not grow with the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import integer_vectors, read_corpus
from spindle.operators.common import top_k_per_group
from spindle.session import checkpoint_table

SEGMENTS = (4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
TILE = 1024
# a share of live pairs above which multiplying whole matrices is faster than picking pairs
DENSE = 1 / 32
FOUND = "query_id long, vec_id long, score long"


def segment_figures(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound the inner product."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    length = np.diff(cuts)
    total = np.add.reduceat(vectors, cuts[:-1], axis=1)
    spread = np.add.reduceat(vectors ** 2, cuts[:-1], axis=1) - total ** 2 / length
    return np.hstack([total / np.sqrt(length), np.sqrt(np.maximum(spread, 0))])


@dataclass
class Side:
    """Ids, vectors and segment figures of several rows."""

    ids: np.ndarray
    vectors: np.ndarray
    figures: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.figures = self.figures or [segment_figures(self.vectors, s) for s in SEGMENTS]

    def rows(self, at: slice) -> Side:
        return Side(self.ids[at], self.vectors[at], [f[at] for f in self.figures])


def read_side(table: pa.Table) -> Side:
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return Side(table.column("vec_id").to_numpy(), vectors.astype(float).reshape(len(table), -1))


def _products(a: np.ndarray, b: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs of rows."""
    if len(row) > DENSE * len(a) * len(b):
        return (a @ b.T)[row, column]
    return np.einsum("ij,ij->i", a[row], b[column])


def best_products(queries: Side, candidates: Side, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, candidate id, score) of each query's ``k`` best candidates other than itself.

    Equal scores go to the smaller id. Scores are exact while they stay below 2**53.
    """
    first = candidates.rows(slice(0, TILE))
    scores = np.where(queries.ids[:, None] == first.ids, -np.inf, queries.vectors @ first.vectors.T)
    # the score a candidate must reach to enter a query's best
    least = np.partition(scores, -k, axis=1)[:, -k] if len(first.ids) >= k else np.full(len(queries.ids), -np.inf)
    best = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
    for at in range(0, len(candidates.ids), TILE):
        tile = candidates.rows(slice(at, at + TILE))
        bound = queries.figures[0] @ tile.figures[0].T
        slack = 1e-9 * (1 + np.abs(bound).max())
        row, column = np.nonzero((bound + slack >= least[:, None]) & (queries.ids[:, None] != tile.ids))
        for mine, theirs in zip(queries.figures[1:], tile.figures[1:]):
            near = _products(mine, theirs, row, column) + slack >= least[row]
            row, column = row[near], column[near]
        score = _products(queries.vectors, tile.vectors, row, column)
        near = score >= least[row]
        best = tuple(np.concatenate(x) for x in zip(best, (row[near], tile.ids[column[near]], score[near])))
        order = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(x[order] for x in best)
        rank = np.arange(len(order)) - np.searchsorted(best[0], best[0])
        least[best[0][rank == k - 1]] = best[2][rank == k - 1]
        best = tuple(x[rank < k] for x in best)
    return best


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "int64")})
        mine = read_side(queries)
        row, ids, score = best_products(mine, read_side(candidates), k)
        return pa.table({"query_id": mine.ids[row], "vec_id": ids, "score": score.astype(np.int64)})
    return run


def most_similar(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, whole numbers in an array. Returns ``query_id, rank,
    vec_id, score``; equal scores rank by ``vec_id``. A candidate with the query's own id is left
    out, rows that repeat id and vector count once, and vectors of different lengths are not
    compared.
    """
    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = checkpoint_table(rows.select("vec_id", "vector").distinct(), "vectors")
        blocks = -(-rows.count() // size) or 1
        return rows.withColumn("block", F.expr(f"pmod(xxhash64(vec_id, vector), {blocks})")), blocks

    (queries, query_blocks), (candidates, candidate_blocks) = dealt(queries, QUERY_BLOCK), dealt(candidates, CANDIDATE_BLOCK)
    every = lambda blocks: F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    pair = ("length", "query_block", "candidate_block")
    asked = queries.select("vec_id", "vector", F.size("vector").alias("length"), F.col("block").alias("query_block"),
                           every(candidate_blocks).alias("candidate_block"))
    offered = candidates.select("vec_id", "vector", F.size("vector").alias("length"),
                                every(query_blocks).alias("query_block"), F.col("block").alias("candidate_block"))
    found = asked.groupBy(*pair).cogroup(offered.groupBy(*pair)).applyInArrow(_search(k), FOUND)
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in 64ths."""
    vectors = integer_vectors(read_corpus(spark, base, "embeddings"), 64)
    return most_similar(vectors.where("vec_id % 20 = 0"), vectors)
