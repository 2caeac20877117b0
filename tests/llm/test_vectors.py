"""Vector search and vector codes against plain loops."""

import hashlib
import math
import random

import numpy as np
import pytest

from spindle.llm import vector_search
from spindle.llm.vector_codes import assign, embedding_codes, grow
from spindle.llm.vector_search import Side, best_products, nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, block string, vector int"


def made_up_rows(n, length=16):
    """Invented vectors in groups, with copies, ties and rows that cannot take part."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, 0.2) for _ in range(length)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre, spread = rng.choice(centres), rng.choice([0, 0.01, 0.2])
        vector = np.float32([c + rng.gauss(0, spread) for c in centre]).tolist()
        rows.append([i * 5 - 50, vector, rng.choice([1, 2, None]), "clash", 0])
    for i, bad in enumerate([None, [], [None] * length, [math.nan] * length, [math.inf] + [0.0] * (length - 1)]):
        rows[i * 7 + 4][1] = bad
    rng.shuffle(rows)
    return rows


def usable(rows, scale):
    return {r[0]: [math.floor(scale * x) for x in r[1]] for r in rows
            if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}


def stored(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.mark.parametrize("n, block", [(300, 8192), (300, 64), (15, 8192)])
def test_search_matches_all_products(spark, tmp_path, monkeypatch, n, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 4)
    rows = made_up_rows(n) if n > 40 else [[i * 20, [float(i % 3), 1.0], 1, "", 0] for i in range(n)]
    vectors, expected = usable(rows, 64), set()
    for q in (v for v in vectors if v % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], x)), v) for v, x in vectors.items() if v != q)
        expected |= {(q, rank, v, -score) for rank, (score, v) in enumerate(scores[:20], 1)}
    got = nearest_embeddings(spark, stored(spark, rows, tmp_path)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_bounds_keep_the_best_of_smooth_vectors():
    rng = np.random.default_rng(3)
    walks = np.floor(np.cumsum(rng.normal(size=(5000, 48)), axis=1) * 9)
    row, ids, score = best_products(Side(np.arange(40), walks[:40]), Side(np.arange(5000), walks), 7)
    all_scores = walks[:40] @ walks.T
    np.fill_diagonal(all_scores, -np.inf)
    assert np.array_equal(score.reshape(40, 7), -np.sort(-all_scores, axis=1)[:, :7])
    assert np.array_equal(score, all_scores[row, ids])


def plain_codes(rows):
    vectors = usable(rows, 4096)
    label = {r[0]: r[2] for r in rows}
    width = len(next(iter(vectors.values()))) // 8
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(vectors[i], p) for i in sorted(vectors)[:16]] for p in range(8)]
    away = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min(range(len(book)), key=lambda e: (away(x, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for v in vectors.values():
                groups.setdefault(nearest(part(v, p), book), []).append(part(v, p))
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members)]
    code = {i: [nearest(part(v, p), books[p]) for p in range(8)] for i, v in vectors.items()}
    error = {i: sum(away(part(v, p), books[p][code[i][p]]) for p in range(8)) for i, v in vectors.items()}
    by_label = {}
    for i, e in error.items():
        by_label[label[i]] = by_label.get(label[i], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, bytes(code[i]).hex(), error[i], by_label[label[i]], digest) for i in vectors}


@pytest.mark.parametrize("n", [400, 40])
def test_codes_match_plain_rounds(spark, tmp_path, n):
    rows = made_up_rows(n)
    got = embedding_codes(spark, stored(spark, rows, tmp_path)).collect()
    expected = plain_codes(rows)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_trees_assign_tight_groups_whole():
    rng = np.random.default_rng(4)
    centres = rng.integers(-4000, 4000, (6, 8))
    vectors = centres[rng.integers(0, 6, 3000)] + rng.integers(-3, 4, (3000, 8))
    first, last, entry = assign(grow(vectors, 1), centres[None].astype(float))
    assert (last - first).sum() == 3000 and len(first) < 100


def test_empty_tables(spark, tmp_path):
    base = stored(spark, [], tmp_path)
    assert nearest_embeddings(spark, base).count() == embedding_codes(spark, base).count() == 0
