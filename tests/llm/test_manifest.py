"""Document proofs against a plain recursive tree."""

import hashlib
import random
import zlib

import pytest

from spindle.llm.manifest import FIELDS, document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, hash int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[name] for name in FIELDS]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at=None):
    """The root over ``nodes`` and the siblings of node ``at`` with their sides."""
    beside = []
    while len(nodes) > 1:
        if at is not None:
            other = at ^ 1
            beside.append((at % 2, nodes[other] if other < len(nodes) else ""))
            at //= 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb([leaf(r) for r in trees[lang]])[0] for lang in order]
    found = set()
    for i, lang in enumerate(order):
        leaves = [leaf(r) for r in trees[lang]]
        root, above = climb(subroots, i)
        for at, row in enumerate(trees[lang]):
            subroot, beside = climb(leaves, at)
            copy = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None:
                copy["n_chars"] += 1
            node = leaf(copy)
            for right, other in beside + above:
                node = digest(other, node) if right else digest(node, other)
            proof = digest(*(other for _, other in beside + above))
            found.add((row["doc_id"], leaf(row), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "en": 256, "é": 257}, {"a": 700, "b": 1, "c": 2, "": 5}])
def test_matches_plain_tree(spark, tmp_path, sizes):
    rng = random.Random(5)
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "short", "naïve ☃ " * rng.randrange(4)])
            rows.append({"doc_id": len(rows) * 3 - 40, "text": text, "lang": lang, "source": rng.choice([None, "web"]),
                         "n_chars": rng.choice([None, len(text or "")]), "place": "clash", "hash": 1})
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_proofs(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_empty_and_repeated_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_proofs(spark, f"{tmp_path}/none").count() == 0
    row = (5, "same", "en", "web", 4, "", 0)
    spark.createDataFrame([row] * 3 + [(None,) * 7], SCHEMA).write.parquet(f"{tmp_path}/odd/documents.parquet")
    got = document_proofs(spark, f"{tmp_path}/odd").collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
