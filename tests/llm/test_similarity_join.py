"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from spindle.llm.components import connected
from spindle.llm.similarity_join import group_similar, parities

SCHEMA = "doc_id long, text string, size string, component_id int"


def expected(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = runs
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and group[a] != group[b] and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(d, len(sets[d]), group[d]) for d in sets}


def made_up_rows():
    """Invented documents: chains of edited copies, a common first line, and odd rows."""
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("XYZ") for _ in range(n)]
    line, rows = text(12), []
    for base in range(8):
        words = line + text(rng.randrange(5, 90))
        for _ in range(12):
            if rng.random() < 0.7:
                words = list(words)
                words[rng.randrange(len(words))] = "edit" + str(rng.randrange(50))
            rows.append((" ".join(words).upper() if rng.random() < 0.2 else " ".join(words)))
    rows += ["one", "One", "two words", "two  words", "", None, " \t", "same " * 300, "same " * 200]
    rng.shuffle(rows)
    return [(i * 3, t, "clash", i) for i, t in enumerate(rows)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_matches_all_pairs(spark, size, percent):
    rows = made_up_rows()
    got = group_similar(spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3), size, percent).collect()
    assert len(got) == len(rows) + 3
    assert {tuple(r) for r in got} == expected(rows, size, percent)


def test_parities_never_overstate_a_difference():
    rng = np.random.default_rng(6)
    for size in (1, 60, 64, 65, 700, 5000):
        a = rng.integers(0, 2**64, size, np.uint64)
        b = np.append(a[size // 5:], rng.integers(0, 2**64, size // 8, np.uint64))
        rows = [parities(x, np.zeros(len(x), int), np.array([len(x)]))[0] for x in (a, b)]
        least = min(map(len, rows))
        folded = [r if len(r) == least else r[:least] ^ r[least:] for r in rows]
        assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(np.setxor1d(a, b))


def test_one_id_on_two_texts_keeps_both_texts_links(spark):
    # made-up rows: document 9 has a copy of text 1 and a near copy of text 2
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, one), (2, two), (9, one), (9, two + " more")]
    got = group_similar(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()
    assert {r.component_id for r in got} == {1}


def test_chain_and_star_components(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    got = dict(map(tuple, connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert {got[i] for i in range(101, 141)} == {100} and {got[i] for i in range(501, 560)} == {500}


def test_empty_and_unnamed_rows(spark):
    assert group_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    got = group_similar(spark.createDataFrame([(None, "a b", "", 1), (1, "a b", "", 1)], SCHEMA)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, None), (1, 1)}
