"""Benchmark leaks: planted passages are found, clean text is left alone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spindle.llm.decontaminate import (
    RADIUS,
    THRESHOLD,
    Items,
    Windows,
    counters,
    find_leaks,
    simhashes,
    without_leaks,
)
from spindle.llm.words import find_words


def made_up_words(rng, n):
    return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(4)
    items = [(i, " ".join(made_up_words(rng, n))) for i, n in enumerate([3, 6, 15, 16, 17, 30, 44, 55, 130, 300])]
    items += [(50, None), (51, "")]
    docs, planted = [], set()
    for d in range(300):
        words = made_up_words(rng, rng.randrange(0, 400))
        if d % 3 == 0:
            item, text = items[d // 3 % 10]
            passage = text.upper().replace(" ", ", ").split(" ")
            if len(passage) >= 44 and d % 2:
                passage[rng.randrange(8, 12)] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            planted.add((d, item))
        docs.append((d, "\n".join(words), "clash", 0.5))
    docs += [(900, None, "", 0.0), (901, "", "", 0.0), (0, docs[0][1], "copy", 0.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, _id string, _key double")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()} == planted
    left = without_leaks(df, bench)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {d for d, _ in planted}
    assert find_leaks(df, bench.limit(0)).count() == 0 and find_leaks(df.limit(0), bench).count() == 0


@pytest.mark.parametrize("change", ["none", "opening missing", "opening replaced", "ending missing",
                                    "ending replaced", "words here and there"])
def test_changed_items_are_found(change):
    """Changed copies inside other text, compared with the similarity of each copy itself."""
    rng = random.Random(8)
    items = [made_up_words(rng, rng.randrange(24, 400)) for _ in range(150)]
    known, texts = Items(list(range(150)), [" ".join(i) for i in items]), []
    for item in items:
        copy, part = list(item), max(1, len(item) // 12)
        if change.startswith("opening"):
            copy[:part] = made_up_words(rng, part) if "replaced" in change else []
        elif change.startswith("ending"):
            copy[-part:] = made_up_words(rng, part) if "replaced" in change else []
        elif change != "none":
            for at in rng.sample(range(len(item)), len(item) // 60):
                copy[at] = "edited"
        texts.append((copy, " ".join(made_up_words(rng, 90) + copy + made_up_words(rng, 70))))
    reach = {i for i, (copy, _) in enumerate(texts) if known.similarity(i, find_words(
        pa.array([" ".join(copy)]), True, True).hash) >= THRESHOLD}
    words = find_words(pa.array([text for _, text in texts]), True, True)
    found = {item for doc, item, place in known.near(words).tolist() if doc == item and known.best_run(
        item, words.hash[words.first[doc]:words.first[doc + 1]], place - int(words.first[doc]))[0] >= THRESHOLD}
    assert len(reach) > 100 and len(reach & found) >= 0.97 * len(reach)


def test_block_lookup_finds_everything_within_radius():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 3000, np.uint64)
    sums, length = counters(hashes), 12
    runs = simhashes(sums, length)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, RADIUS + 3), replace=False)) for _ in range(400)]
    prints = runs[rng.integers(0, len(runs), 400)] ^ np.array(flips, np.uint64)
    window, at = Windows(length, [(i, 0) for i in range(400)], prints).near(sums)
    expected = np.argwhere(np.bitwise_count(prints[:, None] ^ runs) <= RADIUS)
    assert set(zip(window.tolist(), at.tolist())) == set(map(tuple, expected.tolist()))


def test_fingerprints_count_bits():
    hashes = np.random.default_rng(2).integers(0, 2**64, 500, np.uint64)
    for length in (1, 7, 60, 120):
        got = simhashes(counters(hashes), length)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for at in (0, 33, 500 - length):
            wanted = np.packbits(bits[at:at + length].sum(0) > length // 2, bitorder="little").view(np.uint64)[0]
            assert got[at] == wanted
