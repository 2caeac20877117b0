"""Passage removal against a plain listing of every window."""

import hashlib
import random

import pytest

from spindle.llm.passages import remove_repeats

SCHEMA = "doc_id long, text string, seed string, start int"


def expected(rows, size):
    words = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    first = {}
    for doc_id, own in words:
        for i in range(len(own) - size + 1):
            if doc_id is not None:
                key = tuple(own[i:i + size])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, own in words:
        gone = set()
        for i in range(len(own) - size + 1):
            if doc_id is not None and first[tuple(own[i:i + size])] < doc_id:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        out.append((doc_id, len(own), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Invented documents: shared passages of many lengths, copies, repeats and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "ü", "cc", "D", "e.", "f\x1cg", " h"]) + str(rng.randrange(30))
    passages = [[word() for _ in range(n)] for n in (11, 12, 13, 20, 45, 90)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(1, 5)):
            text += [word() for _ in range(rng.randrange(12))]
            own = list(rng.choice(passages))
            if rng.random() < 0.3:
                own[rng.randrange(len(own))] = "edited"
            text += own[rng.randrange(3):]
        rows.append((100 - i, rng.choice([" ", "\n", "\t ", "\x0b"]).join(text), "x", 1))
    rows += [(200, None, None, None), (201, "", "", 0), (202, " \n ", "y", 2), (None, rows[0][1], "z", 3)]
    rows += [(300 + i, rows[3][1], "copy", i) for i in range(20)]
    rows += [rows[5], (100, "another text under one id " * 4, "w", 1), (203, "same word " * 400, "v", 0)]
    return rows


@pytest.mark.parametrize("size", [12, 25])
def test_matches_listing_of_windows(spark, size):
    rows = made_up_rows()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), size)
    assert sorted(map(tuple, got.drop("kept_text").collect()), key=str) == expected(rows, size)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
