"""Fingerprints: cuts against a plain per-byte walk, and likeness under edits."""

import random

import pyarrow as pa

from spindle.llm.fingerprints import (
    _GEAR, EASY, LONGEST, SHORTEST, STRICT, USUAL, chunk_digests, fingerprint)


def plain_chunks(raw: bytes) -> list[int]:
    lengths, start, value = [], 0, 0
    for i, byte in enumerate(raw):
        value = ((value << 1) + int(_GEAR[byte])) & 0xFFFF
        size = i + 1 - start
        wanted = STRICT if size < USUAL else EASY
        if size >= LONGEST or size >= SHORTEST and not value & int(wanted):
            lengths.append(size)
            start = i + 1
    return lengths + ([len(raw) - start] if start < len(raw) else [])


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(words))


def test_cuts_match_plain_walk():
    texts = [made_up_text(i, n) for i, n in enumerate((0, 1, 30, 400, 3000))] + ["a" * 5000, None]
    _, lengths, first = chunk_digests(pa.array(texts))
    for i, text in enumerate(texts):
        assert lengths[first[i]:first[i + 1]].tolist() == plain_chunks((text or "").encode())


def test_likeness_of_edits(spark):
    long = made_up_text(1, 2000)
    rows = [(1, long, long, "x"), (2, long, long[:100] + "new words" + long[100:], "x"),
            (3, long, made_up_text(2, 2000), "x"), (4, None, "", "x"), (5, "", "text", "x"),
            (6, long, made_up_text(3, 900) + long[5000:], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, text_fingerprint string")
    got = {r.doc_id: r for r in fingerprint(df, ["text", "other"], [("text", "other")]).collect()}
    like = {k: r.text_other_likeness for k, r in got.items()}
    assert like[1] == 1 and like[2] > 0.9 and like[3] < 0.05 and like[4] == 1 and like[5] == 0
    assert 0.2 < like[6] < 0.7
    assert got[1].text_fingerprint == got[1].other_fingerprint == got[2].text_fingerprint
    assert got[4].text_fingerprint == ""
    assert fingerprint(df.limit(0)).count() == 0
