"""Licence notices inside other text, against a plain comparison of all blocks and all runs of words."""

import re

from spindle.llm.licences import NOTICES, STRIDE, THRESHOLD, scan_licences

GPL = NOTICES["GPL-3.0"][1]
# made-up texts around real notices
TEXTS = ["Copyright 2020 Foo. Released under the MIT License.", f"A tool.\n{GPL[:90]}\n{GPL[90:]}\nHave fun.",
         "LICENSE\n" + NOTICES["MIT"][2] + "\n\nThe above notice stays.", "released under a licence", "", None, "x\n\n\ny",
         "Licensed under the Apache License, Version 2.0.\nLicensed under the MIT License.", "word " * 5000,
         # amid other words, over several paragraphs, with changed words, and where two parts of a long text meet
         "as said this tool is released under the MIT license and was made in a hurry",
         "(c) Foo\n\nThis software is provided 'as-is', without any\nexpress or implied warranty.\n\nIn no event will the "
         "authors be held liable for any damages arising from the use of this software",
         "note that " + GPL.replace("redistribute", "share").replace("published", "issued") + " and so on",
         "word " * (STRIDE - 20) + GPL.rstrip(".") + " word" * 700 + " licensed under CC BY 4.0 word", "licence", "MIT"]


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def dice(block, notice):
    own, known = pairs(block), set(pairs(notice))
    return 2 * len(known.intersection(own)) / (len(own) + len(known))


def runs(text):
    """Every run as long as a notice that is like it, unless one of another licence is more so in the same place."""
    own, found = pairs(text), []
    for licence, notice in ((licence, n) for licence, ns in NOTICES.items() for n in ns):
        known = set(pairs(notice))
        for start in range(-len(known), len(own)):
            run = own[max(0, start):max(0, start + len(known))]
            similarity = 2 * len(known.intersection(run)) / (len(run) + len(known))
            if similarity >= THRESHOLD:
                found.append((similarity, licence, max(0, start), max(0, start) + len(run)))
    return [a[:2] for a in found if not any(b[1] != a[1] and b[2] < a[3] and a[2] < b[3] and b[:2] > a[:2] for b in found)]


def expected(text):
    found = {}
    blocks = {b for cut in (r"\n", r"(?<=[.!?])\s+", r"\n\s*\n") for b in re.split(cut, text or "")}
    best = [max((dice(block, n), licence) for licence, ns in NOTICES.items() for n in ns) for block in blocks]
    for similarity, licence in best + runs(text or ""):
        if similarity >= THRESHOLD:
            found[licence] = max(similarity, found.get(licence, 0))
    return {(licence, round(similarity, 6)) for licence, similarity in found.items()}


def test_notices_match_a_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, licence string")
    got = {i: set() for i in range(len(TEXTS))}
    for r in scan_licences(docs).collect():
        got[r.doc_id].add((r.licence, round(r.similarity, 6)))
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}
    names = [{licence for licence, _ in got[i]} for i in range(len(TEXTS))]
    assert names[:3] == [{"MIT"}, {"GPL-3.0"}, {"MIT"}]
    assert names[9:] == [{"MIT"}, {"Zlib"}, {"GPL-3.0"}, {"GPL-3.0", "CC-BY-4.0"}, set(), set()]


def test_every_notice_is_found_amid_other_words(spark):
    texts = [(f"{licence} {i}", f"so we say {notice.rstrip('.:')} and more") for licence, notices in NOTICES.items()
             for i, notice in enumerate(notices)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in scan_licences(docs).collect()}
    assert found == {(i, name.split()[0]) for i, (name, _) in enumerate(texts)}
