"""Licence notices in documents, by similarity to known notice texts.

Texts are normalised to lower-case words and compared with the notices by the Dice
coefficient of word bigrams. Every line, sentence (also one that runs over several lines)
and paragraph is compared as a whole. Two texts can only reach a threshold if their sizes
are close, so each notice is listed under all sizes it could match and a block only meets
the notices of its own size. Notices amid other words, or spread over several sentences,
are found as runs of words as long as the notice. A run that is like a notice holds at
least one of a few telling word pairs of it, so text without any is passed over.
Where a place is like the notices of several licences, the most similar one counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import id_and_text, read_corpus
from spindle.session import checkpoint_table

THRESHOLD = 0.8
STRIDE = 512  # words to a part of a text, unless a notice is longer
# notices, file headers and opening sentences of full texts by which a licence is recognised, by SPDX identifier
NOTICES = {
    "AGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:",
                     "Use of this source code is governed by a BSD-style license.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License.", "Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to "
                "this work."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."],
}


def word_pairs(text: str) -> list[str]:
    """Distinct word pairs of a notice in text order."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def notice_table(spark: SparkSession, notices: Mapping[str, list[str]], threshold: float) -> DataFrame:
    """``size, licence, notice``: each notice's bigrams under every bigram count that can reach the threshold.

    A bigram that a notice repeats counts once.
    """
    rows = []
    for licence, texts in notices.items():
        for pairs in map(word_pairs, texts):
            rows += [(size, licence, pairs) for size in range(1, 2 * len(pairs) * 2)
                     if 2 * min(size, len(pairs)) >= threshold * (size + len(pairs))]
    return spark.createDataFrame(rows, "size int, licence string, notice array<string>")


def telling_pairs(pairs: list[str], threshold: float) -> list[str]:
    """The longest pairs of a notice, so many that no text like it can lack them all."""
    fewest_shared = math.ceil(threshold * len(pairs) / (2 - threshold) - 1e-9)
    return sorted(pairs, key=lambda pair: (-len(pair), pair))[:len(pairs) - fewest_shared + 1]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _telling(notices: Mapping[str, list[str]], threshold: float) -> Column:
    return _strings(sorted({pair for texts in notices.values() for text in texts
                            for pair in telling_pairs(word_pairs(text), threshold)}))


def _once(value: Column, name: str) -> Column:
    """``value`` as a column that later filters and lambdas do not work out again."""
    return F.explode(F.array(value)).alias(name)


def _plain(text: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _words(text: str) -> Column:
    return F.split(_plain(text), " ")


def _pairs(words: Column | str) -> Column:
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.concat(a, F.lit(" "), b))


def _whole_blocks(docs: DataFrame, notices: Mapping[str, list[str]], threshold: float) -> DataFrame:
    """``doc_id, text, similarity, licence`` of lines, sentences and paragraphs that are like a notice."""
    table = notice_table(docs.sparkSession, notices, threshold)
    lines = F.array_union(F.split("text", "\n"), F.split("text", r"(?<=[.!?])\s+"))
    blocks = F.when(F.col("text").rlike(r"\n\s*\n"), F.array_union(lines, F.split("text", r"\n\s*\n"))).otherwise(lines)
    near = (docs.select("doc_id", F.explode(blocks).alias("block")).withColumn("words", _words("block"))
            .join(F.broadcast(table), F.size("words") - 1 == F.col("size")))
    shared = F.size(F.array_intersect(_pairs("words"), "notice"))
    return near.withColumn("similarity", 2.0 * shared / (F.col("size") + F.size("notice"))).where(
        F.col("similarity") >= threshold).groupBy("doc_id", "block").agg(
        F.max(F.struct("similarity", "licence")).alias("best")).select(
        "doc_id", F.col("block").alias("text"), "best.*")


def _runs(docs: DataFrame, notices: Mapping[str, list[str]], threshold: float) -> DataFrame:
    """``doc_id, text, similarity, licence`` of runs of words that are like a notice and as long.

    Whole texts are looked at in parts that overlap by the longest notice. A run is laid
    where a shared word pair puts the beginning of the notice.
    """
    known = [(licence, pairs) for licence, texts in notices.items() for pairs in map(word_pairs, texts) if pairs]
    stride = max([STRIDE, *(len(pairs) + 1 for _, pairs in known)])
    # every part goes on to the end of the next one
    parts = F.transform("parts", lambda part, i: F.struct(
        (i * stride).alias("at"), F.split(F.trim(F.concat(part, F.coalesce(F.get("parts", i + 1), F.lit("")))), " ").alias("words")))
    near = (docs.select("doc_id", _once(F.regexp_extract_all(_plain("text"), F.lit(f"(?:[^ ]+ ?){{1,{stride}}}"), 0), "parts"))
            .select("doc_id", F.inline(parts)).select("doc_id", "at", "words", _once(_pairs("words"), "pairs"))
            .where(F.arrays_overlap("pairs", _telling(notices, threshold))))

    def best_run(licence: str, notice: list[str]) -> Column:
        own, n = _strings(notice), len(notice)
        starts = F.array_distinct(F.transform(F.array_intersect("pairs", own), lambda pair: (
            F.array_position("pairs", pair) - F.array_position(own, pair)).cast("int")))
        # other parts hold the runs that begin before or after this one
        starts = F.filter(starts, lambda s: (s < stride) & ((s >= 0) | (F.col("at") == 0)))

        def run(start: Column) -> Column:
            begin, end = F.greatest(start, F.lit(0)), F.least(start + n, F.size("pairs"))
            shared = F.size(F.array_intersect(F.slice("pairs", begin + 1, end - begin), own))
            return F.struct((2.0 * shared / (end - begin + n)).alias("similarity"), (-begin).alias("before"),
                            end.alias("end"), F.lit(licence).alias("licence"))
        enough = F.size(F.array_intersect("pairs", own)) >= threshold * n / (2 - threshold) - 1e-9
        return F.when(enough, F.array_max(F.transform(starts, run)))

    runs = F.filter(F.array(*(best_run(*notice) for notice in known)), lambda r: r["similarity"] >= threshold)
    better = lambda a, b: ((b["licence"] != a["licence"]) & (-b["before"] < a["end"]) & (-a["before"] < b["end"]) & (
        F.struct(b["similarity"], b["licence"]) > F.struct(a["similarity"], a["licence"])))
    return (near.select("doc_id", "words", _once(runs, "runs"))
            .select("doc_id", "words", F.explode(F.filter("runs", lambda a: ~F.exists("runs", lambda b: better(a, b)))).alias("run"))
            .select("doc_id", F.array_join(F.slice("words", 1 - F.col("run.before"), F.col("run.end") + F.col("run.before") + 1), " ")
                    .alias("text"), "run.similarity", "run.licence"))


def scan_licences(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Licences stated in each document.

    Returns ``doc_id, licence, similarity, n_notices, notice``: the best similarity,
    the number of different lines, sentences or paragraphs that state the licence (or of runs of words, where these are
    more) and the first by the alphabet of those with the best similarity, whole blocks before runs.
    Documents without a notice, null and empty texts have no row.
    Word pairs that a text repeats count each time. ``notices`` is a short list that goes to every task.
    """
    # only texts with a telling pair can hold a notice
    docs = checkpoint_table(
        id_and_text(docs).select("doc_id", "text", _once(_words("text"), "words"))
        .where(F.arrays_overlap(_pairs("words"), _telling(notices, threshold))).drop("words"), "texts_to_compare")
    found = _whole_blocks(docs, notices, threshold).withColumn("run", F.lit(False)).unionByName(
        _runs(docs, notices, threshold).withColumn("run", F.lit(True)))
    return found.groupBy("doc_id", "licence").agg(
        F.max("similarity").alias("similarity"),
        F.greatest(F.count_distinct(F.when(~F.col("run"), F.col("text"))),
                   F.count_distinct(F.when(F.col("run"), F.col("text")))).alias("n_notices"),
        F.min_by("text", F.struct(-F.col("similarity"), "run", "text")).alias("notice"))


def documents_with_licence(spark: SparkSession, base: str) -> DataFrame:
    """Licences that the documents state about themselves."""
    return scan_licences(read_corpus(spark, base))
