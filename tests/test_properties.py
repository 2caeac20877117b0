"""Properties: Java-style splitting against an independent emulation, and
results that do not depend on how the input is partitioned."""

import random
import re

import pytest
from pyspark.sql import functions as F

from spindle.functions.records import DATE_PATTERN
from spindle.functions.text import split_dropping_trailing
from spindle.operators import  text


def java_split(value: str, pattern: str) -> list[str]:
    """String.split(regex) of the JVM: trailing empty strings removed."""
    if value == "":
        return [""]
    parts = re.split(pattern, value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _random_texts(seed, alphabet, n=3000, max_len=12):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


@pytest.mark.parametrize("pattern,alphabet", [
    (",", ["a", "b", ",", ",", " "]),
    (":", ["W", ":", ":", " ", "x"]),
    (DATE_PATTERN, ["a", "2020-01-01", "1999-12-31", "1", "-", "z"]),
])
def test_split_matches_jvm_semantics(spark, pattern, alphabet):
    texts = _random_texts(len(pattern), alphabet)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.p) for r in df.select("i", split_dropping_trailing(F.col("t"), pattern).alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split(t, pattern.replace("\\d", "[0-9]")), repr(t)


def _lines(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")
    return df.repartition(parts)
