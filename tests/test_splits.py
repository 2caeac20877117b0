import random

import pytest
from spindle.operators.common import add_positions

# made-up owners of twelve ordered rows
USERS = "A B A A B C A B C A B A".split()


def _rows(spark):
    return spark.createDataFrame([(i + 1, u) for i, u in enumerate(USERS)], "pos_key bigint, user string")


def test_positions_match_sorting(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10**12), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(5)
    got = {r.key: r.pos for r in add_positions(df, "key", slices=13).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
