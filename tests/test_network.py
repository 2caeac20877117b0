"""Cores and importance of the co-appearance graph against plain loops."""

import os
import pickle

import numpy as np
import pyarrow as pa
import pytest

from spindle.functions import link_blocks
from spindle.operators import network
from spindle.plans import graph
from spindle.sources.tables import read_table

# made-up lines: a group of four that all know each other, a chain, a repeat, loops and lone nodes
LINES = ["a b c d", "b c d ", "c  d", "d e", "e f", "f", "a b b", "g g", "", "07 7"]


def plain_links(lines):
    named, weight = set(), {}
    for line in lines:
        first, *others = line.split() or [None]
        named |= {first, *others} - {None}
        for other in others:
            if other != first:
                for pair in ((first, other), (other, first)):
                    weight[pair] = weight.get(pair, 0) + 1
    return sorted(named), weight


def plain_cores(lines):
    """Take away the node with the fewest links left, again and again."""
    named, weight = plain_links(lines)
    near = {v: {b for a, b in weight if a == v} for v in named}
    left, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        core[v] = k
        for other in near[v] & left.keys():
            left[other] -= 1
    return {(v, len(near[v]), core[v]) for v in named}


def plain_importance(lines):
    named, weight = plain_links(lines)
    at, n = {v: i for i, v in enumerate(named)}, len(named)
    flow = np.zeros((n, n))
    for (a, b), w in weight.items():
        flow[at[b], at[a]] = w
    total = flow.sum(0)
    flow[:, total > 0] /= total[total > 0]
    flow[:, total == 0] = 1 / n
    return dict(zip(named, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("made_up", [True, False])
def test_cores_and_importance(spark, data_dir, made_up):
    base = os.path.join(data_dir, "odd")
    table = (spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string") if made_up
             else read_table(spark, base, "appearance_lines"))
    lines = [r.value for r in table.collect()]
    assert {tuple(r) for r in network.core_numbers(table).collect()} == plain_cores(lines)
    score, expected = {r.id: r.score for r in network.importance(table).collect()}, plain_importance(lines)
    assert score.keys() == expected.keys() and sum(score.values()) == pytest.approx(1, abs=1e-3)
    assert all(abs(score[v] / expected[v] - 1) < 0.005 for v in expected)


def test_names_and_empty_graph(spark, data_dir):
    ranked = graph.node_importance(spark, os.path.join(data_dir, "odd"))
    assert ranked.count() == ranked.select("id").distinct().count() and ranked.where("name is not null").count() > 0
    none = spark.createDataFrame([], "line_id long, value string")
    assert network.core_numbers(none).count() == network.importance(none).count() == network.triangle_counts(none).count() == 0


def test_cores_of_a_long_chain(spark):
    """Its nodes fall one after the other from both ends, over more rounds than lie between two checkpoints."""
    n = 2 * network.ROUNDS_PER_CHECKPOINT + 8
    chain = spark.createDataFrame([(i, f"{i} {i + 1}") for i in range(n)], "line_id long, value string")
    assert {tuple(r) for r in network.core_numbers(chain).collect()} == {
        (str(i), 2 if 0 < i < n else 1, 1) for i in range(n + 1)}


def _packed(n_blocks, block, links):
    rows = [(block, a, b, 1) for a, b in links]
    table = pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("block", "node", "other", "w"), zip(*rows))})
    return block, ("links", *pickle.loads(link_blocks.pack(n_blocks)(table)["links"][0].as_py()))


def test_only_lowered_nodes_are_sent():
    """Three nodes linked with two others: only the two are lowered, so only they are told about."""
    links = [(a, b) for a in (0, 2, 4) for b in (1, 3)]
    even, odd = _packed(2, 0, links), _packed(2, 1, [(b, a) for a, b in links])
    play = link_blocks.play_round(link_blocks.lower_cores)
    first = [list(play([block])) for block in (even, odd)]
    told = [record for out in first for record in out if record[1][0] == "news"]
    assert sorted(len(record[1][3]) for record in told) == [2, 3]
    second = [list(play([block, out[0], *(r for r in told if r[0] == block[0])])) for block, out in zip((even, odd), first)]
    # the two odd nodes have three links each and fall to 2, the even ones stay
    assert [len(out) for out in second] == [1, 2] and second[1][1][1][3].tolist() == [2, 2]


def test_importance_of_few_nodes_without_links(spark):
    lone = spark.createDataFrame([(1, "a"), (2, "b b")], "line_id long, value string")
    assert {tuple(r) for r in network.importance(lone).collect()} == {("a", 0.5), ("b", 0.5)}


def test_importance_is_sent_once_per_node_and_block():
    """Three nodes linked with two others pass on three values and two, not one per link."""
    links = [(a, b) for a in (0, 2, 4) for b in (1, 3)]
    play = link_blocks.play_round(link_blocks.pass_importance(0.03, 0.85, 1 / 12))
    told = [r for b in (_packed(2, 0, links), _packed(2, 1, [(b, a) for a, b in links])) for r in play([b]) if r[1][0] == "news"]
    assert sorted(len(record[1][3]) for record in told) == [2, 3]
