"""Structure of the co-appearance graph: triangles, cores and importance.

Lines name a node and those it appeared with. Links have no direction, count
once (but for importance, where repeats add weight), and never lead from a node to itself.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from math import ceil

from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions import link_blocks
from spindle.operators.graph import links
from spindle.session import checkpoint_table

# Tasks get the code itself, so executors need not have this package.
cloudpickle.register_pickle_by_value(link_blocks)

# Share of a node's importance that it passes on along its links.
DAMPING = 0.85
# Links that a task holds at once, about; a node's links stay together.
LINKS_PER_BLOCK = 1 << 21
ROUNDS_PER_CHECKPOINT = 20


def _pieces(lines: DataFrame, column: str = "value") -> DataFrame:
    return lines.select(F.filter(F.split(column, " ", -1), lambda p: p != "").alias("pieces"))


def nodes(lines: DataFrame) -> DataFrame:
    """Every node that a line names, as ``id``."""
    return _pieces(lines).select(F.explode("pieces").alias("id")).distinct()


def _connections(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.count(F.lit(1)).alias("connections"))


def triangle_counts(lines: DataFrame) -> DataFrame:
    """(id, connections, n_triangles, clustering) of every node.

    Links are directed from the node with fewer connections to the one with more.
    A hub then has few outgoing links, and each triangle is found once, at its least connected node.
    ``clustering`` is the share of a node's pairs of neighbours that are linked, null below two.
    """
    edges = checkpoint_table(links(lines), "graph_links")
    degrees = checkpoint_table(_connections(edges), "graph_degrees")
    of = lambda column: degrees.select(F.col("id").alias(column), F.struct("connections", "id").alias(f"{column}_rank"))
    upward = checkpoint_table(edges.join(of("id"), "id").join(of("other"), "other").where("id_rank < other_rank")
                              .select("id", "other", "other_rank"), "directed_links")
    second = upward.select("id", F.col("other").alias("third"), F.col("other_rank").alias("third_rank"))
    closing = upward.select(F.col("id").alias("other"), F.col("other").alias("third"))
    found = upward.join(second, "id").where("other_rank < third_rank").join(closing, ["other", "third"])
    counts = found.select(F.explode(F.array("id", "other", "third")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_triangles"))
    return nodes(lines).join(degrees, "id", "left").join(counts, "id", "left").na.fill(
        0, ["connections", "n_triangles"]).withColumn("clustering", F.try_divide(
            F.col("n_triangles"), F.col("connections") * (F.col("connections") - 1) / 2))


def _linked_blocks(lines: DataFrame) -> tuple[DataFrame, RDD | None, int]:
    """All nodes with a number each, the links in blocks of nodes, and how many blocks there are.

    A node's links lie in one block, each with how often it was named. Blocks stay where they are, so
    that a round only sends values between them, once per node and block.
    """
    spark = lines.sparkSession
    numbered = checkpoint_table(nodes(lines).withColumn("node", F.monotonically_increasing_id()), "graph_nodes")
    number = lambda name, column: numbered.select(F.col("id").alias(name), F.col("node").alias(column))
    pairs = _pieces(lines).where("size(pieces) > 1").select(
        F.get("pieces", F.lit(0)).alias("a"), F.explode(F.expr("slice(pieces, 2, size(pieces) - 1)")).alias("b")).where(
        "a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    weights = checkpoint_table(
        pairs.join(number("a", "x"), "a").join(number("b", "y"), "b").select("w", F.expr(
            "inline(array(struct(x as node, y as other), struct(y as node, x as other)))"))
        .groupBy("node", "other").agg(F.sum("w").alias("w")), "graph_weights")
    n_links = weights.count()
    if not n_links:
        return numbered, None, 0
    n_blocks = max(spark.sparkContext.defaultParallelism, ceil(n_links / LINKS_PER_BLOCK))
    packed = checkpoint_table(weights.withColumn("block", F.col("node") % n_blocks).groupBy("block").applyInArrow(
        link_blocks.pack(n_blocks), "block long, links binary"), "graph_blocks")
    blocks = packed.rdd.map(lambda row: (row.block, bytes(row.links))).partitionBy(n_blocks).mapValues(
        lambda links: ("links", *pickle.loads(links)))
    return numbered, blocks.persist(StorageLevel.MEMORY_AND_DISK), n_blocks


def _settle(numbered: DataFrame, blocks: RDD, n_blocks: int, update: Callable, tolerance: float = 0) -> DataFrame:
    """(id, connections, value) of all nodes once a round of ``update`` changes nothing by more than ``tolerance``.

    Nodes without links have neither.
    """
    spark = numbered.sparkSession
    play, known, before, change, n_rounds = link_blocks.play_round(update), blocks, None, None, 0
    while change is None or change > tolerance:
        now = known.mapPartitions(play, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        n_rounds += 1
        if n_rounds % ROUNDS_PER_CHECKPOINT == 0:
            now.checkpoint()  # a lost executor then costs the rounds since
        values = now.filter(lambda record: record[1][0] == "values")
        change = values.map(lambda record: record[1][3]).max()
        if before:
            before.unpersist()
        news = now.mapPartitions(lambda records: (r for r in records if r[1][0] == "news")).partitionBy(n_blocks)
        known, before = blocks.union(values).union(news), now
    found = checkpoint_table(spark.createDataFrame(
        blocks.union(values).mapPartitions(link_blocks.node_values), "node binary, connections binary, value binary").mapInArrow(
            link_blocks.unpack, "node long, connections long, value double"), "graph_values")
    now.unpersist()
    blocks.unpersist()
    return numbered.join(found, "node", "left").select("id", "connections", "value")


def core_numbers(lines: DataFrame) -> DataFrame:
    """(id, connections, core): the greatest k for which a node has k links within a group of such nodes.

    Every node starts with its number of connections and is lowered to the greatest h for which
    h of its neighbours still have h or more, until nothing changes. Only nodes that were lowered
    tell their neighbours.
    """
    numbered, blocks, n_blocks = _linked_blocks(lines)
    if not blocks:
        return numbered.select("id", F.lit(0).cast("long").alias("connections"), F.lit(0).alias("core"))
    return _settle(numbered, blocks, n_blocks, link_blocks.lower_cores).na.fill(0, ["connections", "value"]).select("id", "connections", F.col("value").cast("int").alias("core"))


def importance(lines: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """(id, score): nodes are important that appear often with important others.

    Each node passes 85% of its score on, split by how often it appeared with each neighbour;
    what is left, and the scores of nodes without links, go to all nodes alike. Scores add up to
    1. Rounds end when no score changes by more than ``tolerance`` of itself.
    """
    numbered, blocks, n_blocks = _linked_blocks(lines)
    n = numbered.count()
    if not blocks:
        return numbered.select("id", F.lit(1 / max(n, 1)).alias("score"))
    sizes = blocks.map(lambda block: (len(block[1][1]), int(block[1][4].sum(dtype="int64"))))
    linked, total = sizes.reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    # what each node gets from all others alike, which is all that nodes without links get
    base = (1 - DAMPING) / (n - DAMPING * (n - linked))
    # scores are near their solution if they follow the links' weights
    update = link_blocks.pass_importance(base, DAMPING, (1 - base * (n - linked)) / total)
    return _settle(numbered, blocks, n_blocks, update, tolerance).select(
        "id", F.coalesce("value", F.lit(base)).alias("score"))
