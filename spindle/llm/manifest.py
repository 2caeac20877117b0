"""Merkle manifest of a document table, with a membership proof for every row.

Each document is a leaf, each language a tree, and the roots of the languages
form the tree whose root stands for the whole table. Every two consecutive
nodes are hashed into their parent; a last node without a partner is hashed
alone.

Only every eighth level is stored. A proof needs the sibling of each node on
the way up, so the levels in between are computed again from the stored nodes
below them, one subtree of up to 256 nodes at a time, and dropped once the
siblings have been read off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.corpus import read_corpus
from spindle.session import checkpoint_table

STEP = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# the parents of the nodes in the array `level`
PARENTS = ("transform(sequence(0, (size(level) - 1) div 2), "
           "i -> sha2(concat(level[2 * i], coalesce(get(level, 2 * i + 1), '')), 256))")
# levels from a tree's n nodes up to its root: the bits of n - 1
HEIGHT = "if(n > 1, length(bin(n - 1)), 0)"
CLIMB = f"least({STEP}, {HEIGHT})"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as byte count, colon and text, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in ascending ``order``, nulls first.

    Rows are sorted by ranges and numbered within each; only the number of rows per range is
    summed up, so no task sees more than its range.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranges = checkpoint_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), row.alias("row")), "sorted")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select(
        "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return ranges.join(starts, "range").withColumn("place", F.col("start") + F.col("row")).drop("range", "row", "start")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored nodes gathered by the stored node above them, at most 2**STEP each."""
    return nodes.groupBy("tree", "n", F.expr(f"place div {1 << STEP}").alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", "carried"))).alias("nodes"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every eighth level of all trees, from the leaves to one root per tree.

    ``leaves`` has ``tree, n, place, hash, carried``: the tree, its number of leaves, the place
    in it, the digest and a struct that proofs keep beside it.
    """
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        roots = _subtrees(levels[-1]).select(
            "tree", F.expr(f"ceil(n / {1 << STEP})").alias("n"), F.col("above").alias("place"),
            F.expr(f"aggregate(array_repeat(0, {CLIMB}), nodes.hash, (level, _) -> {PARENTS})[0]").alias("hash"),
            F.lit(None).cast("struct<none:int>").alias("carried"))
        levels.append(checkpoint_table(roots, "manifest-level"))
        most = -(-most // (1 << STEP))
    return levels


def with_siblings(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with ``siblings``, the digests beside their way up, from the bottom.

    A level without a sibling has an empty text. ``tops`` holds one row per ``tree`` with the
    siblings above its root; its other columns are kept with every leaf.
    """
    kept = [c for c in tops.columns if c not in ("tree", "siblings")]
    known = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        interior = (f"aggregate(array_repeat(0, {CLIMB}), array(nodes.hash), (levels, _) -> "
                    f"concat(levels, array(transform(array(element_at(levels, -1)), level -> {PARENTS})[0])))")
        subtrees = _subtrees(nodes).select("tree", "n", F.col("above").alias("place"), "nodes",
                                           F.expr(interior).alias("interior"))
        beside = (f"transform(slice(sequence(0, {STEP - 1}), 1, {CLIMB}), "
                  "up -> coalesce(get(interior[up], shiftright(i, up) ^ 1), ''))")
        known = subtrees.join(known, ["tree", "place"]).select("tree", "n", *kept, F.expr(
            f"inline(transform(nodes, (x, i) -> struct(x.place, x.hash, x.carried, concat({beside}, siblings) as siblings)))"))
        if nodes is not levels[0]:
            known = checkpoint_table(known.drop("n", "hash", "carried"), "manifest-siblings")
    return known if len(levels) > 1 else levels[0].join(known, ["tree", "place"])


def folded(leaf: str, path: str, siblings: str = "siblings") -> Column:
    """The root that a leaf digest and its siblings lead to.

    Bit ``i`` of ``path`` tells whether the node of level ``i`` is the right one of its pair.
    """
    return F.expr(
        f"aggregate({siblings}, struct({leaf} as hash, {path} as path), (node, beside) -> struct("
        "sha2(if(node.path % 2 = 1, concat(beside, node.hash), concat(node.hash, beside)), 256) as hash, "
        "shiftright(node.path, 1) as path), node -> node.hash)")


def prove(rows: DataFrame) -> DataFrame:
    """A membership proof for each row of ``rows (tree_key, row_key, leaf, carried)``.

    Returns ``carried, leaf, subroot, root, siblings, path``: the roots of the row's tree and of
    all trees, and what ``folded`` needs. Trees are ordered by ``tree_key`` and leaves by
    ``row_key``, nulls first; rows that share a key follow each other by digest.
    """
    placed = checkpoint_table(numbered(checkpoint_table(rows, "leaves"), "tree_key", "row_key", "leaf"), "numbered")
    trees = checkpoint_table(numbered(placed.groupBy("tree_key").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "tree_key")
        .select(F.col("tree_key").alias("key"), "first", "n", F.col("place").alias("tree")), "trees")
    leaves = placed.join(trees, F.col("tree_key").eqNullSafe(F.col("key"))).select(
        "tree", "n", (F.col("place") - F.col("first")).alias("place"), F.col("leaf").alias("hash"), "carried")
    levels = stored_levels(checkpoint_table(leaves, "manifest-leaves"))

    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("n"),
                                 F.col("tree").alias("place"), "hash", F.struct("tree").alias("carried"))
    above = stored_levels(checkpoint_table(subroots, "subroots"))
    tops = with_siblings(above, above[-1].select("tree", F.col("hash").alias("root"),
                                                 F.array().cast("array<string>").alias("siblings")))
    tops = checkpoint_table(tops.select("carried.tree", F.col("hash").alias("subroot"), "root", "siblings"), "roots")
    return with_siblings(levels, tops).select(
        "carried", F.col("hash").alias("leaf"), "subroot", "root", "siblings",
        F.expr(f"place + shiftleft(tree, {HEIGHT})").alias("path"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of all documents, checked against copies of which a seventh has a changed length.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. A copy is
    changed by adding 1 to ``n_chars`` where 7 divides the CRC-32 of the document's id; a null length
    stays null. ``verified`` tells whether the copy still leads to the root.
    """
    docs = read_corpus(spark, base)
    fields = {name: F.col(name) for name in FIELDS}
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copy = fields | {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    proofs = prove(docs.select(
        F.col("lang").alias("tree_key"), F.col("doc_id").alias("row_key"), record_digest(*fields.values()).alias("leaf"),
        F.struct("doc_id", record_digest(*copy.values()).alias("copy")).alias("carried")))
    return proofs.select(
        "carried.doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", "siblings"), 256).alias("proof_sha256"),
        folded("carried.copy", "path").alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
