"""Connected components of a links table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import checkpoint_table


def connected(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach, as ``doc_id, component_id``.

    ``links`` has the columns ``a`` and ``b``. Ids that no link names are left
    out. Each round hangs every id's larger neighbours, then its smaller ones,
    on the smallest id of its neighbourhood; chains shrink to stars in a number
    of rounds that grows with the logarithm of their length. Neighbourhoods are
    only ever reduced to their minimum, never gathered.
    """
    edges = checkpoint_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = checkpoint_table(larger.distinct(), "links")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = checkpoint_table(smaller.union(low).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state
