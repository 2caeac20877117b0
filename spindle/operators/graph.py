"""Degrees of a co-appearance graph given as adjacency lines ``id n1 n2 ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import checkpoint_table, fresh_path, write_parquet


def line_degrees(lines: DataFrame, column: str = "value", skip_empty: bool = False) -> DataFrame:
    """(id, connections) per line: the first token and the count of the others.

    By default the line is split at every single space and empty pieces
    count, so a trailing or doubled space adds one and an empty line is node
    ``''`` with 0. ``skip_empty`` ignores empty pieces and drops lines that
    hold none. Ids stay text: ``007`` and ``7`` are different nodes.
    """
    parts = F.split(F.col(column), " ", -1)
    if skip_empty:
        parts = F.filter(parts, lambda p: p != "")
    out = lines.select(parts.alias("_parts"))
    if skip_empty:
        out = out.where(F.size("_parts") > 0)
    # split always yields a first piece, so the id is never null; saying so
    # keeps the plans of the degree table identical wherever it is reused
    return out.select(F.get("_parts", 0).alias("id"),
                      (F.size("_parts") - 1).cast("long").alias("connections")) \
        .where(F.col("id").isNotNull())


def node_degrees(degrees_by_line: DataFrame) -> DataFrame:
    """(id, connections): a node's counts summed over all its lines."""
    return degrees_by_line.groupBy("id").agg(F.sum("connections").cast("long").alias("connections"))


def degree_extremes(degrees: DataFrame) -> DataFrame:
    """One row (min_connections, max_connections); both null on empty input."""
    return degrees.agg(F.min("connections").cast("long").alias("min_connections"),
                       F.max("connections").cast("long").alias("max_connections"))


def rows_at_extreme(degrees: DataFrame, which: str = "max") -> DataFrame:
    """Every node tied at the maximum (or minimum) degree.

    The extreme is a scalar subquery over the same degree table, so the
    plan aggregates once and filters; empty input gives no rows.
    """
    agg = F.max if which == "max" else F.min
    extreme = degrees.select(agg("connections")).scalar()
    return degrees.where(F.col("connections") == extreme)


def join_names(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """(id, connections, name) per node and matching name row, on exact id text."""
    return degrees.join(names.select("id", "name"), "id").select("id", "connections", "name")


def unnamed(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Nodes whose id text matches no name row."""
    return degrees.join(names.select("id"), "id", "left_anti")


def by_name(nodes: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort by name, then id (null names first); ``limit`` keeps the first rows."""
    out = nodes.orderBy(F.asc("name"), F.asc("id"))
    return out.limit(limit) if limit is not None else out


def links(lines: DataFrame, column: str = "value") -> DataFrame:
    """(id, other): each line's first node linked with the others, in both directions, once each."""
    parts = F.filter(F.split(column, " ", -1), lambda p: p != "")
    pairs = lines.select(parts.alias("_p")).where(F.size("_p") > 1).select(
        F.get("_p", 0).alias("a"), F.explode(F.array_distinct(F.slice("_p", 2, F.size("_p") - 1))).alias("b")).where(
        "a <> b")
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    return pairs.select(F.inline(both)).distinct()


def steps_from(lines: DataFrame, start: str, column: str = "value") -> DataFrame:
    """(id, steps): the fewest links from ``start`` to each node that can be reached, itself with 0.

    The search goes outwards one link at a time. Links have no direction, so
    the neighbours of the nodes at n steps are at n - 1, n or n + 1 steps, and
    only the last two levels are needed to find the new ones. Every level is
    written, so a lost executor costs part of one step. No rows when no line
    names ``start``.
    """
    spark = lines.sparkSession
    edges = checkpoint_table(links(lines, column), "graph_links")
    folder = fresh_path(spark, "graph_steps")
    named = lines.where(F.array_contains(F.split(column, " ", -1), start)).limit(1)
    level = named.select(F.lit(start).alias("id"), F.lit(0).alias("steps"))
    schema = level.schema
    recent, steps = level.limit(0), 0
    while True:
        path = write_parquet(level, f"{folder}/level-{steps}")
        level = spark.read.schema(schema).parquet(path)
        if level.isEmpty():
            return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        steps += 1
        reached = edges.join(level, "id", "left_semi").select(F.col("other").alias("id")).distinct()
        recent, level = level, reached.join(recent.unionByName(level), "id", "left_anti").select(
            "id", F.lit(steps).alias("steps"))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """(connections, n_nodes): how many nodes have each degree."""
    return degrees.groupBy("connections").agg(F.count(F.lit(1)).alias("n_nodes"))
