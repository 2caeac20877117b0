"""Co-appearance graph jobs over adjacency lines and node names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import graph, network
from spindle.sources.tables import read_table
from spindle.sources.text import scan_quoted_names, scan_text_lines


def _degrees(spark: SparkSession, base: str, skip_empty: bool = False) -> DataFrame:
    lines = read_table(spark, base, "appearance_lines")
    return graph.node_degrees(graph.line_degrees(lines, skip_empty=skip_empty))


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Degree of every node, summed over its lines."""
    return _degrees(spark, base)


def degree_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest node degree."""
    return graph.degree_extremes(_degrees(spark, base))


def named_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Every named node's degree with its name, by name."""
    names = read_table(spark, base, "character_names")
    return graph.by_name(graph.join_names(_degrees(spark, base), names))


def unnamed_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with a degree but no name row."""
    return graph.unnamed(_degrees(spark, base), read_table(spark, base, "character_names"))


def _extreme_named(spark: SparkSession, base: str, which: str, skip_empty: bool) -> DataFrame:
    top = graph.rows_at_extreme(_degrees(spark, base, skip_empty), which)
    names = read_table(spark, base, "character_names")
    return graph.by_name(graph.join_names(top, names))


def most_connected(spark: SparkSession, base: str) -> DataFrame:
    """Names of the nodes of highest degree (the extreme is found before names are joined)."""
    return _extreme_named(spark, base, "max", skip_empty=False)


def least_connected(spark: SparkSession, base: str) -> DataFrame:
    """Names of the nodes of lowest degree."""
    return _extreme_named(spark, base, "min", skip_empty=False)


def most_connected_clean(spark: SparkSession, base: str) -> DataFrame:
    """Names of the highest-degree nodes, stray spaces in lines ignored."""
    return _extreme_named(spark, base, "max", skip_empty=True)


def least_connected_clean(spark: SparkSession, base: str) -> DataFrame:
    """Names of the lowest-degree nodes, stray spaces in lines ignored."""
    return _extreme_named(spark, base, "min", skip_empty=True)


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Number of nodes per degree."""
    return graph.degree_histogram(_degrees(spark, base))


def degrees_of_separation(spark: SparkSession, lines: str, names: str, start: str = "1") -> DataFrame:
    """How many co-appearances separate each character from ``start``, from raw files.

    ``lines`` holds adjacency lines and ``names`` lines of id and quoted name.
    Returns ``id, steps, name`` of every character that can be reached; the name
    is the smallest of that id, or null.
    """
    found = graph.steps_from(scan_text_lines(spark, lines), start)
    one_name = scan_quoted_names(spark, names).where(F.col("name").isNotNull()).groupBy("id").agg(
        F.min("name").alias("name"))
    return found.join(one_name, "id", "left").select("id", "steps", "name")


def triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """How closely each character's companions are linked among themselves."""
    return network.triangle_counts(read_table(spark, base, "appearance_lines"))


def core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """How deep each character sits in the tightly linked core of the graph."""
    return network.core_numbers(read_table(spark, base, "appearance_lines"))


def node_importance(spark: SparkSession, base: str) -> DataFrame:
    """Importance of every character with its smallest name, if it has one."""
    names = read_table(spark, base, "character_names").where("name is not null").groupBy("id").agg(
        F.min("name").alias("name"))
    return network.importance(read_table(spark, base, "appearance_lines")).join(names, "id", "left").select(
        "id", "score", "name")
