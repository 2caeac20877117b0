"""Reading corpus tables and small helpers the text operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import checkpoint_table, table_path


def read_corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``name`` in the folder ``base``, with all its rows and columns."""
    return spark.read.parquet(table_path(base, name))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long, ``text`` (null: empty) and ``text_key``, a hash of the text.

    The hash keeps rows apart that carry one ``doc_id`` but different texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"))


def integer_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id``, ``vector`` = floor(``scale`` * component) of ``embedding``, and ``columns``.

    Rows whose vector is null, empty, or holds a null or non-finite component are left out.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(f"transform(embedding, x -> floor({scale}D * double(x)))").alias("vector"), *columns)


def row_key() -> list[Column]:
    """What tells rows of ``docs`` apart: the id and a hash of the text; see ``id_and_text``."""
    return [F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit("")))]


def _keyed(docs: DataFrame, keys: list[Column]) -> DataFrame:
    """``docs`` as one struct ``row`` beside its keys, so that its columns may have any name."""
    return docs.select(*(key.alias(f"key{i}") for i, key in enumerate(keys)),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def match_rows(docs: DataFrame, found: DataFrame, how: str, keys: list[Column] | None = None) -> DataFrame:
    """Join ``docs`` as struct ``row`` with ``found``, whose first columns hold the ``keys``; null equals null."""
    keyed = _keyed(docs, keys or row_key())
    n = len(keyed.columns) - 1
    found = found.toDF(*(f"found{i}" for i in range(n)), *found.columns[n:])
    same = reduce(Column.__and__, (F.col(f"key{i}").eqNullSafe(F.col(f"found{i}")) for i in range(n)))
    return keyed.join(found, same, how)


def without_rows(docs: DataFrame, found: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    """``docs`` without the rows whose ``keys`` (``row_key`` by default) are in ``found``."""
    return match_rows(docs, found.distinct(), "left_anti", keys).select("row.*")


def each_once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``row_key``. Only rows that repeat are moved."""
    keyed = _keyed(docs, row_key())
    repeated = checkpoint_table(keyed.groupBy("key0", "key1").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                                "repeated_rows")
    kept = match_rows(docs, repeated, "left_semi").dropDuplicates(["key0", "key1"]).select("row.*")
    return without_rows(docs, repeated).union(kept)
