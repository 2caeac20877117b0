"""Readers of raw text formats: plain lines, positional CSV, tab-separated
ratings, a Latin-1 pipe catalog and space-separated quoted names.

The positional reader splits lines itself, as the CSV reader would take quotes
apart and skip blank lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line, blank lines included; ``path`` may be a glob."""
    return spark.read.text(path)


def scan_fields(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless separated fields by position; empty, missing and unreadable ones are null.

    ``path`` is a file, a glob or a folder, whose subfolders are read too.
    """
    fields = F.split("value", rf"\Q{sep}\E")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(*(F.nullif(F.get(fields, F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema)))


RAW_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])


def scan_tsv_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ratings with a fixed schema; unparsable fields become null."""
    return spark.read.csv(path, schema=RAW_RATINGS, sep="\t", mode="PERMISSIVE")


ITEMS = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
])


CATALOG_TEXT = T.StructType([
    T.StructField("item_text", T.StringType()),
    T.StructField("title", T.StringType()),
])


def scan_latin1_catalog(spark: SparkSession, path: str) -> DataFrame:
    """(item_id, title) from the first two fields of a pipe-separated ISO-8859-1 file.

    Later fields are ignored; quotes are ordinary characters; a bad id is null.
    """
    raw = (spark.read.schema(CATALOG_TEXT).option("encoding", "ISO-8859-1").option("sep", "|")
           .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path))
    return raw.select(F.col("item_text").try_cast("int").alias("item_id"), "title")


NAMES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])


def scan_quoted_names(spark: SparkSession, path: str) -> DataFrame:
    """(id, name) from space-separated lines; a double-quoted name keeps its
    spaces, an unquoted one is cut at its first space. Backslashes are ordinary
    characters."""
    return spark.read.csv(path, schema=NAMES, sep=" ", quote='"', escape="", mode="PERMISSIVE")
