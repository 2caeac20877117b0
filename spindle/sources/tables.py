"""Fixed schemas of the job inputs and a reader that enforces them.

Schemas are declared, never inferred, so a drifted file fails at read time
instead of silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spindle.session import table_path

LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # one line of a daily view shard
    "chapter_views": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.IntegerType()),
        T.StructField("viewed_at", T.TimestampType()),
        T.StructField("shard", T.StringType()),
    ]),
    "course_chapters": T.StructType([
        T.StructField("chapter_id", T.IntegerType()),
        T.StructField("course_id", T.IntegerType()),
    ]),
    "course_titles": T.StructType([
        T.StructField("course_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]),
    # one line of a ratings file, in file order
    "movie_ratings": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]),
    "movie_catalog": T.StructType([
        T.StructField("item_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "text_lines": LINES,
    "appearance_lines": LINES,
    "log_lines": LINES,
    "record_lines": LINES,
    "character_names": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
