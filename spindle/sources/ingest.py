"""Ingest jobs: load raw inputs into clean tables, setting bad rows aside.

Shard ingest is restartable. Shards are loaded in batches; each batch writes
its clean rows and its quarantined rows into a folder of its own, and only
then records its shards in a ledger. Readers see only batches the ledger
names, so a batch that died half-way is invisible and its shards are simply
loaded again by the next run: no shard is lost or loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.session import fresh_path, read_part, write_parquet
from spindle.sources.tables import SCHEMAS, read_table

LEDGER = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("batch", T.StringType()),
])


def loaded_shards(spark: SparkSession, target: str) -> DataFrame:
    """(shard, batch) for every shard committed to the clean table at ``target``."""
    try:
        ledger = (spark.read.schema(LEDGER).option("recursiveFileLookup", "true")
                  .json(f"{target}/_ledger"))
        ledger.limit(1).count()
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)
    return ledger


def read_committed(spark: SparkSession, target: str, part: str = "clean") -> DataFrame:
    """The committed rows of ``part`` ('clean' or 'quarantine') at ``target``."""
    views = SCHEMAS["chapter_views"]
    committed = loaded_shards(spark, target).select("batch").distinct()
    if committed.isEmpty():
        return spark.createDataFrame([], views)
    # a batch without rows of this part has no folder for it, so the whole table is read by its schema
    schema = T.StructType([*views, T.StructField("batch", T.StringType()), T.StructField("part", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{target}/batches").where(F.col("part") == part)
    return rows.join(committed, "batch", "left_semi").select(*views.fieldNames())


def _pack_by_rows(sizes, rows_per_batch: int) -> list[list[str]]:
    """Shards in name order, grouped into batches of about ``rows_per_batch`` rows."""
    batches, current, rows = [], [], 0
    for row in sorted(sizes, key=lambda r: r.shard):
        if current and rows + row.n > rows_per_batch:
            batches.append(current)
            current, rows = [], 0
        current.append(row.shard)
        rows += row.n
    if current:
        batches.append(current)
    return batches


def ingest_view_shards(spark: SparkSession, base: str, target: str | None = None,
                       batches: int = 4, least_rows: int = 50_000_000) -> DataFrame:
    """Load every view shard into a clean view table at ``target``; return its rows.

    A row is clean when user_id, chapter_id and viewed_at are all present;
    the rest go to the quarantine with their shard. Each batch is one scan
    that writes both parts. Repeated and late rows
    are kept. Missing shards are loaded in name order in at most about ``batches``
    batches of similar size and ``least_rows`` or more, so a small table takes one
    scan and the number of scans does not grow with the table. Shards already in the ledger are skipped: running again, or after a
    stop, loads exactly the missing ones.
    """
    target = target or fresh_path(spark, "view_shards")
    views = read_table(spark, base, "chapter_views")
    done = loaded_shards(spark, target).select("shard")
    sizes = (views.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
             .join(done, "shard", "left_anti").collect())
    valid = (F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
             & F.col("viewed_at").isNotNull())
    rows_per_batch = max(least_rows, -(-sum(row.n for row in sizes) // batches))
    for shards in _pack_by_rows(sizes, rows_per_batch):
        batch = uuid.uuid4().hex
        rows = views.where(F.col("shard").isin(shards)).withColumn(
            "part", F.when(valid, "clean").otherwise("quarantine"))
        write_parquet(rows, f"{target}/batches/batch={batch}", partition_by=["part"])
        (spark.createDataFrame([(s, batch) for s in shards], LEDGER).coalesce(1)
         .write.mode("errorifexists").json(f"{target}/_ledger/{batch}"))
    return read_committed(spark, target)


def rating_is_valid(lo: int = 1, hi: int = 5):
    """All four fields present and the rating within ``lo..hi`` stars."""
    return (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
            & F.col("rating").between(lo, hi))


def ingest_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the ratings into a clean table at ``target``; return its rows.

    Lines with a missing field or stars outside 1-5 go to the part
    ``quarantine`` of the same write.
    Repeats, re-ratings and films missing from the catalog are kept.
    """
    target = target or fresh_path(spark, "ratings")
    ratings = read_table(spark, base, "movie_ratings")
    part = F.when(rating_is_valid(), "clean").otherwise("quarantine")
    write_parquet(ratings.withColumn("part", part), target, partition_by=["part"])
    return read_part(spark, target, ratings.schema, "clean")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the line with the greatest rated_at, then line_no.

    The reduction is a max over (rated_at, line_no, rating), which is
    associative, so merging batches one after another equals one pass and
    map-side partial aggregation applies.
    """
    valid = ratings.where(rating_is_valid(lo=-(2**31), hi=2**31 - 1))
    best = valid.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "line_no", "rating")).alias("_best"))
    return best.select("user_id", "item_id", F.col("_best.rating").alias("rating"),
                       F.col("_best.rated_at").alias("rated_at"),
                       F.col("_best.line_no").alias("line_no"))


LATEST_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.IntegerType()), T.StructField("rated_at", T.LongType()),
    T.StructField("line_no", T.LongType())])


def merge_ratings(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert rating lines into the current-ratings table at ``table``.

    Each merge adds the newest of its own lines per (user, film). The current
    table is the newest of all added lines, by (rated_at, line_no): an older line
    arriving late never replaces a newer one, and lines added twice change
    nothing. Returns the current table.
    """
    latest_ratings(updates).write.mode("append").parquet(table)
    return latest_ratings(spark.read.schema(LATEST_RATINGS).parquet(table))
