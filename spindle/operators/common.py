"""Operators shared across jobs: per-group top-k and distributed row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order within a group for the result to be
    deterministic. Spark plans ``row_number() <= k`` with a partial group
    limit before the shuffle, so every map task sends at most ``k`` rows per
    group: a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def add_slices(df: DataFrame, order_col: str, slices: int | None = None) -> DataFrame:
    """Add ``_slice``, which cuts the rows into balanced ranges of ``order_col``.

    The ranges are cut at approximate quantiles (one sampling pass). A window
    per slice then replaces a window over all rows, which would sort everything
    in one task. Boundaries are fixed values, so every use of the column agrees.
    """
    spark = df.sparkSession
    if slices is None:
        slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = "_spindle_key"
    keyed = df.withColumn(key, F.col(order_col).cast("double"))
    bounds: list[float] = []
    if slices > 1:
        probs = [i / slices for i in range(1, slices)]
        bounds = sorted(set(keyed.approxQuantile(key, probs, 1.0 / (4 * slices))))
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        sliced = Bucketizer(splits=splits, inputCol=key, outputCol="_slice",
                            handleInvalid="keep").transform(keyed).drop(key)
    else:
        # no boundaries (one slice, or no rows to sample): everything is slice 0
        sliced = keyed.withColumn("_slice", F.lit(0.0)).drop(key)
    return sliced


def add_positions(df: DataFrame, order_col: str, name: str = "pos",
                  slices: int | None = None, with_total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order_col`` order.

    ``order_col`` must be unique and non-null. Rows are numbered inside their
    slice (``add_slices``), and each slice adds the row count of all slices
    before it. ``with_total`` also attaches the total row count under that name.
    """
    sliced = add_slices(df, order_col, slices)
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice").orderBy(order_col)))
    out = local.join(F.broadcast(offsets), "_slice").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("long"))
    if with_total:
        out = out.withColumnRenamed("_total", with_total)
    return out.drop("_slice", "_local", "_offset", "_total")
