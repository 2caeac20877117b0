"""Session helpers: where jobs write, and a session builder for scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder this session checkpoints into.

    Jobs write their outputs, quarantines and lineage cuts below it, so on a
    cluster it must be a shared file system (HDFS, object store). It is read
    from the session (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a private temporary folder; on a cluster the setting
    is required.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            # a local-mode session runs on one machine, so a private folder is shared enough
            root = tempfile.mkdtemp(prefix="spindle-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "for job outputs and checkpoints"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder path under the work root for one job output."""
    return f"{work_root(spark)}/spindle/{name}/run-{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table; refuses to replace an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_part(spark: SparkSession, path: str, schema: StructType, part: str) -> DataFrame:
    """Rows of one ``part`` of a table written by part; none when nothing was written to it."""
    whole = StructType([*schema, StructField("part", StringType())])
    return spark.read.schema(whole).parquet(path).where(F.col("part") == part).select(*schema.fieldNames())


def checkpoint_table(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared work folder and reading it back.

    A written table survives executor loss, unlike cached blocks, and lets a
    job reuse an expensive intermediate without recomputing it.
    """
    spark = df.sparkSession
    path = write_parquet(df, fresh_path(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def build_session(master: str | None = None, app_name: str = "spindle",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC timestamps and a RocksDB state store.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to roughly input bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # stream state (per user-film or user-chapter key) may outgrow memory
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
