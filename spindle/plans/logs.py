"""Server log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import logs
from spindle.session import checkpoint_table, fresh_path, read_part, write_parquet
from spindle.sources.tables import read_table


def _split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return logs.split_log_lines(read_table(spark, base, "log_lines"))


def parse_log_lines(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Parse log lines into (line_id, level, date_text); the table at
    ``target`` has the parts ``parsed`` and, for malformed lines, ``quarantine``."""
    target = target or fresh_path(spark, "log_lines")
    marked = logs.mark_log_lines(read_table(spark, base, "log_lines"))
    write_parquet(marked, target, partition_by=["part"])
    return read_part(spark, target, marked.select("line_id", "level", "date_text").schema, "parsed")


def log_level_summary(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Lines per level and the number of levels; malformed lines are set aside as in ``parse_log_lines``."""
    counts = checkpoint_table(logs.level_counts(parse_log_lines(spark, base, target)), "level_counts")
    return logs.with_level_total(counts)


def collect_dates_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Every date text of each level in one sorted list per level."""
    parsed, _ = _split(spark, base)
    return logs.dates_by_level(parsed)


def date_runs_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Lines per level and date text: the per-level date lists as bounded rows."""
    parsed, _ = _split(spark, base)
    return logs.date_runs(parsed)


def partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows per physical partition after the scan, a projection and a shuffle on level."""
    return logs.partition_profile(read_table(spark, base, "log_lines"))


def log_templates(spark: SparkSession, base: str) -> DataFrame:
    """Kinds of log messages with their changing words blanked out, to find frequent and rare ones."""
    return logs.message_templates(read_table(spark, base, "log_lines"))
