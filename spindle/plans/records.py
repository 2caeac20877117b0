"""Jobs over comma-separated record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import records as rec
from spindle.session import checkpoint_table, fresh_path, read_part, write_parquet
from spindle.sources.sinks import write_report, write_text
from spindle.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    parsed, _ = rec.split_record_lines(read_table(spark, base, "record_lines"))
    return parsed


def parse_record_lines(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Parse record lines into six typed columns; the table at
    ``target`` has the parts ``parsed`` and, for malformed lines, ``quarantine``."""
    target = target or fresh_path(spark, "record_lines")
    marked = rec.mark_record_lines(read_table(spark, base, "record_lines"))
    write_parquet(marked, target, partition_by=["part"])
    return read_part(spark, target, marked.drop("value", "part").schema, "parsed")


def record_fragments(spark: SparkSession, base: str) -> DataFrame:
    """Records split at embedded dates, one row per fragment."""
    out = rec.fragments(_records(spark, base))
    return out.select("line_id", "piece_no", "str_value", "letter", "int_value",
                      "double_value", "bool_value")


def fragment_totals(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Int and double totals of the fragments per letter; writes a tab-separated
    report line per letter (double total to six decimals)."""
    # the totals are one row per letter: write them once and report from the copy,
    # so the record lines are scanned a single time
    totals = checkpoint_table(rec.sums_by_key(rec.fragments(_records(spark, base))),
                              "fragment_totals")
    write_report(totals, rec.FRAGMENT_TOTALS_TEMPLATE, ["letter", "int_sum", "double_sum"],
                 target or fresh_path(spark, "fragment_totals"), order_by=["letter"])
    return totals


def letter_totals_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Per-letter totals of whole records with a formatted report line, also written as text."""
    totals = checkpoint_table(rec.sums_by_key(_records(spark, base)), "letter_totals")
    report = rec.format_report(totals, rec.LETTER_TOTALS_TEMPLATE, "letter", "int_sum", "double_sum")
    write_text(report, "line", target or fresh_path(spark, "letter_totals"), order_by=["letter"])
    return report


def pair_with_measure(spark: SparkSession, base: str) -> DataFrame:
    """Each record as one struct beside its double measure."""
    return rec.pair_with_measure(_records(spark, base))


def record_double_total(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the double measure over all records."""
    return rec.global_sum(_records(spark, base))


def count_by_flag(spark: SparkSession, base: str) -> DataFrame:
    """Records per flag value."""
    return rec.count_by_flag(_records(spark, base))


def serialize_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Records written back as comma-separated lines (also written as a text file)."""
    lines = rec.serialize(_records(spark, base))
    write_text(lines, "line", target or fresh_path(spark, "record_text"))
    return lines


def fingerprint_records(spark: SparkSession, base: str) -> DataFrame:
    """A SHA-1 content fingerprint per record."""
    return rec.fingerprint(_records(spark, base))
