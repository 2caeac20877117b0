"""Comma-separated records ``id,str_value,letter,int,double,flag``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.records import (
    RECORD_COLUMNS,
    RECORD_SEPARATOR,
    date_fragments,
    double_text,
    record_columns,
    record_fingerprint,
    record_is_well_formed,
    record_line,
    record_parts,
)


def split_record_lines(lines: DataFrame, column: str = "value",
                       separator: str = RECORD_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) from record lines.

    A line is well-formed with at least six fields (trailing empty fields
    dropped), a non-empty field 3, a 32-bit integer field 4 and a number
    field 5; later fields are ignored. ``separator`` is a regex. Other input
    columns are carried.
    """
    keep = [c for c in lines.columns if c != column]
    parts = lines.withColumn("_parts", record_parts(F.col(column), separator))
    ok = record_is_well_formed(F.col("_parts"))
    records = parts.where(ok).select(*keep, *record_columns(F.col("_parts")))
    malformed = parts.where(~ok).drop("_parts")
    return records, malformed


def mark_record_lines(lines: DataFrame, column: str = "value",
                      separator: str = RECORD_SEPARATOR) -> DataFrame:
    """All lines with ``part``: parsed ones have the record's fields, others keep their text.

    One pass serves both a table of records and a quarantine; see ``split_record_lines``.
    """
    keep = [c for c in lines.columns if c != column]
    parts = lines.withColumn("_parts", record_parts(F.col(column), separator))
    ok = F.coalesce(record_is_well_formed(F.col("_parts")), F.lit(False))
    fields = [F.when(ok, c).alias(name) for c, name in zip(record_columns(F.col("_parts")), RECORD_COLUMNS)]
    return parts.select(*keep, *fields, F.when(~ok, F.col(column)).alias(column),
                        F.when(ok, "parsed").otherwise("quarantine").alias("part"))


def fragments(records: DataFrame) -> DataFrame:
    """One row per piece of ``str_value`` between embedded dates, numbered from 1.

    Pieces keep the parent's letter and measures, which are copied, not divided.
    """
    keep = [c for c in records.columns if c != "str_value"]
    return records.select(*keep, F.posexplode(date_fragments(F.col("str_value")))
                          .alias("_pos", "str_value")) \
        .withColumn("piece_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def sums_by_key(records: DataFrame, key: str = "letter", wrap32: bool = False) -> DataFrame:
    """(key, int_sum, double_sum) in one pass; int sums are 64-bit.

    ``wrap32`` reproduces 32-bit wrap-around of the int sum instead.
    """
    int_sum = F.sum(F.col("int_value").cast("long"))
    if wrap32:
        int_sum = F.pmod(int_sum + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    return records.groupBy(key).agg(int_sum.cast("long").alias("int_sum"),
                                    F.sum("double_value").alias("double_sum"))


def global_sum(records: DataFrame) -> DataFrame:
    """One row: total of ``double_value``; null when there are no records."""
    return records.agg(F.sum("double_value").alias("total"))


def count_by_flag(records: DataFrame) -> DataFrame:
    """(bool_value, n) records per flag value."""
    return records.groupBy("bool_value").agg(F.count(F.lit(1)).alias("n"))


def pair_with_measure(records: DataFrame, key: str = "line_id") -> DataFrame:
    """(key, record struct, double_value): the whole record beside one measure."""
    return records.select(key, F.struct(*RECORD_COLUMNS).alias("record"), "double_value")


def serialize(records: DataFrame, key: str = "line_id") -> DataFrame:
    """(key, line): fields joined by commas, unescaped, nulls as ``null``."""
    return records.select(key, record_line([double_text(F.col(c)) if c == "double_value" else F.col(c)
                                             for c in RECORD_COLUMNS]).alias("line"))


def fingerprint(records: DataFrame, key: str = "line_id") -> DataFrame:
    """(key, fingerprint): SHA-1 of the record text with a null id in front."""
    return records.select(key, record_fingerprint(
        F.col("str_value"), F.col("letter"), F.col("int_value"),
        F.col("double_value"), F.col("bool_value")).alias("fingerprint"))


def format_report(df: DataFrame, template: str, *columns: str, name: str = "line") -> DataFrame:
    """Add ``name`` = ``template`` rendered printf-style over ``columns``."""
    return df.withColumn(name, F.format_string(template, *columns))


# Report line of per-letter totals: letter, int total and double total to six decimals.
LETTER_TOTALS_TEMPLATE = "for: %s\t%d ints\t%.6f doubles"
# Tab-separated report line of fragment totals.
FRAGMENT_TOTALS_TEMPLATE = "%s\t%d\t%.6f"
