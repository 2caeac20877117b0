"""Writers for job outputs: text reports, tab-separated split sets, Parquet tables.

Writers never replace an existing folder; every output goes to a new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, column: str, path: str, order_by: Sequence[str] = ()) -> str:
    """Write one text line per row from the string ``column``.

    With ``order_by`` the rows are range-partitioned and sorted first, so the
    part files read in order give the sorted report.
    """
    out = df.select(column, *order_by)
    if order_by:
        out = out.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    out.select(column).write.mode("errorifexists").text(path)
    return path


def write_report(df: DataFrame, template: str, columns: Sequence[str], path: str,
                 order_by: Sequence[str] = ()) -> str:
    """Render each row through a printf ``template`` and write the lines as text."""
    lines = df.withColumn("_line", F.format_string(template, *columns))
    return write_text(lines, "_line", path, order_by)


def write_splits(df: DataFrame, path: str, set_col: str, sort_cols: Sequence[str],
                 columns: Sequence[str]) -> str:
    """Write each (set, split) as tab-separated text sorted by ``sort_cols``.

    Rows are range-partitioned on (set, split, sort keys) and sorted inside
    each partition, so a large set is spread over many ordered part files
    instead of one task; ``set_col=<v>/split=<train|test>`` folders hold the
    sets. Values are written untrimmed, nulls as empty fields.
    """
    keys = [set_col, "split", *sort_cols]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(set_col, "split", *columns)
     .write.mode("errorifexists").partitionBy(set_col, "split")
     .option("sep", "\t").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path
