"""Timed cues from the lines of subtitle files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.common import add_slices

# from and to as HH:MM:SS,mmm
TIME_LINE = r"\A([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> ([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})\z"


def _milliseconds(first_group: int) -> Column:
    hours, minutes, seconds, millis = (
        F.regexp_extract("value", TIME_LINE, first_group + i).try_cast("long") for i in range(4))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis


def cues(lines: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per time line: ``line_id, cue_no, start_ms, end_ms, n_lines, text``; see ``cue_lines``."""
    return cue_lines(lines, slices).select(
        "line_id", "cue_no", "start_ms", "end_ms", F.size("lines").alias("n_lines"), cue_text().alias("text"))


def cue_text() -> Column:
    """The lines of a cue as one text."""
    return F.array_join("lines", "\n")


def cue_lines(lines: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per time line: ``line_id, cue_no, start_ms, end_ms, lines``.

    ``lines`` holds (line_id, value) with unique ids in file order. A cue's text
    is the lines after its time line up to the next empty or time line;
    ``cue_no`` is the line just before the time line. Lines are worked on in
    slices of the file order; each slice is told the last line and the last
    boundary before it, so a cue may run across any number of slices.
    """
    is_time = F.coalesce(F.col("value").rlike(TIME_LINE), F.lit(False))
    sliced = add_slices(lines.select("line_id", "value"), "line_id", slices)
    # a boundary opens a cue (time line) or closes one (empty line)
    marked = sliced.withColumn("_boundary", F.when(is_time | (F.col("value") == ""), F.struct(
        "line_id", is_time.alias("opens"))))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("_slice").agg(
        F.max("_boundary").alias("_b"), F.max(F.struct("line_id", "value")).alias("_l")).select(
        "_slice", F.max("_b").over(earlier).alias("_boundary_before"),
        F.max("_l").over(earlier)["value"].alias("_line_before"))
    in_order = Window.partitionBy("_slice").orderBy("line_id")
    placed = marked.select(
        "*", F.last("_boundary", ignorenulls=True).over(in_order).alias("_last"),
        F.lag("value").over(in_order).alias("_previous"),
        F.row_number().over(in_order).alias("_n")).join(F.broadcast(carried), "_slice")
    cue = F.coalesce("_last", "_boundary_before")
    opens = F.coalesce(F.col("_boundary.opens"), F.lit(False))
    in_cue = placed.withColumn("_cue", cue).where(F.col("_cue.opens") & (opens | F.col("_boundary").isNull()))
    head = F.when(opens, F.struct(
        F.when(F.col("_n") == 1, F.col("_line_before")).otherwise(F.col("_previous")).alias("cue_no"),
        _milliseconds(1).alias("start_ms"), _milliseconds(5).alias("end_ms")))
    spoken = F.when(~opens, F.struct("line_id", F.coalesce("value", F.lit("")).alias("value")))
    grouped = in_cue.groupBy(F.col("_cue.line_id").alias("line_id")).agg(
        F.max(head).alias("_head"), F.array_sort(F.collect_list(spoken)).alias("_text"))
    return grouped.select("line_id", "_head.*", F.col("_text.value").alias("lines"))
