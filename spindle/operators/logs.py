"""Server log lines ``LEVEL: text``: parsing, per-level counts and a partition skew report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.text import split_dropping_trailing
from spindle.session import checkpoint_table

LOG_SEPARATOR = ":"


def _with_parts(lines: DataFrame, column: str = "value") -> DataFrame:
    return lines.withColumn("_parts", split_dropping_trailing(F.col(column), LOG_SEPARATOR))


def mark_log_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """All lines with ``part``: parsed ones have ``level`` and ``date_text``, others keep their text.

    One pass serves both a parsed table and a quarantine; see ``split_log_lines``.
    """
    ok = F.coalesce(F.size("_parts") >= 2, F.lit(False))
    keep = [c for c in lines.columns if c != column]
    return _with_parts(lines, column).select(
        *keep, F.when(ok, F.get("_parts", 0)).alias("level"), F.when(ok, F.get("_parts", 1)).alias("date_text"),
        F.when(~ok, F.col(column)).alias(column), F.when(ok, "parsed").otherwise("quarantine").alias("part"))


def split_log_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """(parsed, malformed) log lines.

    Fields are split at every ``:`` with trailing empty fields dropped; a
    line left with fewer than two fields is malformed. ``level`` and
    ``date_text`` are fields 1 and 2 exactly as written, so a time of day is
    cut after the hour. Every other input column is carried through.
    """
    parts = _with_parts(lines, column)
    # a null line has no fields: it is malformed, not lost
    ok = F.coalesce(F.size("_parts") >= 2, F.lit(False))
    keep = [c for c in lines.columns if c != column]
    parsed = parts.where(ok).select(*keep, F.get("_parts", 0).alias("level"),
                                    F.get("_parts", 1).alias("date_text"))
    malformed = parts.where(~ok).drop("_parts")
    return parsed, malformed


def level_counts(parsed: DataFrame) -> DataFrame:
    """(level, n) lines per level."""
    return parsed.groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def with_level_total(counts: DataFrame) -> DataFrame:
    """Attach ``n_levels``, the number of levels, to every row.

    It is a scalar subquery over the counts, so no window over the whole
    table and no cross join is needed; pass written counts so the subquery
    does not aggregate the log a second time.
    """
    n_levels = counts.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("n_levels", n_levels.cast("long"))


def date_runs(parsed: DataFrame) -> DataFrame:
    """(level, date_text, n): how many lines of each level carry each date text.

    The same content as the per-level date lists, with rows bounded by the
    distinct date texts of a level instead of its line count.
    """
    return parsed.groupBy("level", "date_text").agg(F.count(F.lit(1)).alias("n"))


def dates_by_level(parsed: DataFrame) -> DataFrame:
    """(level, date_texts): every date text of a level, sorted, duplicates kept.

    The shuffle carries only (level, date_text, n) runs, which are bounded by
    the distinct date texts of a level; the full list is expanded from the
    sorted runs in the final projection. The list is as long as the level's
    line count, so a dominant level still yields one very large row.
    """
    grouped = date_runs(parsed).groupBy("level").agg(
        F.sort_array(F.collect_list(F.struct("date_text", "n"))).alias("_runs"))
    return grouped.select(
        "level",
        F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["date_text"], r["n"].cast("int"))))
        .alias("date_texts"))


def partition_profile(lines: DataFrame, key_partitions: int | None = None,
                      column: str = "value") -> DataFrame:
    """(stage, partition_id, n_rows): rows per physical partition at three points.

    ``scan`` is the input as read, ``project`` after parsing out the level,
    and ``shuffle`` after hash-partitioning on the level into
    ``key_partitions`` parts; a hot level shows up as one heavy partition.
    Empty partitions give no row.
    """
    spark = lines.sparkSession
    n = key_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed, _ = split_log_lines(lines, column)

    def profile(df: DataFrame, stage: str) -> DataFrame:
        return (df.select(F.spark_partition_id().alias("partition_id"))
                .groupBy("partition_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(stage).alias("stage"), "partition_id", "n_rows"))

    # the partition a row would go to, counted without moving the rows
    shuffled = (parsed.groupBy(F.pmod(F.hash("level"), F.lit(n)).alias("partition_id"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit("shuffle").alias("stage"), "partition_id", "n_rows"))
    return (profile(lines, "scan")
            .unionByName(profile(parsed.select("level", "date_text"), "project"))
            .unionByName(shuffled))


def message_templates(lines: DataFrame, variants: int = 20) -> DataFrame:
    """(template, n, first_line_id, last_line_id): kinds of messages, their changing words as ``*``.

    Words with a digit change. So does a word in whose place more than ``variants`` different words
    stand in lines that are otherwise equal. Lines are first reduced to different texts, which
    are then compared by a digest of all their words but one.
    """
    words = F.transform(F.split("value", " ", -1), lambda w: F.when(w.rlike("[0-9]"), "*").otherwise(w))
    kinds = checkpoint_table(lines.groupBy(words.alias("words")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id")),
        "log_kinds")
    places = kinds.select("words", F.posexplode("words").alias("place", "word")).withColumn("others", F.sha2(F.expr(
        "array_join(transform(words, (w, i) -> if(i = place, '', w)), ' ')"), 256))
    changing = places.groupBy("place", "others").agg(F.count(F.lit(1)).alias("different")).where(
        F.col("different") > variants).select("place", "others")
    starred = places.join(changing, ["place", "others"]).groupBy("words").agg(F.collect_set("place").alias("starred"))
    template = F.expr("array_join(transform(words, (w, i) -> if(array_contains(starred, i), '*', w)), ' ')")
    return kinds.join(starred, "words", "left").withColumn("starred", F.coalesce("starred", F.array().cast("array<int>"))).groupBy(
        template.alias("template")).agg(F.sum("n").alias("n"), F.min("first_line_id").alias("first_line_id"),
                                        F.max("last_line_id").alias("last_line_id"))
