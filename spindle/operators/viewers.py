"""When and how long viewers study: sittings, courses in a row, retention and active viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpoint_table

# Size of a daily summary of viewers, as a power of two: a typical error of 0.8%.
SKETCH_SIZE = 14


def timed_views(views: DataFrame) -> DataFrame:
    """Views whose viewer, chapter and time are known."""
    return views.where("user_id is not null and chapter_id is not null and viewed_at is not null")


def sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """(user_id, started_at, ended_at, n_views, n_chapters) of each sitting.

    A sitting goes on while the next view comes within ``gap``. Repeated views
    count once. Each viewer's days are cut into sittings on their own, and
    sittings that touch across days are joined afterwards, so a viewer with very many
    views is spread over many tasks.
    """
    pause = F.expr(f"interval {gap}")

    def begin(keys: list[str], start: str, end: str):
        order = Window.partitionBy(*keys).orderBy(start)
        before = F.lag(end).over(order)
        return F.when(before.isNull() | (F.col(start) > before + pause), F.col(start)), order

    seen = timed_views(views).select("user_id", "chapter_id", "viewed_at").distinct().withColumn(
        "day", F.to_date("viewed_at"))
    first, order = begin(["user_id", "day"], "viewed_at", "viewed_at")
    placed = checkpoint_table(seen.withColumn("first", first).withColumn(
        "part", F.last("first", ignorenulls=True).over(order)).drop("first", "day"), "sitting_parts")
    parts = placed.groupBy("user_id", "part").agg(F.max("viewed_at").alias("end"))
    first, order = begin(["user_id"], "part", "end")
    parts = parts.withColumn("first", first).select(
        "user_id", "part", F.last("first", ignorenulls=True).over(order).alias("started_at"))
    return placed.join(parts, ["user_id", "part"]).groupBy("user_id", "started_at").agg(
        F.max("viewed_at").alias("ended_at"), F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("chapter_id").alias("n_chapters"))


def course_transitions(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, next_course_id, n_viewers, share): which course viewers start after each course.

    Viewers start a course at their first view of any of its chapters, courses started
    at the same time in id order. ``share`` is out of all who started the course.
    """
    courses = chapters.select("chapter_id", "course_id").distinct()
    starts = timed_views(views).groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("at")).join(
        courses, "chapter_id").groupBy("user_id", "course_id").agg(F.min("at").alias("at"))
    following = F.lead("course_id").over(Window.partitionBy("user_id").orderBy("at", "course_id"))
    pairs = starts.withColumn("next_course_id", following).groupBy("course_id", "next_course_id").agg(
        F.count(F.lit(1)).alias("n_viewers"))
    started = F.sum("n_viewers").over(Window.partitionBy("course_id"))
    return pairs.withColumn("share", F.col("n_viewers") / started).where("next_course_id is not null")


def retention(views: DataFrame) -> DataFrame:
    """(joined, months_after, n_viewers, n_active, retention) per month in which viewers joined.

    ``n_active`` of the ``n_viewers`` who had their first view in the month ``joined`` have a view
    ``months_after`` months later.
    """
    months = timed_views(views).select("user_id", F.trunc("viewed_at", "month").alias("month")).distinct()
    joined = months.withColumn("joined", F.min("month").over(Window.partitionBy("user_id")))
    active = joined.groupBy("joined", F.months_between("month", "joined").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("n_active"))
    viewers = F.max(F.when(F.col("months_after") == 0, F.col("n_active"))).over(Window.partitionBy("joined"))
    return active.withColumn("n_viewers", viewers).select(
        "joined", "months_after", "n_viewers", "n_active", (F.col("n_active") / F.col("n_viewers")).alias("retention"))


def daily_summaries(views: DataFrame) -> DataFrame:
    """(day, viewers): a mergeable sketch of each day's different viewers, of fixed size."""
    return timed_views(views).groupBy(F.to_date("viewed_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("viewers"))


def active_viewers(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """About how many different viewers each period of days up to a day had, as ``viewers_<n>d``.

    Each summary is handed to the days whose period it lies in and merged there.
    """
    days = summaries.select("day")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    spread = summaries.select("day", "viewers", ahead.alias("age")).select(
        F.date_add("day", F.col("age")).alias("day"), "viewers", "age").join(days, "day", "left_semi")
    return spread.groupBy("day").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("viewers")))).alias(f"viewers_{n}d")
        for n in periods))
