"""Course engagement jobs over chapter views, course chapters and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import engagement as eng
from spindle.operators import viewers
from spindle.session import checkpoint_table, fresh_path, write_parquet
from spindle.sources.tables import SCHEMAS, read_table
from spindle.sources.text import scan_fields


def user_course_progress(spark: SparkSession, base: str) -> DataFrame:
    """Each viewer's completion of each course they started, with its points."""
    return eng.user_course_progress(read_table(spark, base, "chapter_views"),
                                    read_table(spark, base, "course_chapters"))


def course_point_tiers(spark: SparkSession, base: str) -> DataFrame:
    """How many viewer-course pairs earn each completion tier."""
    return eng.point_tier_counts(user_course_progress(spark, base))


def course_ranking(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Courses ranked by their viewers' summed completion points, with titles.

    All view shards are read as one table. The ranked table is written to
    ``target`` and returned from there, score descending then course id.
    """
    progress = user_course_progress(spark, base)
    ranked = eng.rank_courses(eng.course_scores(progress), read_table(spark, base, "course_titles"))
    target = target or fresh_path(spark, "course_ranking")
    write_parquet(ranked.coalesce(1), target)
    return spark.read.schema(ranked.schema).parquet(target).orderBy(F.desc("score"), F.asc("course_id"))


def course_ranking_from_files(spark: SparkSession, views: str, chapters: str, titles: str) -> DataFrame:
    """The course ranking from headerless comma-separated files.

    ``views`` is a folder or glob of shards (user_id, chapter_id, ...), read as
    one table; ``chapters`` holds (chapter_id, course_id) and ``titles``
    (course_id, title). Fields go by position, further ones are ignored, and
    an empty field is null; a title therefore ends at its first comma.
    """
    progress = eng.user_course_progress(
        scan_fields(spark, views, SCHEMAS["chapter_views"][:2]),
        scan_fields(spark, chapters, SCHEMAS["course_chapters"]))
    return eng.rank_courses(eng.course_scores(progress), scan_fields(spark, titles, SCHEMAS["course_titles"]))


def chapter_drop_off(spark: SparkSession, base: str) -> DataFrame:
    """At which chapter of each course its viewers stop."""
    return eng.chapter_drop_off(read_table(spark, base, "chapter_views"),
                                read_table(spark, base, "course_chapters"))


def course_tier_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Viewers of each course per completion tier, with the course title."""
    return eng.tier_breakdown(user_course_progress(spark, base),
                              read_table(spark, base, "course_titles"))


def viewing_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each viewer's sittings: when they began and ended and how much was watched."""
    return viewers.sessions(read_table(spark, base, "chapter_views"))


def course_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Which course viewers start after each course."""
    return viewers.course_transitions(read_table(spark, base, "chapter_views"), read_table(spark, base, "course_chapters"))


def viewer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of the viewers who joined in a month that still watch in later months."""
    return viewers.retention(read_table(spark, base, "chapter_views"))


def daily_unique_viewers(spark: SparkSession, base: str) -> DataFrame:
    """About how many viewers were active per day, week and four weeks, from one written summary per day."""
    return viewers.active_viewers(checkpoint_table(
        viewers.daily_summaries(read_table(spark, base, "chapter_views")), "daily_viewers"))
