"""Subtitle jobs over lines of subtitle files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import search, subtitles
from spindle.session import checkpoint_table
from spindle.sources.tables import read_table

SEARCHES = {1: ["spark", "query"], 2: ["slow", "cluster", "node"], 3: ["stream", "join"]}


def parse_subtitle_cues(spark: SparkSession, base: str) -> DataFrame:
    """Timed cues with their text, one row per time line."""
    return subtitles.cues(read_table(spark, base, "text_lines"))


def search_subtitles(spark: SparkSession, base: str, searches: Mapping[int, Sequence[str]] = SEARCHES) -> DataFrame:
    """The ten cues that fit each keyword search best, all answered from one stored word index."""
    cues = checkpoint_table(subtitles.cue_lines(read_table(spark, base, "text_lines")), "cues")
    index = search.word_index(cues.select(F.col("line_id").alias("text_id"), "lines"),
                              read_table(spark, base, "stop_words"))
    best = search.best_matches(index, cues.count(), searches).withColumnRenamed("text_id", "line_id")
    return cues.join(F.broadcast(best), "line_id").select(  # ten rows per search
        "search", "line_id", "rank", "score", "start_ms", subtitles.cue_text().alias("text"))
