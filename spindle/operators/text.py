"""Keyword counting over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.text import CLEAN_TEXT_PATTERN, has_visible_char, normalize_text
from spindle.session import checkpoint_table


def tokenize(lines: DataFrame, column: str = "value",
             pattern: str = CLEAN_TEXT_PATTERN) -> DataFrame:
    """One ``word`` row per token of the cleaned lines.

    Each line is cleaned (``normalize_text``), blank lines go, the line is
    split at every single space (tabs stay inside tokens) and blank tokens go.
    """
    cleaned = lines.select(normalize_text(F.col(column), pattern).alias("_line"))
    return (cleaned.where(has_visible_char(F.col("_line")))
            .select(F.explode(F.split("_line", " ", -1)).alias("word"))
            .where(has_visible_char(F.col("word"))))


def _stop_list(stopwords: DataFrame) -> DataFrame:
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def remove_stopwords(words: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Drop words equal to a stop word (exact, case-sensitive); ``None`` drops nothing."""
    if stopwords is None:
        return words
    return words.join(_stop_list(stopwords), "word", "left_anti")


def keep_stopwords(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keep only words equal to a stop word (exact, case-sensitive)."""
    return words.join(_stop_list(stopwords), "word", "left_semi")


def word_counts(words: DataFrame) -> DataFrame:
    """(word, n) occurrences; map-side partial counts keep hot words cheap."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_k_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest counts, ties by word in code-point order."""
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k)


def approx_top_words(words: DataFrame, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """(word, n) for about the ``k`` most frequent words, from a frequent-items sketch.

    Memory per task is bounded by ``tracked`` counters whatever the number
    of distinct words; a count is off by at most about ``3.5 / tracked`` of
    the total number of words.
    """
    # sketches of many tasks are merged in groups first, so that no task gets them all
    sketches = words.groupBy((F.spark_partition_id() % 64).alias("group")).agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(tracked)).alias("sketch"))
    # grouped, because without words there is no sketch to merge
    merged = sketches.groupBy(F.lit(0).alias("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias("sketch"))
    top = merged.select(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k)).alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("n")))


def collocations(lines: DataFrame, stopwords: DataFrame, column: str = "value") -> DataFrame:
    """(word1, word2, n, lift) of words that follow each other within a line.

    Pairs with a stop word are left out. ``lift`` tells how many times more often a pair
    occurs than its words would meet by chance.
    """
    words = F.filter(F.split(normalize_text(F.col(column)), " ", -1), has_visible_char)
    pairs = lines.select(words.alias("words")).where(F.size("words") > 1).select(F.expr(
        "inline(transform(sequence(1, size(words) - 1), i -> struct(words[i - 1] as word1, words[i] as word2)))"))
    stop = _stop_list(stopwords)
    for side in ("word1", "word2"):
        pairs = pairs.join(stop.withColumnRenamed("word", side), side, "left_anti")
    counts = checkpoint_table(pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    first = counts.groupBy("word1").agg(F.sum("n").alias("first"))
    second = counts.groupBy("word2").agg(F.sum("n").alias("second"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.join(first, "word1").join(second, "word2").select(
        "word1", "word2", "n", (F.col("n") * F.lit(float(total)) / (F.col("first") * F.col("second"))).alias("lift"))
