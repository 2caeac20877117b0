"""Keyword jobs over subtitle lines and a stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import text
from spindle.sources.tables import read_table


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return text.tokenize(read_table(spark, base, "text_lines"))


def _content_words(spark: SparkSession, base: str) -> DataFrame:
    return text.remove_stopwords(_tokens(spark, base), read_table(spark, base, "stop_words"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every non-stop word."""
    return text.word_counts(_content_words(spark, base))


def stopword_hits(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each stop word in the cleaned text."""
    words = text.keep_stopwords(_tokens(spark, base), read_table(spark, base, "stop_words"))
    return text.word_counts(words)


def top_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop words, ties by word."""
    return text.top_k_counts(word_counts(spark, base), k)


def approx_top_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """About the ``k`` most frequent non-stop words with approximate counts, in bounded memory."""
    return text.approx_top_words(_content_words(spark, base), k)


def word_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Words that follow each other in subtitles, with how far beyond chance they do."""
    return text.collocations(read_table(spark, base, "text_lines"), read_table(spark, base, "stop_words"))
