"""Keyword search over many short texts through a stored word index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.text import has_visible_char, normalize_text
from spindle.operators.text import remove_stopwords
from spindle.session import checkpoint_table

# Repeated words count less and less from here on; long texts are discounted by this share.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def word_index(texts: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """Write which words each text holds: ``word, text_id, n, length``.

    ``texts`` has (text_id, lines), the lines an array. ``n`` counts the word in the
    text and ``length`` all of the text's words that are not stop words. Texts
    without such words have no rows. Every file is sorted by word, so a search reads only the
    pages that hold its words.
    """
    words = F.flatten(F.transform("lines", lambda line: F.filter(
        F.split(normalize_text(F.coalesce(line, F.lit(""))), " ", -1), has_visible_char)))
    counts = remove_stopwords(texts.select("text_id", F.explode(words).alias("word")), stopwords).groupBy(
        "text_id", "word").agg(F.count(F.lit(1)).alias("n"))
    length = F.sum("n").over(Window.partitionBy("text_id"))
    return checkpoint_table(
        counts.select("word", "text_id", "n", length.alias("length")).sortWithinPartitions("word"), "word_index")


def best_matches(index: DataFrame, n_texts: int, searches: Mapping[int, Sequence[str]], k: int = 10) -> DataFrame:
    """The ``k`` texts that fit each search best: ``search, text_id, rank, score``.

    ``searches`` maps a number to words as the index has them; ``n_texts`` counts all
    texts, those without words too. A text scores for each of the words it
    holds: more for rare words, for repeated ones and in short texts (BM25). Scores that are
    equal to nine decimals rank by ``text_id``.
    """
    wanted = sorted({word for words in searches.values() for word in words})
    found = index.where(F.col("word").isin(wanted))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))  # one row per searched word
    mean_length = (index.agg(F.sum("n")).first()[0] or 0) / max(n_texts, 1)
    rarity = F.log(1 + (n_texts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    discount = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(float(mean_length)))
    asked_by = F.array_compact(F.array(*(
        F.when(F.col("word").isin(list(words)), F.lit(search)) for search, words in searches.items())))
    scores = found.join(F.broadcast(holders), "word").select(
        F.explode(asked_by).alias("search"), "text_id",
        (rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + discount)).alias("score"),
    ).groupBy("search", "text_id").agg(F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "text_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("search", "text_id", "rank", "score")
