"""Jobs over the ratings file: item similarity, neighbour lookups, train/test
splits and the current-rating table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import recommend
from spindle.operators import similarity as sim
from spindle.operators import splits
from spindle.operators.common import top_k_per_group
from spindle.session import checkpoint_table, fresh_path, write_parquet
from spindle.sources import ingest
from spindle.sources.sinks import write_splits
from spindle.sources.tables import read_table
from spindle.sources.text import scan_latin1_catalog, scan_tsv_ratings

RATING_COLUMNS = ["line_no", "user_id", "item_id", "rating", "rated_at"]
# The film the single-film lookups are about.
QUERY_ITEM = 252
FOLDS = 5
# Ratings from 2026-12-01 00:00 UTC on are the new ones of a similarity update.
NEW_SINCE = 1_796_083_200
# Per-user holdouts: set name -> (first, last) rank of a user's lines held out.
HOLDOUTS = {"a": (1, 10), "b": (11, 20)}
# Most lines one holdout test set may take.
HOLDOUT_MAX_TEST = 100_000


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_ratings")


def co_rating_pair_load(spark: SparkSession, base: str) -> DataFrame:
    """Per rater, the lines with a film and the co-ratings they form."""
    return sim.pair_load(_ratings(spark, base))


def item_similarity(spark: SparkSession, base: str, target: str | None = None,
                    target_pairs: int = sim.TARGET_PAIRS_PER_TASK) -> DataFrame:
    """Cosine similarity of every co-rated film pair, written for repeated lookups."""
    target = target or fresh_path(spark, "item_similarity")
    pairs = sim.item_similarity(_ratings(spark, base), target_pairs=target_pairs)
    write_parquet(pairs, target)
    return spark.read.schema(pairs.schema).parquet(target)


def update_item_similarity(spark: SparkSession, base: str, since: int = NEW_SINCE, target: str | None = None) -> DataFrame:
    """Film similarities before and after the ratings since a time (Unix seconds) came in.

    The sums behind the scores of all earlier ratings are written to ``target``. The update only pairs the
    new ratings with their users' others and adds to the written sums. Returns ``item1, item2,
    old_score, old_num_pairs, score, num_pairs``.
    """
    keys, sums = ["item1", "item2"], ["sxy", "sxx", "syy", "cnt"]
    lines = _ratings(spark, base)
    is_new = F.coalesce(F.col("rated_at") >= since, F.lit(False))
    moments = sim.co_rating_moments(lines.where(~is_new))
    stored = spark.read.schema(moments.schema).parquet(
        write_parquet(moments, target or fresh_path(spark, "similarity_sums")))
    added = sim.co_rating_moments(lines, is_new)
    # a pair stands at most once in either table, so each of its rows travels as it is; a sum over no ratings stays null
    both = stored.select(*keys, *(F.col(c).alias(f"old_{c}") for c in sums)).join(added, keys, "full").select(
        *keys, *(f"old_{c}" for c in sums), *(F.coalesce(F.col(f"old_{c}") + F.col(c), f"old_{c}", c).alias(c) for c in sums))
    score = lambda prefix: sim.cosine(*(F.col(prefix + c) for c in sums[:3]))
    return both.select(*keys, score("old_").alias("old_score"), F.coalesce("old_cnt", F.lit(0)).alias("old_num_pairs"),
                       score("").alias("score"), F.col("cnt").alias("num_pairs"))


def similar_items(spark: SparkSession, base: str, item_id: int = QUERY_ITEM,
                  k: int = sim.NEIGHBORS, score_above: float = sim.SCORE_ABOVE,
                  pairs_above: float = sim.PAIRS_ABOVE) -> DataFrame:
    """The ``k`` films most similar to one film above both thresholds, with catalog titles."""
    # the search runs once; titles are joined to its few written rows
    top = checkpoint_table(sim.similar_to(_ratings(spark, base), item_id, k, score_above, pairs_above),
                           "similar_items")
    return sim.with_titles(top, read_table(spark, base, "movie_catalog"))


def film_lookups_from_files(spark: SparkSession, ratings: str, catalog: str,
                            lookups: Sequence[tuple[int, int, float, float]], k: int = sim.NEIGHBORS,
                            target: str | None = None) -> DataFrame:
    """Several similar-film lookups against one similarity table, from raw files.

    ``ratings`` is tab-separated (user_id, item_id, rating, rated_at) and
    ``catalog`` a '|'-separated ISO-8859-1 file of item_id and title. All pairs
    are scored once and written to ``target``; each lookup ``(number, film,
    score_above, pairs_above)`` then reads that table. Returns ``lookup, item_id,
    rank, score, num_pairs, title`` of up to ``k`` films per lookup.
    """
    pairs = sim.item_similarity(scan_tsv_ratings(spark, ratings))
    stored = spark.read.schema(pairs.schema).parquet(
        write_parquet(pairs, target or fresh_path(spark, "film_similarity")))
    found = [sim.neighbors_of(stored, film, k, score_above, pairs_above).select(
        F.lit(number).alias("lookup"), F.lit(film).alias("film"), "item_id", "score", "num_pairs")
        for number, film, score_above, pairs_above in lookups]
    top = checkpoint_table(top_k_per_group(
        reduce(DataFrame.unionByName, found), ["lookup"], sim.rank_order("item_id"), k), "film_lookups")
    titles = sim.catalog_titles(scan_latin1_catalog(spark, catalog), top)
    return top.join(titles, "item_id", "left").select("lookup", "item_id", "rank", "score", "num_pairs", "title")


def all_item_neighbors(spark: SparkSession, base: str, k: int = sim.NEIGHBORS,
                       target_pairs: int = sim.TARGET_PAIRS_PER_TASK) -> DataFrame:
    """Every film's ``k`` most similar films under the lookup thresholds."""
    pairs = sim.item_similarity(_ratings(spark, base), target_pairs=target_pairs)
    return sim.all_neighbors(pairs, k)


def recommend_films(spark: SparkSession, base: str, k: int = recommend.RECOMMENDATIONS) -> DataFrame:
    """Up to ``k`` films per rater that they have not rated, from the films most like those they rated."""
    lines = _ratings(spark, base)
    # at most ten rows per film; written, so that Spark knows the size when it plans the join
    neighbors = checkpoint_table(all_item_neighbors(spark, base), "film_neighbors")
    best = recommend.recommend(ingest.latest_ratings(lines), lines.where(F.col("item_id").isNotNull()), neighbors, k)
    titles = sim.catalog_titles(read_table(spark, base, "movie_catalog"))
    return best.join(titles, "item_id", "left").select("user_id", "item_id", "rank", "strength", "title")


def lookup_item_title(spark: SparkSession, base: str, item_id: int = QUERY_ITEM) -> DataFrame:
    """The catalog title of one film."""
    return sim.lookup_title(read_table(spark, base, "movie_catalog"), item_id)


def kfold_blocks(spark: SparkSession, base: str, k: int = FOLDS) -> DataFrame:
    """The ratings with their fold ``block`` (1..k) in file order, written once."""
    blocks = splits.kfold_assign(_ratings(spark, base), "line_no", k)
    return checkpoint_table(blocks, "kfold_blocks")


def kfold_splits(spark: SparkSession, base: str, k: int = FOLDS,
                 target: str | None = None) -> DataFrame:
    """k train/test folds; each test set is a contiguous block of the file order.

    The sets are written as tab-separated text sorted by user, then film.
    """
    out = splits.kfold_rows(kfold_blocks(spark, base, k), k).select(
        "fold", "split", *RATING_COLUMNS)
    write_splits(out, target or fresh_path(spark, "kfold_splits"), "fold",
                 ["user_id", "item_id", "line_no"],
                 ["user_id", "item_id", "rating", "rated_at", "line_no"])
    return out


def predict_fold_ratings(spark: SparkSession, base: str, k: int = FOLDS) -> DataFrame:
    """Every rating predicted from the folds it is not in, to judge the model by its errors."""
    predicted = recommend.predict_folds(kfold_blocks(spark, base, k), k)
    return predicted.select("line_no", F.col("block").alias("fold"), "user_id", "item_id", "rating", "prediction")


def holdout_test(spark: SparkSession, base: str) -> DataFrame:
    """(set_name, line_no) of every holdout test line, written once (at most
    ``HOLDOUT_MAX_TEST`` rows per set)."""
    test = splits.holdout_test_lines(_ratings(spark, base), "user_id", "line_no", HOLDOUTS,
                                     HOLDOUT_MAX_TEST)
    return checkpoint_table(test, "holdout_test")


def holdout_rows(spark: SparkSession, base: str, test: DataFrame | None = None) -> DataFrame:
    """(set_name, split, ratings...) for both per-user holdouts, written once."""
    test = test if test is not None else holdout_test(spark, base)
    out = splits.holdout_assign(_ratings(spark, base), "user_id", "line_no", HOLDOUTS,
                                max_test=HOLDOUT_MAX_TEST, test=test)
    return checkpoint_table(out, "holdout_rows")


def holdout_splits(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Two per-user holdouts (each rater's lines 1-10 and 11-20) as test sets.

    The sets are written as tab-separated text sorted by user, then film.
    """
    rows = holdout_rows(spark, base)
    write_splits(rows, target or fresh_path(spark, "holdout_splits"), "set_name",
                 ["user_id", "item_id", "line_no"],
                 ["user_id", "item_id", "rating", "rated_at", "line_no"])
    return rows


def fold_item_similarity(spark: SparkSession, base: str, k: int = FOLDS,
                         target: str | None = None,
                         target_pairs: int = sim.TARGET_PAIRS_PER_TASK) -> DataFrame:
    """Item similarity on the training set of each fold, one table per fold.

    One pair join serves all folds: each line carries the bit of the fold
    that holds it out, and a co-rating counts for the folds neither line is
    held out of.
    """
    blocks = kfold_blocks(spark, base, k)
    mask = F.call_function("shiftleft", F.lit(1), F.col("block") - 1)
    out = sim.grouped_similarity(blocks, mask, list(range(1, k + 1)), "fold",
                                 target_pairs=target_pairs)
    out = out.select(F.col("fold").cast("int"), "item1", "item2", "score", "num_pairs")
    target = target or fresh_path(spark, "fold_item_similarity")
    write_parquet(out, target, partition_by=["fold"])
    # the schema is given, so an empty result (no partition folders) reads back too
    return spark.read.schema(out.schema).parquet(target).select(*out.columns)


def _holdout_similarity(ratings: DataFrame, test: DataFrame,
                        target_pairs: int = sim.TARGET_PAIRS_PER_TASK) -> DataFrame:
    """Similarity on each holdout's training lines, from one pair join."""
    names = list(HOLDOUTS)
    lines = splits.holdout_mask(ratings, test, "line_no", names)
    return sim.grouped_similarity(lines, F.col("held_out"), names, "set_name",
                                  target_pairs=target_pairs)


def holdout_item_similarity(spark: SparkSession, base: str, target: str | None = None,
                            target_pairs: int = sim.TARGET_PAIRS_PER_TASK) -> DataFrame:
    """Item similarity on the training set of each per-user holdout, one table per set."""
    out = _holdout_similarity(_ratings(spark, base), holdout_test(spark, base), target_pairs)
    target = target or fresh_path(spark, "holdout_item_similarity")
    write_parquet(out, target, partition_by=["set_name"])
    return spark.read.schema(out.schema).parquet(target).select(*out.columns)


def ingest_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clean ratings table; invalid lines quarantined."""
    return ingest.ingest_ratings(spark, base, target)


def merge_latest_ratings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Upsert the ratings file into the current-ratings table at ``target``.

    One row per user and film: the line with the greatest rated_at, then
    line_no. Merging into an existing table (from earlier files) gives the
    same rows as merging everything at once.
    """
    target = target or fresh_path(spark, "latest_ratings")
    return ingest.merge_ratings(spark, target, _ratings(spark, base))


def similarity_holdout_error(spark: SparkSession, base: str) -> DataFrame:
    """Prediction error of item similarity on each per-user holdout.

    Similarity is learned on each holdout's training lines and used to
    predict its test ratings; see ``similarity.holdout_prediction_error``.
    """
    test = holdout_test(spark, base)
    rows = holdout_rows(spark, base, test)
    sims = checkpoint_table(_holdout_similarity(_ratings(spark, base), test), "holdout_similarity")
    return sim.holdout_prediction_error(rows, sims)


def item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, raters and mean stars per film, over valid rating lines."""
    valid = _ratings(spark, base).where(ingest.rating_is_valid())
    return sim.rating_stats(valid)
