"""Film recommendations and rating predictions per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.operators.common import top_k_per_group

RECOMMENDATIONS = 10
# Strengths are ranked after rounding, since equal sums differ in the last bits.
STRENGTH_DECIMALS = 6
# Ratings at the mean that each film, and at no deviation that each user, starts with.
FILM_PRIOR = 5
USER_PRIOR = 10


def recommend(current: DataFrame, rated: DataFrame, neighbors: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """(user_id, item_id, rank, strength): up to ``k`` films per user that they have not rated.

    ``current`` holds one rating per (user_id, item_id), ``rated`` every pair a
    user must not be offered, ``neighbors`` the few most similar films of each
    film. A film's strength is the sum of similarity times rating over the
    user's films that have it as a neighbour.
    """
    offers = current.select("user_id", "item_id", "rating").join(
        neighbors.select("item_id", "neighbor_id", "score"), "item_id")
    strengths = offers.groupBy("user_id", F.col("neighbor_id").alias("item_id")).agg(
        F.sum(F.col("score") * F.col("rating")).alias("strength"))
    unseen = strengths.join(rated.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    best = top_k_per_group(unseen, ["user_id"], [F.round("strength", STRENGTH_DECIMALS).desc(), F.asc("item_id")], k)
    return best.select("user_id", "item_id", F.col("rank").cast("int"), "strength")


def predict_folds(blocks: DataFrame, k: int) -> DataFrame:
    """Predict each rating from the lines outside its ``block`` (1..k); adds ``prediction``.

    A prediction is the film's mean plus how far the user's ratings lie above
    or below the means of the films they rated, each drawn towards no deviation
    while there are few ratings. All folds are learned together: sums are kept
    per fold, and a fold's model is made of the other folds' sums. Lines without
    film or rating, and folds with no other lines to learn from, give no rows.
    """
    usable = blocks.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    folds = range(1, k + 1)

    def outside(value: Column, fold: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("block") != fold, value)), F.lit(0))

    def sums(value: Column) -> list[Column]:
        return [column for f in folds for column in (
            outside(value, f).alias(f"s{f}"), outside(F.lit(1), f).alias(f"c{f}"))]

    rating = F.col("rating").cast("long")
    total = usable.agg(*sums(rating)).first()
    means = {f: total[f"s{f}"] / total[f"c{f}"] for f in folds if total[f"c{f}"]}
    films = usable.groupBy("item_id").agg(*sums(rating)).select("item_id", F.array(*[
        (F.col(f"s{f}") + FILM_PRIOR * means[f]) / (F.col(f"c{f}") + FILM_PRIOR)
        if f in means else F.lit(None).cast("double") for f in folds]).alias("_film"))
    known = usable.join(films, "item_id")
    # the deviation differs by fold, because the film's mean does
    users = known.groupBy("user_id").agg(*[
        (outside(F.col("rating") - F.get("_film", F.lit(f - 1)), f) / (outside(F.lit(1), f) + USER_PRIOR)).alias(f"u{f}")
        for f in folds]).select("user_id", F.array(*[f"u{f}" for f in folds]).alias("_user"))
    own = F.col("block") - 1
    predicted = known.join(users, "user_id").withColumn("prediction", F.get("_film", own) + F.get("_user", own))
    return predicted.where(F.col("prediction").isNotNull()).select(*blocks.columns, "prediction")
