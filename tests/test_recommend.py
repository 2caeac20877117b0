import os

import pytest
from pyspark.sql import functions as F

from spindle.operators.recommend import predict_folds, recommend
from spindle.plans import ratings

BLOCKS = "line_no bigint, block int, user_id bigint, item_id int, rating int"


def test_recommends_unseen_neighbours_by_strength(spark):
    current = spark.createDataFrame([(1, 10, 5), (1, 11, 2), (2, 10, 1)], "user_id bigint, item_id int, rating int")
    rated = current.select("user_id", "item_id").union(spark.createDataFrame([(2, 20)], "user_id bigint, item_id int"))
    neighbors = spark.createDataFrame(
        [(10, 11, 1.0), (10, 20, 1.0), (10, 21, 0.5), (11, 21, 2.0), (11, 22, 2.5)],
        "item_id int, neighbor_id int, score double")
    rows = recommend(current, rated, neighbors, k=2).collect()
    # user 1: film 21 gets 5 * 0.5 + 2 * 2 = 6.5; films 20 and 22 tie at 5
    # user 2 is not offered film 20, which they have a line of
    assert sorted(map(tuple, rows)) == [(1, 20, 2, 5.0), (1, 21, 1, 6.5), (2, 11, 1, 1.0), (2, 21, 2, 0.5)]


def test_prediction_by_hand(spark):
    rows = [(1, 1, 7, 1, 1), (2, 2, 7, 1, 5), (3, 2, 8, 2, 3), (4, 2, 8, None, 3), (5, 1, 9, 3, None)]
    got = {r.line_no: r.prediction for r in predict_folds(spark.createDataFrame(rows, BLOCKS), 2).collect()}
    # block 1 learns from ratings 5 and 3: mean 4, film 1 (5 + 5 * 4) / 6, user 7 off by (5 - 25 / 6) / 11
    assert got == pytest.approx({1: 25 / 6 + (5 - 25 / 6) / 11, 2: 1.0, 3: 1.0})


def test_a_fold_does_not_learn_from_itself(spark):
    rows = [(i, i % 3 + 1, i % 7, i % 5, i % 4 + 1) for i in range(60)]
    before = spark.createDataFrame(rows, BLOCKS)
    after = before.withColumn("rating", F.when(F.col("block") == 2, 5 - F.col("rating")).otherwise(F.col("rating")))
    first, second = ({r.line_no: r.prediction for r in predict_folds(df, 3).where("block = 2").collect()}
                     for df in (before, after))
    assert first == pytest.approx(second) and len(first) == 20


def test_one_fold_has_nothing_to_learn_from(spark):
    assert predict_folds(spark.createDataFrame([(1, 1, 1, 1, 4)], BLOCKS), 5).collect() == []


def test_error_is_close_to_the_film_means(spark, data_dir):
    predicted = ratings.predict_fold_ratings(spark, os.path.join(data_dir, "sf0.01"))
    rows = predicted.toPandas()
    model = film = 0.0
    for fold in range(1, 6):
        train, test = rows[rows.fold != fold], rows[rows.fold == fold]
        sums = test[["item_id"]].join(train.groupby("item_id").rating.agg(["sum", "count"]), on="item_id").fillna(0)
        means = (sums["sum"] + 5 * train.rating.mean()) / (sums["count"] + 5)
        film += ((means - test.rating) ** 2).sum()
        model += ((test.prediction - test.rating) ** 2).sum()
    assert len(rows) > 0 and model <= 1.05 ** 2 * film
