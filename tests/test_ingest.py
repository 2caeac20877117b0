import datetime
import os
import tempfile

from pyspark.sql import functions as F

from spindle.session import read_part
from spindle.sources import ingest
from spindle.sources.tables import SCHEMAS, read_table


def _valid_views(spark, base):
    views = read_table(spark, base, "chapter_views")
    return views.where("user_id is not null and chapter_id is not null and viewed_at is not null")


def test_ingest_resumes_without_loss_or_doubling(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    target = os.path.join(tempfile.mkdtemp(), "views")
    # a first delivery with fewer shards stands for a stop part-way
    part = os.path.join(tempfile.mkdtemp(), "part")
    views = read_table(spark, base, "chapter_views")
    shards = sorted(r.shard for r in views.select("shard").distinct().collect())
    views.where(F.col("shard").isin(shards[:len(shards) // 2])).write.parquet(f"{part}/chapter_views.parquet")
    first = ingest.ingest_view_shards(spark, part, target)
    assert 0 < first.select("shard").distinct().count() < len(shards)
    # a made-up batch that died before committing: its rows must stay invisible
    orphan = _valid_views(spark, base).limit(5)
    orphan.write.parquet(os.path.join(target, "batches", "batch=deadbeef", "part=clean"))
    full = ingest.ingest_view_shards(spark, base, target)
    expected = sorted(_valid_views(spark, base).collect())
    assert sorted(full.collect()) == expected
    again = ingest.ingest_view_shards(spark, base, target)
    assert sorted(again.collect()) == expected
    quarantined = ingest.read_committed(spark, target, "quarantine").count()
    assert quarantined == views.count() - len(expected)


def test_batches_with_only_bad_or_only_good_rows(spark):
    root = tempfile.mkdtemp()
    target = os.path.join(root, "views")
    at = datetime.datetime(2025, 1, 2)
    # made-up shards, one delivery after another
    deliveries = [[(1, None, at, "a")], [(1, None, at, "a"), (2, 5, at, "b")],
                  [(1, None, at, "a"), (2, 5, at, "b"), (3, None, None, "c"), (4, 6, at, "d")]]
    for i, rows in enumerate(deliveries):
        base = os.path.join(root, str(i))
        spark.createDataFrame(rows, SCHEMAS["chapter_views"]).write.parquet(f"{base}/chapter_views.parquet")
        clean = ingest.ingest_view_shards(spark, base, target)
        assert sorted(r.user_id for r in clean.collect()) == [r[0] for r in rows if r[1]]
        bad = ingest.read_committed(spark, target, "quarantine")
        assert sorted(r.user_id for r in bad.collect()) == [r[0] for r in rows if not r[1]]


def test_ratings_quarantine(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    target = os.path.join(tempfile.mkdtemp(), "ratings")
    clean = ingest.ingest_ratings(spark, base, target)
    ratings = read_table(spark, base, "movie_ratings")
    bad = read_part(spark, target, ratings.schema, "quarantine")
    assert bad.count() > 0 and clean.count() + bad.count() == ratings.count()
    assert clean.where((F.col("rating") < 1) | (F.col("rating") > 5)).count() == 0


def test_ratings_merged_in_batches_equal_one_pass(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    ratings = read_table(spark, base, "movie_ratings")
    table = os.path.join(tempfile.mkdtemp(), "current")
    # later lines first: an older line arriving afterwards must not win
    for r in (2, 0, 1, 1):
        current = ingest.merge_ratings(spark, table, ratings.where(F.col("line_no") % 3 == r))
    assert sorted(current.collect()) == sorted(ingest.latest_ratings(ratings).collect())
