import os
import tempfile

from pyspark.sql import types as T

from spindle.sources import text as readers
from spindle.sources.sinks import write_splits

TITLES = T.StructType([T.StructField("course_id", T.IntegerType()), T.StructField("title", T.StringType())])


# every file below is made up for the test, bad lines included on purpose
def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_text_lines_keep_blank_lines(spark):
    d = tempfile.mkdtemp()
    path = _write(d, "a.txt", b"one\n\n  \nfour\n")
    assert [r.value for r in readers.scan_text_lines(spark, path).collect()] == ["one", "", "  ", "four"]


def test_positional_fields_of_several_shards(spark):
    d = tempfile.mkdtemp()
    _write(d, "t-1.csv", b'1,Trailing \n2,"A, B"\n')
    _write(d, "t-2.csv", b"3,x,extra\n")
    rows = readers.scan_fields(spark, os.path.join(d, "t-*.csv"), TITLES).collect()
    assert sorted(map(tuple, rows)) == [(1, "Trailing "), (2, '"A'), (3, "x")]


def test_latin1_catalog(spark):
    d = tempfile.mkdtemp()
    data = "1|Café Noir (1999)|01-Jan-1999||x|0|1\nx|bad id\n".encode("latin-1")
    path = _write(d, "u.item", data)
    rows = readers.scan_latin1_catalog(spark, path).collect()
    assert [(r.item_id, r.title) for r in rows] == [(1, "Café Noir (1999)"), (None, "bad id")]


def test_quoted_names(spark):
    d = tempfile.mkdtemp()
    path = _write(d, "names.txt", b'1 "ALPHA ONE"\n2 BETA TWO\n')
    rows = readers.scan_quoted_names(spark, path).collect()
    assert [(r.id, r.name) for r in rows] == [("1", "ALPHA ONE"), ("2", "BETA")]


def test_tsv_ratings(spark):
    d = tempfile.mkdtemp()
    path = _write(d, "u.data", b"1\t10\t5\t881250949\n2\tx\t3\t1\n")
    rows = readers.scan_tsv_ratings(spark, path).collect()
    assert [(r.user_id, r.item_id, r.rating) for r in rows] == [(1, 10, 5), (2, None, 3)]


def test_write_splits_sorted_tsv(spark):
    rows = [(1, "test", 3, 9, 1), (1, "test", 1, 20, 2), (1, "test", 1, 3, 3), (2, "train", 2, 2, 4)]
    df = spark.createDataFrame(rows, "fold int, split string, user_id bigint, item_id int, line_no bigint")
    out = os.path.join(tempfile.mkdtemp(), "splits")
    write_splits(df, out, "fold", ["user_id", "item_id", "line_no"], ["user_id", "item_id", "line_no"])
    back = spark.read.text(os.path.join(out, "fold=1", "split=test")).collect()
    assert [r.value for r in back] == ["1\t3\t3", "1\t20\t2", "3\t9\t1"]


def test_latin1_catalog_short_first_line(spark):
    d = tempfile.mkdtemp()
    data = "7\n8|Élan (2001)|x|y\n".encode("latin-1")
    rows = readers.scan_latin1_catalog(spark, _write(d, "u.item", data)).collect()
    assert [(r.item_id, r.title) for r in rows] == [(7, None), (8, "Élan (2001)")]


def test_fields_by_position_allow_gaps(spark):
    d = tempfile.mkdtemp()
    os.mkdir(os.path.join(d, "shard=1"))
    _write(os.path.join(d, "shard=1"), "part.csv", b"1,Trailing ,x\n,no id\n3,\nbad,row\n5\n")
    rows = readers.scan_fields(spark, d, TITLES).collect()
    assert [tuple(r) for r in rows] == [(1, "Trailing "), (None, "no id"), (3, None), (None, "row"), (5, None)]
