import pytest
from pyspark.sql import functions as F

from spindle.functions.records import date_fragments, double_text
from spindle.operators import records as rec

# made-up record lines for the test; several are malformed on purpose
LINES = ["r1,a2020-01-01b2021-02-03,x,10,0.5,true", "r2,2020-01-01,x,100,0.25,TRUE",
         "r3,2020-01-01z,y,1,0.125,yes", "r4,,y,2147483647,0.25,false", "r5,a,b,x,1,0.5,true",
         "r6,s,l,1,0.5,", "r7,s,l,12a,0.5,true", "r8,s,l,2147483648,0.5,true", "r9,s,l", ""]


def _lines(spark, values, parts=1):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")
    return df.repartition(parts)


def test_parse_flags_and_malformed(spark):
    records, malformed = rec.split_record_lines(_lines(spark, LINES))
    got = {r.id: (r.letter, r.int_value, r.double_value, r.bool_value) for r in records.collect()}
    assert got == {"r1": ("x", 10, 0.5, True), "r2": ("x", 100, 0.25, True),
                   "r3": ("y", 1, 0.125, False), "r4": ("y", 2147483647, 0.25, False)}
    assert malformed.count() == 6
    assert [r.total for r in rec.global_sum(records).collect()] == [1.125]
    assert sorted((r.bool_value, r.n) for r in rec.count_by_flag(records).collect()) == [
        (False, 2), (True, 2)]


@pytest.mark.parametrize("parts", [1, 4])
def test_fragments_and_totals(spark, parts):
    records, _ = rec.split_record_lines(_lines(spark, LINES, parts))
    frags = rec.fragments(records)
    pieces = sorted((r.id, r.piece_no, r.str_value) for r in frags.collect())
    assert pieces == [("r1", 1, "a"), ("r1", 2, "b"), ("r3", 1, ""), ("r3", 2, "z"), ("r4", 1, "")]
    sums = {r.letter: (r.int_sum, r.double_sum) for r in rec.sums_by_key(frags).collect()}
    assert sums == {"x": (20, 1.0), "y": (2147483649, 0.5)}
    wrapped = {r.letter: r.int_sum for r in rec.sums_by_key(frags, wrap32=True).collect()}
    assert wrapped == {"x": 20, "y": -2147483647}


def test_fragments_of_adjoining_and_overlapping_dates(spark):
    # made-up texts, each cut where the first date from the left ends
    texts = {"2025-01-0120-03-04": ["", "20-03-04"], "a2025-01-012025-01-02": ["a"], "2025-01-012025-01-02b": ["", "", "b"],
             "2025-01-02": [], "": [""], "12025-01-02x2025-01-0": ["1", "x2025-01-0"]}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in df.select("t", date_fragments(F.col("t")).alias("p")).collect()} == texts


def test_numbers_with_a_line_feed_are_malformed(spark):
    _, bad = rec.split_record_lines(_lines(spark, ["a,s,x,12\n,0.5,true", "a,s,x,12,0.5\n,true", "a,s\n,x,12,0.5,true"]))
    assert sorted(r.line_id for r in bad.collect()) == [0, 1]


def test_fingerprint_has_null_id_prefix(spark):
    df = spark.createDataFrame([(1, "ignored", "abc", "q", 7, 0.5, True)],
                               "line_id bigint, id string, str_value string, letter string, "
                               "int_value int, double_value double, bool_value boolean")
    got = rec.fingerprint(df).collect()[0].fingerprint
    assert got == "a09f844d4c503379d154165fde3d0fb01d58bb39"


def test_serialize_then_parse_round_trip(spark):
    comma_free = ["id1,abc,q,7,0.5,true", "id2,,z,-3,1.0E-4,false", "id3,x2020-01-01,e,0,0.0,true",
                  "id4,y,k,2147483647,12345.678,false"]
    records, _ = rec.split_record_lines(_lines(spark, comma_free))
    lines = rec.serialize(records).withColumnRenamed("line", "value")
    assert sorted(r.value for r in lines.collect()) == sorted(comma_free)
    again, bad = rec.split_record_lines(lines)
    assert bad.count() == 0
    assert sorted(again.collect()) == sorted(records.collect())


def test_report_line_format(spark):
    df = spark.createDataFrame([("a", 3, 0.0078125)], "letter string, int_sum bigint, double_sum double")
    line = rec.format_report(df, rec.LETTER_TOTALS_TEMPLATE, "letter", "int_sum", "double_sum")
    assert line.collect()[0].line == "for: a\t3 ints\t0.007813 doubles"
    assert rec.pair_with_measure(
        df.select(F.lit(1).alias("line_id"), F.lit("i").alias("id"), F.lit("s").alias("str_value"),
                  "letter", F.lit(1).alias("int_value"), F.col("double_sum").alias("double_value"),
                  F.lit(True).alias("bool_value"))).collect()[0].record.letter == "a"


def test_other_separator(spark):
    # made-up semicolon-separated records
    records, bad = rec.split_record_lines(_lines(spark, ["a;s;x;1;0.5;true", "b;s;y;z;0.5;true"]),
                                          separator=";")
    assert [(r.id, r.int_value) for r in records.collect()] == [("a", 1)]
    assert bad.count() == 1


def test_doubles_print_with_the_fewest_digits(spark):
    values = [7.19e21, 2.0e7, 1.0e10, -1.2345678e300, 12345678.9, 0.5, 1.0e-4, 123.25, None, float("inf"), 9007199254740993.0, 2.0**-45, -(2.0**-44), 5e-324, 0.0, 1.25e-5]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.t for r in df.select(double_text(F.col("d")).alias("t")).collect()]
    assert got == ["7.19E21", "2.0E7", "1.0E10", "-1.2345678E300", "1.23456789E7", "0.5", "1.0E-4", "123.25", None,
                   "Infinity", "9.007199254740992E15", "2.842170943040401E-14", "-5.684341886080802E-14",
                   "5.0E-324", "0.0", "1.25E-5"]
