import pytest
from pyspark.sql import functions as F

from spindle.operators import logs

# made-up log lines for the test; the last four are malformed on purpose
LINES = ["WARN: Mon 1 Jan 10:15:00", "WARN: Tue 2 Jan", "ERROR: Tue 2 Jan", "warn: Wed 3 Jan",
         "WARN::x", "WARN:", "no colon", "", "ERROR::"]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_parse_and_set_aside(spark):
    parsed, malformed = logs.split_log_lines(_lines(spark, LINES))
    got = [(r.level, r.date_text) for r in parsed.orderBy("line_id").collect()]
    assert got == [("WARN", " Mon 1 Jan 10"), ("WARN", " Tue 2 Jan"), ("ERROR", " Tue 2 Jan"),
                   ("warn", " Wed 3 Jan"), ("WARN", "")]
    assert sorted(r.value for r in malformed.collect()) == ["", "ERROR::", "WARN:", "no colon"]
    summary = {r.level: (r.n, r.n_levels) for r in
               logs.with_level_total(logs.level_counts(parsed)).collect()}
    assert summary == {"WARN": (3, 3), "ERROR": (1, 3), "warn": (1, 3)}


def test_dates_by_level_matches_brute_force(spark):
    values = [f"{lvl}: d{(i * 7) % 5}" for i, lvl in enumerate(["A", "B", "A", "A", "C"] * 40)]
    parsed, _ = logs.split_log_lines(_lines(spark, values))
    got = {r.level: r.date_texts for r in logs.dates_by_level(parsed).collect()}
    brute = {r.level: sorted(r.d) for r in
             parsed.groupBy("level").agg(F.collect_list("date_text").alias("d")).collect()}
    assert got == brute


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partition_profile_totals(spark, parts):
    lines = _lines(spark, LINES * 10).repartition(parts)
    prof = logs.partition_profile(lines, key_partitions=4).collect()
    totals = {}
    for r in prof:
        totals[r.stage] = totals.get(r.stage, 0) + r.n_rows
    assert totals == {"scan": 90, "project": 50, "shuffle": 50}
    assert all(r.partition_id < 4 for r in prof if r.stage == "shuffle")


def test_null_line_is_set_aside(spark):
    lines = spark.createDataFrame([(1, None), (2, "INFO: x")], "line_id bigint, value string")
    parsed, malformed = logs.split_log_lines(lines)
    assert [r.line_id for r in parsed.collect()] == [2]
    assert [r.line_id for r in malformed.collect()] == [1]
