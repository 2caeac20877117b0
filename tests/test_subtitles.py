import pytest

from spindle.operators.subtitles import cues

TIME = "00:00:01,500 --> 01:02:03,004"
# made-up subtitle lines: a cue without a number, one cut off by the next, stray spaces, a bad time line
LINES = [TIME, "first", " ", "", "outside", "2", TIME, "3", "99:00:00,000 --> 00:00:00,001", "", TIME + " ", "x", TIME]


@pytest.mark.parametrize("slices", [1, 4, 13])
def test_cues(spark, slices):
    lines = spark.createDataFrame([(10 * i, v) for i, v in enumerate(LINES)], "line_id bigint, value string")
    assert sorted(map(tuple, cues(lines, slices).collect())) == [
        (0, None, 1500, 3723004, 2, "first\n "),
        (60, "2", 1500, 3723004, 1, "3"),
        (80, "3", 356400000, 1, 0, ""),
        (120, "x", 1500, 3723004, 0, ""),
    ]


def test_a_cue_may_run_across_slices(spark):
    text = [f"line {i}" for i in range(200)]
    lines = spark.createDataFrame(list(enumerate(["7", TIME, *text])), "line_id bigint, value string")
    [cue] = cues(lines, 9).collect()
    assert (cue.line_id, cue.cue_no, cue.n_lines, cue.text) == (1, "7", 200, "\n".join(text))
