from spindle.operators import graph
from spindle.plans import graph as plans

# made-up adjacency lines for the test, with stray spaces on purpose
LINES = ["1 2 3 ", "1 4", "2 1 3 4", "3 1 1", "4", "5 ", "6"]


def _setup(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id bigint, value string")
    names = spark.createDataFrame([(str(i), f"N{i}") for i in range(1, 6)], "id string, name string")
    return lines, names


def _degrees(lines, skip_empty=False):
    return {r.id: r.connections for r in
            graph.node_degrees(graph.line_degrees(lines, skip_empty=skip_empty)).collect()}


def test_default_degrees_and_extremes(spark):
    lines, names = _setup(spark)
    assert _degrees(lines) == {"1": 4, "2": 3, "3": 2, "4": 0, "5": 1, "6": 0}
    deg = graph.node_degrees(graph.line_degrees(lines))
    top = graph.by_name(graph.join_names(graph.rows_at_extreme(deg, "max"), names)).collect()
    low = graph.by_name(graph.join_names(graph.rows_at_extreme(deg, "min"), names)).collect()
    assert [r.id for r in top] == ["1"]
    # node 6 ties at the minimum but has no name row, so it yields no row
    assert [r.id for r in low] == ["4"]


def test_skip_empty_pieces(spark):
    lines, names = _setup(spark)
    assert _degrees(lines, skip_empty=True) == {"1": 3, "2": 3, "3": 2, "4": 0, "5": 0, "6": 0}
    deg = graph.node_degrees(graph.line_degrees(lines, skip_empty=True))
    top = graph.by_name(graph.join_names(graph.rows_at_extreme(deg, "max"), names)).collect()
    low = graph.by_name(graph.join_names(graph.rows_at_extreme(deg, "min"), names)).collect()
    assert [r.id for r in top] == ["1", "2"]
    assert [r.id for r in low] == ["4", "5"]


def test_ids_are_text_and_empty_line_is_a_node(spark):
    lines = spark.createDataFrame([(1, "007 1"), (2, "7 1 2"), (3, "")], "line_id bigint, value string")
    assert _degrees(lines) == {"007": 1, "7": 2, "": 0}


def test_empty_input_gives_no_rows(spark):
    lines = spark.createDataFrame([], "line_id bigint, value string")
    deg = graph.node_degrees(graph.line_degrees(lines))
    assert graph.rows_at_extreme(deg, "max").collect() == []
    ext = graph.degree_extremes(deg).collect()
    assert [(r.min_connections, r.max_connections) for r in ext] == [(None, None)]


def test_steps_follow_links_in_both_directions(spark):
    # made-up lines: a chain 1-2-3-4 with a shortcut 1-5-4, a separate pair 8-9 and a node 07 unlike 7
    values = ["2 1 3", "4  3 5 ", "5 1 5", "8 9", "07 4", "7", ""]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r.id: r.steps for r in graph.steps_from(lines, "1").collect()} == {
        "1": 0, "2": 1, "5": 1, "3": 2, "4": 2, "07": 3}
    assert [tuple(r) for r in graph.steps_from(lines, "7").collect()] == [("7", 0)]
    assert graph.steps_from(lines, "6").collect() == []


def test_steps_along_a_long_chain(spark):
    lines = spark.createDataFrame([(f"{i + 1} {i}",) for i in range(12)], "value string")
    assert {r.id: r.steps for r in graph.steps_from(lines, "0").collect()} == {str(i): i for i in range(13)}


def test_separation_from_raw_files(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("1 2 3\n3 4\n")
    # made-up names: one listed twice, one ending in a backslash, one missing
    (tmp_path / "names.txt").write_text('1 "ZED ONE"\n1 "ACE ONE"\n2 "TWO\\"\n3 \n')
    rows = plans.degrees_of_separation(spark, str(tmp_path / "lines.txt"), str(tmp_path / "names.txt")).collect()
    assert sorted(map(tuple, rows)) == [("1", 0, "ACE ONE"), ("2", 1, "TWO\\"), ("3", 1, None), ("4", 2, None)]
