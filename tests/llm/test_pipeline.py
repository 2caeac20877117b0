"""The corpus pipeline on a small table with planted cases and odd rows."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    # made-up words of two languages and a made-up credential
    word = lambda lang: "".join(rng.choice("aeiou" if i % 2 else ("bcdf" if lang == "x" else "mnpq")) for i in range(6))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(i, text("xy"[i % 2], 60), "xy"[i % 2], f"s{i % 5}", 1) for i in range(40)]
    item = text("x", 25)
    rows += [(100, rows[3][1] + " more", "y", "s1", 1), (101, rows[3][1], "y", "s2", 1),
             (102, text("x", 30) + " " + item + " " + text("x", 9), "x", "s3", 1),
             (103, text("x", 40) + " token = 'Zq9Zq9Zq9Zq9Zq9'", "x", "s3", 1),
             (104, "12 34 !!", "x", "s1", 1), (105, "", "x", "s1", 1), (106, None, None, None, None),
             (107, text("y", 30000), "y", "s4", 1)]
    clashing = ["_id", "_row", "_key", "_live", "row", "key0", "found0", "live"]
    schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} int" for c in clashing)
    rows = [(*r, *range(len(clashing))) for r in rows] * 2  # loaded twice
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *clashing]
    assert docs.count() == docs.select("doc_id").distinct().count()
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(40), 103, 107}
    assert "[secret]" in left[103].text and "Zq9" not in left[103].text
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
