import os

from spindle.operators import text
from spindle.plans import keywords

# made-up subtitle lines for the test, with tabs, punctuation and an accent
LINES = ["The cat, the HAT!", "00:01:02 --> 00:01:05", "don't  re-run café", "cat\that", "",
         "cat \t dog"]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_cleaning_tabs_and_stop_words(spark):
    stop = spark.createDataFrame([("the",), ("the",), ("Dog",)], "word string")
    words = text.remove_stopwords(text.tokenize(_lines(spark, LINES)), stop)
    got = [(r.word, r.n) for r in text.top_k_counts(text.word_counts(words), 10).collect()]
    assert got == [("cat", 2), ("caf", 1), ("cat\that", 1), ("dog", 1), ("dont", 1),
                   ("hat", 1), ("rerun", 1)]


def test_no_stop_list_filters_nothing(spark):
    words = text.remove_stopwords(text.tokenize(_lines(spark, ["the the a"])), None)
    assert sorted((r.word, r.n) for r in text.word_counts(words).collect()) == [("a", 1), ("the", 2)]


def test_stop_word_hits_exact_match(spark):
    stop = spark.createDataFrame([("the",), ("The",), ("the ",), (" of",), ("of",)], "word string")
    words = text.keep_stopwords(text.tokenize(_lines(spark, ["The of OF the x", "of\tthe"])), stop)
    got = sorted((r.word, r.n) for r in text.word_counts(words).collect())
    assert got == [("of", 2), ("the", 2)]


def test_approx_top_keywords_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r.word: r.n for r in keywords.word_counts(spark, base).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    approx = keywords.approx_top_keywords(spark, base).collect()
    assert len(approx) <= 10 and len({r.word for r in approx}) == len(approx)
    for r in approx:
        assert abs(r.n - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c10 - 0.002 * total
    returned = {r.word for r in approx}
    for w, c in exact.items():
        if c >= c10 + 0.002 * total:
            assert w in returned
