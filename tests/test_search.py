import math
from collections import Counter

import pytest

from spindle.operators.search import best_matches, word_index

# made-up texts: repeated words, ties, stop words only, no lines, a null line
TEXTS = {1: ["Red fox, red hen"], 2: ["the fox", "a dog"], 3: ["the fox", "a dog"], 4: ["the"], 5: [], 6: [None, "hen"],
         7: ["fox " * 50 + "cat"], 8: ["don't  panic"]}
STOP = {"the", "a"}
SEARCHES = {1: ["fox", "hen"], 2: ["dog", "dog", "missing"], 3: ["the"], 4: ["dont"]}


def plain_matches(k):
    words = {i: Counter(w for line in lines if line for w in line.lower().replace(",", "").replace("'", "").split()
                        if w not in STOP) for i, lines in TEXTS.items()}
    mean = sum(map(Counter.total, words.values())) / len(words)
    for search, wanted in SEARCHES.items():
        scores = {}
        for word in set(wanted):
            holders = [i for i in words if word in words[i]]
            rarity = math.log(1 + (len(words) - len(holders) + 0.5) / (len(holders) + 0.5))
            for i in holders:
                n = words[i][word]
                scores[i] = scores.get(i, 0) + rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * words[i].total() / mean))
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]
        yield from ((search, i, rank, pytest.approx(scores[i])) for rank, i in enumerate(best, 1))


@pytest.mark.parametrize("k", [2, 10])
def test_best_matches_equal_plain_scores(spark, k):
    texts = spark.createDataFrame(list(TEXTS.items()), "text_id long, lines array<string>")
    stop = spark.createDataFrame([(w,) for w in [*STOP, None]], "word string")
    found = best_matches(word_index(texts, stop), len(TEXTS), SEARCHES, k)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == list(plain_matches(k))


def test_nothing_to_search(spark):
    index = word_index(spark.createDataFrame([], "text_id long, lines array<string>"))
    assert best_matches(index, 0, SEARCHES).count() == 0
