"""Language-model scores: exact base scores, normalised attention, held-out gain."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindle.llm.attention import BLOCK, MIXTURE, lay_out, train
from spindle.llm.corpus import read_corpus
from spindle.llm.packing import vocabulary_file
from spindle.llm.scoring import Subwords, learn_attention, score_texts, tokenised
from spindle.llm.words import find_words


def test_attention_sums_to_one_and_scores_each_token_in_its_own_text():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 9, n) for n in (1, 16, 0, 17, 40, 15, 32)]
    tokens, first = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    model = train(tokens, first, 9, epochs=2, batch=4)
    anything = np.ones(9, bool)
    together, whole = model.log_probability(*(lay := lay_out(tokens, first, 10, 9)), tokens, anything)
    assert whole == pytest.approx(0, abs=1e-4) and len(lay[1]) == len(tokens)
    for text, low, high in zip(texts, first, first[1:]):
        alone = model.log_probability(*lay_out(text, np.array([0, len(text)]), 10, 9), text, anything)[0]
        assert alone == pytest.approx(together[low:high], abs=1e-4)
    for value in range(9):  # the last token of a text, replaced by every other one
        changed = texts[4].copy()
        changed[-1] = value
        texts[4] = changed
        logs = model.log_probability(*lay_out(changed, np.array([0, 40]), 10, 9), changed, anything)[0]
        rng = logs[-1] if value == 0 else np.logaddexp(rng, logs[-1])
    assert rng == pytest.approx(0, abs=1e-3)


def test_base_scores_and_gain(spark, data_dir):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01")).select("doc_id", "text", F.lit("x").alias("score"))
    odd = spark.createDataFrame([(5000, None, ""), (5001, "", ""), (5002, "\n unseenword ", "")], docs.schema)
    held = F.col("doc_id") % 5 == 2
    got = score_texts(docs.union(odd).repartition(3), held).collect()
    rows = docs.union(odd).collect()
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in rows}
    counts = Counter(w for d, own in words.items() if d % 5 != 2 for w in own)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.held_out == (r.doc_id % 5 == 2)
    gain = [r.score - r.base_score for r in got if r.held_out]
    assert sum(gain) > 0.05 * sum(r.n_tokens for r in got if r.held_out)
    assert sum(g > 0 for g in gain) > 0.8 * len(gain)
    assert score_texts(docs.limit(0), held).count() == 0


def test_all_training_texts_count_however_they_are_dealt(spark, data_dir):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01")).select("doc_id", "text")
    held = F.col("doc_id") % 5 == 2
    scores = lambda df: {r.doc_id: r.score for r in score_texts(df, held).collect()}
    one, many = scores(docs.coalesce(1)), scores(docs.repartition(8))
    assert one.keys() == many.keys() and all(abs(many[d] - s) < 1e-4 * abs(s) for d, s in one.items())


def test_attention_learns_from_texts_beyond_its_start(spark, data_dir):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01")).select("doc_id", "text")
    ranks = vocabulary_file()
    size = len(Subwords(ranks).openers)
    texts = tokenised(docs, F.col("doc_id") % 5 == 2, ranks)
    lists = texts.where("held_out").toArrow().column("tokens").to_pylist()
    tokens, first = np.concatenate(lists), np.cumsum([0, *map(len, lists)])

    def held_out_score(training):
        lay = lay_out(tokens, first, size + 1, size)
        return learn_attention(training, size).log_probability(*lay, tokens, np.ones(size, bool))[0].mean()

    training = texts.where("not held_out")
    beginning = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(20)
    assert held_out_score(training) > held_out_score(beginning) + 0.1


def test_every_part_of_the_attention_learns_from_all_texts(spark):
    # made-up tokens: every seventh text holds others than the rest, in an order of its own
    texts = [[(i + j * (1 + i % 3)) % 20 + 20 * (i % 7 == 0) for j in range(30)] for i in range(700)]
    rows = lambda kept: spark.createDataFrame([(i, t) for i, t in enumerate(texts) if kept(i)], "doc_id long, tokens array<int>")
    last = spark.range(700).orderBy(F.xxhash64("id").desc()).first().id  # a sample by hash would take it last
    whole, part = learn_attention(rows(lambda i: True), 40), learn_attention(rows(lambda i: i != last), 40)
    for name in ("key", "value", "query", "out", "direct", "spread"):
        assert not np.array_equal(getattr(whole, name), getattr(part, name)), name
    again = learn_attention(rows(lambda i: True).repartition(5), 40)
    assert again.value == pytest.approx(whole.value, abs=1e-4)


def test_scores_equal_plain_attention():
    """Every token on its own, with explicit sums over the tokens it can see."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 12, n) for n in (37, 5, 16)]
    tokens, first = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    model = train(tokens, first, 12, epochs=2, batch=4)
    sums = np.zeros((3, 14, MIXTURE), np.float32)
    model.expect(*lay_out(tokens, first, 13, 12), tokens, sums)
    assert sums.sum((1, 2)) == pytest.approx(len(tokens), rel=1e-4)
    model = model.fitted(sums)
    got = model.log_probability(*lay_out(tokens, first, 13, 12), tokens, np.ones(12, bool))[0]
    for text, low in zip(texts, first):
        inputs = [12, *text[:-1]]
        for i, token in enumerate(text):
            seen = range(max(0, i // BLOCK * BLOCK - BLOCK), i + 1)
            weight = [math.exp(model.query[inputs[i]] @ model.key[inputs[j]] + model.position[i % BLOCK, j - i // BLOCK * BLOCK + BLOCK])
                      for j in seen]
            mixed = sum(w * model.value[inputs[j], :-1] for w, j in zip(weight, seen)) / sum(weight)
            choice = np.exp(mixed @ model.out + model.direct[inputs[i]])
            assert got[low + i] == pytest.approx(math.log(choice @ model.spread[token] / choice.sum()), abs=1e-3)


def test_words_are_cut_into_subwords_one_by_one():
    subwords = Subwords(vocabulary_file())
    # made-up texts; the second slice has white space beyond ASCII, which a split by letters would run together
    for texts in (["Don't PANIC  x9y\n\t'tis", "", None, "x9y <|endoftext|> é"], ["a    　　  b x9y", " "]):
        column = pa.array(texts, pa.string())
        tokens, first = subwords.tokens(column, find_words(column, fold_case=True))
        for text, low, high in zip(texts, first, first[1:]):
            words = [w.decode() for w in (text or "").encode().lower().split()]
            assert tokens[low:high].tolist() == [
                t for w in words for t in subwords.encoder.encode_ordinary(" " + w)] + [subwords.end_id]
