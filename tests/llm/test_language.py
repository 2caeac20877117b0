"""Language identification: held-out accuracy and weak texts carried by other evidence."""

import os
import random

from pyspark.sql import functions as F

from spindle.llm.corpus import read_corpus
from spindle.llm.language import document_evidence, identify, learn_languages, page_languages


def test_held_out_documents_and_pages(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = read_corpus(spark, base)
    languages, model = learn_languages(docs.where("doc_id % 2 = 0"), 100)
    held_out = docs.where("doc_id % 2 = 1")
    blind = document_evidence(held_out).withColumns({"declared": F.lit(None), "host": F.lit(None)})
    right = identify(blind, languages, model).join(held_out.withColumnRenamed("doc_id", "id"), "id").select(
        F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    pages = page_languages(spark, base)
    assert pages.count() == read_corpus(spark, base, "pages").count()


def test_odd_rows_and_evidence(spark):
    # made-up texts in two alphabets of trigrams
    rows = [(i, ("abc bca cab " if i % 2 else "xyz zyx yzx ") * 9, "aa" if i % 2 else "bb") for i in range(60)]
    languages, model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert languages == ["aa", "bb"]
    seen = [(i, t, lang, "", f"{lang}.host", "host") for i, t, lang in rows]
    seen += [(100, None, "aa", None, None, None), (101, " 12 !", "bb", "", "", ""), (102, "qqq", "aa", "", "aa.host", "host"),
             (102, "qqq", "aa", "", "aa.host", "host"), (103, "abc " * 50000, None, None, "bb.host", "host")]
    df = spark.createDataFrame(seen, "id long, text string, declared string, suffix string, host string, domain string")
    got = {r.id: r for r in identify(df, languages, model).collect()}
    assert all(got[i].language == lang for i, _, lang in rows)
    assert got[100].language == got[101].language == "und"
    assert got[102].language == "aa" and got[103].language == "aa"
    assert identify(df, languages, model).count() == len(seen)
    assert identify(df.limit(0), languages, model).count() == 0
    assert learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))[0] == []
    assert {r.language for r in identify(df, [], model).collect()} == {"und"}


def test_unknown_languages_and_noise_are_rejected(spark, data_dir):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01"))
    languages, model = learn_languages(docs.where("lang <> 'es' and doc_id % 2 = 0"))
    rng = random.Random(3)
    # made-up words in other alphabets and of random letters
    alphabets = ["абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπ", "的一是不了人我在有他这中大来上", "abcdefghijklmnopqrstuvwxyz"]
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 9)))
    noise = [(10**6 + i, " ".join(word(alphabets[i % 4]) for _ in range(20 + 80 * (i % 2))), "en", "s1") for i in range(80)]
    rows = docs.where("doc_id % 2 = 1").select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame(noise, "doc_id long, text string, lang string, source string"))
    got = {r.id: r for r in identify(document_evidence(rows), languages, model).collect()}
    for row in rows.collect():
        known = row.doc_id < 10**6 and row.lang != "es"
        assert (got[row.doc_id].confidence >= 0.5) == known
        assert (got[row.doc_id].language == "und") == (not known)
