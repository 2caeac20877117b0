"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, applies one operator of
``spindle.llm`` and is written as Parquet before the next one reads it, so a lost
executor costs part of one stage. All but the last return the columns of
``documents``. Stages accept nulls, empty texts, repeated rows and further columns
of any name: what an operator cannot judge stays in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import each_once, read_corpus, without_rows
from spindle.llm.decontaminate import without_leaks
from spindle.llm.language import document_evidence, identify, learn_languages
from spindle.llm.packing import pack
from spindle.llm.secrets import mask_secrets
from spindle.llm.similarity_join import group_similar
from spindle.session import checkpoint_table

LEAST_CONFIDENCE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, are in no known language or fit none better than all others together."""
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    languages, model = learn_languages(docs)
    found = identify(document_evidence(docs.withColumn("doc_id", row)), languages, model)
    rejected = checkpoint_table(found.where(F.col("confidence") < LEAST_CONFIDENCE).select("id"), "rejected")
    return without_rows(docs, rejected, [row])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates, and one of each repeated row."""
    docs = each_once(docs)
    surplus = checkpoint_table(group_similar(docs).where("component_id <> doc_id").select("doc_id"), "surplus")
    return without_rows(docs, surplus, [F.col("doc_id").cast("long")])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; ``source`` owns its documents."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place them in sequences of 1,024 tokens."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
