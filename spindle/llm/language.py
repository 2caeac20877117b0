"""Language identification from several kinds of evidence.

Letter trigrams give the likelihood of the text in each language. Pages and
documents also say what language they are in (markup, address) and sit on a
host with a habit. How far each of these can be trusted is counted over the
whole corpus: how often a declared language or an address suffix goes with each
language that the text itself suggests, and how a host's texts are spread over
languages. A host with few texts leans on its domain, and a small domain on the
corpus. Bayes' rule adds it all up.

A text may also be in none of the languages, or be noise. Its trigrams are then
taken to be a third as far above chance as those of a language's own texts. This
is judged against all languages together, so a text that mixes them is not strange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.corpus import read_corpus
from spindle.llm.words import slices, text_bytes
from spindle.session import checkpoint_table

SAMPLE_PER_LANGUAGE = 1000
SLOT_BITS = 15
SMOOTHING = 10.0
UNKNOWN = "und"
OTHER_SHARE = 0.01  # texts expected to be in no known language
# letters fold to lower case, bytes of other scripts stay, everything else separates words
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of every letter trigram and the text it is in; runs of separators count once."""
    raw, bounds = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    letters = _LETTERS[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (owner[1:] != owner[:-1])
    letters, owner = letters[keep].astype(np.uint32), owner[keep]
    grams = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    inside = owner[2:] == owner[:-2]
    slots = (grams[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
    return slots, owner[2:][inside]


def _trigram_counts(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                slots, owner = trigram_slots(part.column("text"))
                label = np.array([languages.index(x) for x in part.column("lang").to_pylist()], np.int64)
                total += np.bincount((label[owner] << SLOT_BITS) + slots, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])
    return run


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` and the log probability of each trigram slot in them.

    Learns from at most ``per_language`` texts of each language, chosen by a hash of
    ``doc_id``. Rows without an id, text or language are not used.
    """
    usable = labelled.where("lang is not null and doc_id is not null and length(text) > 0")
    # about twice the texts needed pass this draw, so that no task ranks a whole language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))  # one row per language
    drawn = usable.select("lang", "doc_id", place.alias("place")).join(F.broadcast(sizes), "lang").where(
        F.col("place") / (1 << 30) * F.col("texts") < 2 * per_language)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = checkpoint_table(drawn.withColumn("n", F.row_number().over(order))
                              .where(F.col("n") <= per_language).select("lang", "doc_id").distinct(), "sample")
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())  # one row per language
    counts = np.zeros(len(languages) << SLOT_BITS)
    found = (usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
             .mapInArrow(_trigram_counts(languages), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")))
    table = found.toArrow()  # at most one row per language and slot
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    counts = counts.reshape(len(languages), 1 << SLOT_BITS) + 0.5
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def other_level(model: np.ndarray) -> float:
    """Log probability per trigram of a text in no known language.

    It lies between an even spread over all slots and what the languages' own texts
    reach on average, a third of the way up.
    """
    share = np.exp(model.astype(float))
    share -= share.min(1, keepdims=True)  # smoothing is not part of the texts
    own = (share * model).sum(1) / np.maximum(share.sum(1), 1e-300)
    return float((own.mean() - 2 * np.log(model.shape[1])) / 3)


def _likelihoods(model: np.ndarray):
    strange = other_level(model) - np.log(np.exp(model.astype(float)).mean(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                slots, owner = trigram_slots(part.column("text"))
                # neighbouring trigrams overlap, so each counts for a third
                sums = np.stack([np.bincount(owner, row[slots], len(part)) / 3 for row in model], 1)
                n = np.bincount(owner, minlength=len(part))
                other = np.bincount(owner, strange[slots], len(part)) / 3 + np.log(OTHER_SHARE)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "text"), pa.array(n), pa.array(other),
                     pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(model)).cast(pa.list_(pa.float64()))],
                    [*(c for c in part.schema.names if c != "text"), "trigrams", "other", "likelihood"])
    return run


def _spread(texts: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Texts per language and key, as one array per key."""
    counts = [F.coalesce(F.sum((F.col("guess") == i).cast("double")), F.lit(0.0)) for i in range(languages)]
    return texts.groupBy(*keys).agg(F.array(*counts).alias("counts"))


def _blend(counts: str, parent: Column | str) -> Column:
    """Counts smoothed towards the distribution of the level above."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(counts, parent, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify(texts: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Language of every row of ``id, text, declared, suffix, host, domain``.

    Returns ``id, language, confidence, text_language, trigrams``. Missing
    evidence counts as a value of its own. A text without letters has no
    language of its own: it and a corpus without known languages give ``und``, and so does
    a text that fits no known language. ``confidence`` is the probability of the best known
    language, with none of them as one of the choices.
    """
    kept = "id long, declared string, suffix string, host string, domain string"
    texts = texts.select(F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                           for c in ("declared", "suffix", "host", "domain")))
    if not languages:
        return texts.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"),
                            F.lit(UNKNOWN).alias("text_language"), F.lit(0).cast("long").alias("trigrams"))
    k = len(languages)
    scored = checkpoint_table(texts.mapInArrow(
        _likelihoods(model), f"{kept}, trigrams long, other double, likelihood array<double>").withColumn(
        "guess", F.when((F.col("trigrams") > 0) & (F.col("other") <= 0),
                        F.array_position("likelihood", F.array_max("likelihood")) - 1)),
        "likelihoods")
    totals = np.array(_spread(scored, [], k).first().counts or [0.0] * k) + SMOOTHING / k
    corpus = F.array(*map(F.lit, (totals / totals.sum()).tolist()))
    domains = _spread(scored, ["domain"], k).select("domain", _blend("counts", corpus).alias("of_domain"))
    # written before it is joined, so that Spark can split the rows of a very common host
    hosts = checkpoint_table(_spread(scored, ["domain", "host"], k).join(domains, "domain").select(
        "domain", "host", _blend("counts", "of_domain").alias("prior")), "hosts")
    fused = scored.join(hosts, ["domain", "host"])
    evidence = F.zip_with("likelihood", "prior", lambda a, p: a + F.log(p))
    for name in ("declared", "suffix"):
        # P(value | language) up to a factor that is the same for all languages
        seen = checkpoint_table(_spread(scored, [name], k).select(
            name, F.zip_with(_blend("counts", corpus), corpus, lambda p, c: F.log(p / c)).alias(f"by_{name}")), name)
        fused = fused.join(seen, name)
        evidence = F.zip_with(evidence, f"by_{name}", lambda a, b: a + b)
    fused = fused.withColumn("evidence", evidence).withColumn("most", F.array_max("evidence"))
    names = F.array(*map(F.lit, languages))
    total = F.aggregate("evidence", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))
    total *= 1 + F.exp("other")  # odds of no known language
    known = F.col("trigrams") > 0
    return fused.select(
        "id",
        F.when(known & (F.col("other") <= 0), names[F.array_position("evidence", F.col("most")).cast("int") - 1])
        .otherwise(UNKNOWN)
        .alias("language"),
        F.when(known, 1 / total).otherwise(0.0).alias("confidence"),
        F.when(F.col("guess").isNotNull(), names[F.col("guess").cast("int")]).otherwise(UNKNOWN).alias("text_language"), "trigrams")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, address suffix, host and domain of web pages (``page_id, url, html``)."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    path_language = F.lower(F.regexp_extract("url", r"^\w+://[^/]+/([A-Za-z]{2})(?:[/?#-]|$)", 1))
    return pages.select(
        F.col("page_id").alias("id"), text.alias("text"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1)).alias("declared"),
        F.when(path_language != "", path_language).otherwise(F.substring_index(host, ".", -1)).alias("suffix"),
        host.alias("host"), F.substring_index(host, ".", -2).alias("domain"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same for documents, whose ``source`` stands for the host and ``lang`` for the declaration."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.lit("").alias("suffix"), F.col("source").alias("host"), F.lit("").alias("domain"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every web page; text likelihoods are learnt from labelled documents."""
    languages, model = learn_languages(read_corpus(spark, base))
    return identify(page_evidence(read_corpus(spark, base, "pages")), languages, model).withColumnRenamed("id", "page_id")
