"""Credentials in texts, judged by who else holds them.

Patterns find candidates: values assigned to names such as ``password``, access
key ids, long hexadecimal strings and opaque tokens. Their hashes are then
counted over the whole corpus by distinct repository and owner. A value that
many owners hold is an example copied from documentation; a value that belongs
to few looks live. Opaque tokens are only reported when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.corpus import match_rows, read_corpus
from spindle.session import checkpoint_table

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 100
MASK = "[secret]"
# kind: (pattern, capture group of the value, least length of the value, repeats of the last class that takes,
# a character class or string that every such match needs and most texts lack)
PATTERNS = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]%s))", 2, 12, 12, "[:=]"),
    "access": (r"AKIA[A-Z0-9]%s", 0, 18, 14, "AKIA"),
    "hex": (r"[0-9a-f]%s", 0, 16, 16, ""),
    "opaque": (r"[A-Za-z0-9+/_-]%s", 0, 24, 24, "[0-9]"),
}
# an opaque token mixes digits, upper-case and lower-case letters
OPAQUE = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"
SPANS = "array<struct<start: int, kind_no: int, end: int, kind: string, value: string>>"


def find_pattern(text: Column, number: int, kind: str) -> Column:
    """Matches of one kind, leftmost first and without overlaps, as ``SPANS``.

    Each hit is taken together with the text since the previous one, so that
    the lengths of these pieces add up to positions in code points.
    """
    pattern, group, least, repeats, needed = PATTERNS[kind]
    likely = text.rlike(pattern % f"{{{repeats}}}")
    if needed:
        likely = text.rlike(needed) & likely
    piece = F.lit(rf"\G((?s:.*?))({pattern % '+'})")
    pieces = F.arrays_zip(F.regexp_extract_all(text, piece, F.lit(0)).alias("piece"),
                          F.regexp_extract_all(text, piece, F.lit(2)).alias("hit"),
                          F.regexp_extract_all(text, piece, F.lit(2 + group)).alias("value"))

    def add(state: Column, one: Column) -> Column:
        end = state["at"] + F.length(one["piece"])
        span = F.struct((end - F.length(one["hit"])).alias("start"), F.lit(number).alias("kind_no"),
                        end.alias("end"), F.lit(kind).alias("kind"), one["value"].alias("value"))
        wanted = F.length(one["hit" if group == 0 else "value"]) >= least
        if kind == "opaque":
            wanted &= one["value"].rlike(OPAQUE)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    return F.when(likely, F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                                      lambda state: state["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Credentials of every document, each judged ``live`` or ``example``.

    A value is an example if many owners hold it, or if it stands in very many repositories, even
    of one owner.

    ``owner`` and ``repository`` name the columns that say where a document
    comes from; null counts as one owner of its own. Returns ``doc_id, text_key,
    spans`` per input row, ``spans`` being an array of ``start, kind_no, end, kind,
    live, owners, repositories`` in text order (code points, end exclusive). A null or empty text has
    none. ``text_key`` tells rows with one ``doc_id`` and different texts apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = checkpoint_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(find_pattern(text, i, kind) for i, kind in enumerate(PATTERNS))).alias("spans")), "candidates")
    each = found.select("doc_id", "text_key", "owner", "repository", F.explode("spans").alias("span")).withColumn(
        "hash", F.sha2("span.value", 256))
    # written before it is joined, so that Spark can split the rows of a very common value
    held = checkpoint_table(each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
            .groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")), "owners")
    judged = (each.join(held, "hash").withColumn("live", (F.col("owners") < example_owners) & (
        F.col("repositories") < example_repositories))
              .where("live or span.kind <> 'opaque'")
              .groupBy("doc_id", "text_key")
              .agg(F.sort_array(F.collect_set(F.struct(
                  "span.start", "span.kind_no", "span.end", "span.kind", "live", "owners",
                  "repositories"))).alias("spans")))
    return found.select("doc_id", "text_key").join(
        judged.withColumnsRenamed({"doc_id": "id", "text_key": "key"}),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "text_key", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """``docs`` with live-looking credentials masked; other columns and clean texts stay as they are."""
    live = (find_secrets(docs, owner, repository, example_owners, example_repositories)
            .select("doc_id", "text_key", F.filter("spans", lambda s: s["live"]).alias("live"))
            .where(F.size("live") > 0).distinct())
    text, none = F.col("row.text"), F.lit("")

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]  # it overlaps the span before it
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["text"], F.when(inside, none).otherwise(F.concat(gap, F.lit(MASK)))).alias("text"))

    masked = F.aggregate("live", F.struct(F.lit(0).alias("at"), none.alias("text")), add,
                         lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return match_rows(docs, live, "left").withColumn("row", F.when(F.col("live").isNull(), F.col("row")).otherwise(
        F.col("row").withField("text", masked))).select("row.*")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials of all documents: counts per kind, a digest of the pattern matches and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_corpus(spark, base)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
