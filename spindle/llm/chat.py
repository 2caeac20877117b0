"""Chat formatting with typed content parts.

A turn is a list of parts: text, images, audio and documents. A visitor turns
each part into its place in the prompt, either escaped text or a placeholder,
and records what the placeholder stands for and how many tokens it expands to.
The template marks turns with control strings. Both characters they could be
confused over are escaped inside texts, so a formatted conversation can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS = "array<struct<kind: string, text: string, ref: string, units: double>>"
ATTACHMENTS = "array<struct<kind: string, ref: string, tokens: bigint>>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


class PartVisitor:
    """What each kind of part becomes; ``tokens_per_unit`` sizes attachments.

    Units are image tiles, seconds of audio and pages. Part kinds without a
    size of their own count as documents. Missing units count as one.
    """

    def __init__(self, image: float = 256, audio: float = 25, document: float = 600):
        self.tokens_per_unit = {"image": image, "audio": audio, "document": document}

    def kind(self, part: Column) -> Column:
        known = part["kind"].isin("text", "image", "audio")
        return F.when(known, part["kind"]).otherwise("document")

    def visit(self, part: Column) -> Column:
        """Prompt text of the part."""
        kind = self.kind(part)
        return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<|"), kind, F.lit("|>")))

    def attachment(self, part: Column) -> Column:
        """Reference and expanded token count of an attachment."""
        kind, size = self.kind(part), F.lit(0.0)
        for name, tokens in self.tokens_per_unit.items():
            size = F.when(kind == name, F.lit(float(tokens))).otherwise(size)
        tokens = F.ceil(size * F.coalesce(part["units"], F.lit(1.0)))
        return F.struct(kind.alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame, visitor: PartVisitor | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, from rows ``conv_id, turn, role, parts``.

    ``parts`` has the type ``PARTS``. Returns ``conv_id, formatted, loss,
    attachments``: ``loss`` lists start and length (code points) of the
    ``learn_from`` turns' contents, ``attachments`` the references and token counts
    in the order of their placeholders. Turns follow ``turn``, nulls first; ties
    follow role and text. A null role or missing parts are empty. Rows without
    a ``conv_id`` form one conversation.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce(F.col("parts"), F.lit(None).cast(PARTS), F.array().cast(PARTS))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = F.array_join(F.transform(parts, visitor.visit), "")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), body.alias("body"),
        F.transform(F.filter(parts, lambda p: visitor.kind(p) != "text"), visitor.attachment).alias("files"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("files"))
    length = F.length(F.concat("head", "body", F.lit(END)))
    placed = (rows.withColumn("nth", F.row_number().over(order))
              .withColumn("start", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - length + F.length("head")))
    listed = F.sort_array(F.collect_list(F.struct(
        "nth", F.concat("head", "body", F.lit(END)).alias("said"), "start", F.length("body").alias("length"),
        (F.col("role") == learn_from).alias("learn"), "files")))
    return placed.groupBy("conv_id").agg(listed.alias("turns")).select(
        "conv_id",
        F.array_join("turns.said", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        F.flatten("turns.files").cast(ATTACHMENTS).alias("attachments"))


def plain_text(content: Column) -> Column:
    """Text of formatted content, without placeholders and unescaped."""
    return unescape(F.regexp_replace(content, r"<\|\w+\|>", ""))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``turns`` (role and text) and ``learned`` texts.

    Takes ``conv_id, formatted, loss`` and keeps all columns.
    """
    said = F.filter(F.split("formatted", r"<\|end\|>"), lambda s: s != "")

    def turn(one: Column) -> Column:
        role = F.substring_index(F.substring_index(one, TEXT, 1), TURN, -1)
        return F.struct(unescape(role).alias("role"), plain_text(F.substring_index(one, TEXT, -1)).alias("text"))

    learned = F.transform("loss", lambda s: plain_text(
        F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    return chats.withColumns({"turns": F.transform(said, turn), "learned": learned})


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold when read back, one row each."""
    all_text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
