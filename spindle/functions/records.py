"""Expressions for comma-separated records: id, text, letter, int, double, flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.functions.text import split_dropping_trailing

# Field separator of record lines, as a regex.
RECORD_SEPARATOR = ","
# A calendar date embedded in record text, YYYY-MM-DD.
DATE_PATTERN = "\\d{4}-\\d{2}-\\d{2}"
# A signed decimal integer (field 4) and a decimal number (field 5).
INT_TEXT = "^[+-]?[0-9]+\\z"
NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
RECORD_FIELD_COUNT = 6
RECORD_COLUMNS = ("id", "str_value", "letter", "int_value", "double_value", "bool_value")


def record_parts(value: Column, separator: str = RECORD_SEPARATOR) -> Column:
    """The fields of a record line, trailing empty fields dropped."""
    return split_dropping_trailing(value, separator)


def record_is_well_formed(parts: Column) -> Column:
    """At least six fields, a non-empty letter field, a 32-bit int field 4 and a number field 5."""
    int_text = F.get(parts, 3)
    num_text = F.get(parts, 4)
    return F.coalesce(
        (F.size(parts) >= RECORD_FIELD_COUNT)
        & (F.get(parts, 2) != "")
        & int_text.rlike(INT_TEXT)
        & int_text.try_cast("int").isNotNull()
        & num_text.rlike(NUMBER_TEXT)
        & num_text.try_cast("double").isNotNull(),
        F.lit(False),
    )


def record_columns(parts: Column) -> list[Column]:
    """The six typed record columns from well-formed ``parts``.

    Only ``true`` in any letter case is a true flag, so ``yes`` is false.
    """
    return [
        F.get(parts, 0).alias("id"),
        F.get(parts, 1).alias("str_value"),
        F.substring(F.get(parts, 2), 1, 1).alias("letter"),
        F.get(parts, 3).try_cast("int").alias("int_value"),
        F.get(parts, 4).try_cast("double").alias("double_value"),
        F.coalesce(F.lower(F.get(parts, 5)) == "true", F.lit(False)).alias("bool_value"),
    ]


def date_fragments(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Pieces of ``text`` between embedded dates.

    A leading empty piece stays and trailing empty pieces go; an empty text
    is one empty piece and a text made only of dates has none.
    """
    return split_dropping_trailing(text, pattern)


def as_text(col: Column) -> Column:
    """A value as record text; null prints as ``null``.

    Doubles print in the JVM's shortest round-trip form: plain between 1e-3
    and 1e7 (``0.5``, ``0.0``) and ``d.dddE-n`` outside (``1.0E-4``).
    """
    return F.coalesce(col.cast("string"), F.lit("null"))


def double_text(col: Column) -> Column:
    """A double with the fewest digits that read back to it; null stays null.

    Below 1e-3 and from 1e7 upwards the JVM's own text can have more digits than
    needed, so the shortest of all digit counts that reads back is taken there.
    """
    tries = F.array(*[F.format_string(f"%.{digits}e", col) for digits in range(17)])
    short = F.filter(tries, lambda text: text.cast("double") == col)[0]
    whole = F.regexp_replace(short, r"^(-?\d)e", "$1.0e")
    size = F.abs(col)
    scientific = ((size > 0) & (size < 1e-3)) | size.between(1e7, 1.7976931348623157e308)
    return F.when(scientific, F.regexp_replace(whole, r"e\+?(-?)0*", "E$1")).otherwise(col.cast("string"))


def record_line(cols: list[Column], separator: str = ",") -> Column:
    """Join record fields into one unescaped line, nulls printed as ``null``."""
    return F.concat_ws(separator, *[as_text(c) for c in cols])


def record_fingerprint(str_value: Column, letter: Column, int_value: Column,
                       double_value: Column, bool_value: Column) -> Column:
    """Lower-case hex SHA-1 of the record's text with a null id in front.

    The id is hashed before it exists, so the hashed text always starts
    with ``null,``.
    """
    line = record_line([F.lit(None).cast("string"), str_value, letter, int_value,
                        double_text(double_value), bool_value])
    return F.sha1(F.encode(line, "UTF-8"))
