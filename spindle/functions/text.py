"""Text expressions: cleaning, blank tests and Java-style field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned keyword line may keep: ASCII letters plus the six
# whitespace characters space, tab, line feed, vertical tab, form feed and
# carriage return. Everything else is deleted, not replaced, so "don't"
# becomes "dont" and "cafe" with an accent loses the accented letter.
CLEAN_TEXT_PATTERN = "[^A-Za-z \\t\\n\\x0B\\f\\r]"

# A character above U+0020; a value without one counts as blank.
VISIBLE_CHAR = "[^\\x00-\\x20]"


# Characters with a meaning in a regex; a separator made of one other character is literal.
REGEX_SPECIAL = ".$|()[]{}^?*+\\"


def normalize_text(col: Column, pattern: str = CLEAN_TEXT_PATTERN) -> Column:
    """Delete characters matching ``pattern`` and lower-case ASCII letters."""
    return F.lower(F.regexp_replace(col, pattern, ""))


def has_visible_char(col: Column) -> Column:
    """True when the value holds a character above U+0020 (not blank)."""
    return col.rlike(VISIBLE_CHAR)


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split at every match of the regex ``delimiter`` and drop trailing empty fields.

    This is the field splitting of line-oriented text formats: ``'a,b,,'``
    gives ``['a', 'b']``, an empty value gives one empty field, and a value
    made only of delimiters gives no field at all. Leading and inner empty
    fields are kept. Matches are found from left to right, so where two could
    overlap the first one counts.
    """
    if len(delimiter) == 1 and delimiter not in REGEX_SPECIAL:
        # a plain one-character separator: trimming it first is cheaper than dropping fields
        stripped = F.rtrim(col, F.lit(delimiter))
        fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, delimiter, -1))
    else:
        trailing = lambda all_fields: F.array_position(F.reverse(F.transform(all_fields, lambda f: f != "")), True) - 1
        fields = F.transform(F.array(F.split(col, delimiter, -1)), lambda f: F.slice(
            f, 1, F.when(trailing(f) < 0, 0).otherwise(F.size(f) - trailing(f)).cast("int")))[0]
    return F.when(col == "", F.array(F.lit(""))).otherwise(fields)
