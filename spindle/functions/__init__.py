"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from spindle.functions.text import (
    CLEAN_TEXT_PATTERN,
    has_visible_char,
    normalize_text,
    split_dropping_trailing,
)

__all__ = ["CLEAN_TEXT_PATTERN", "has_visible_char", "normalize_text", "split_dropping_trailing"]
