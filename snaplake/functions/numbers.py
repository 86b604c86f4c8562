"""Lenient numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(30,12)"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. NaN, inf and other words do not match.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# The same up to the very end of the text, without a final line break.
BARE_DECIMAL_TEXT = DECIMAL_TEXT.removesuffix("$") + r"\z"

# Java's \s only covers ASCII white space; (?U) widens it to Unicode.
SURROUNDING_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(c, SURROUNDING_WHITESPACE, "")


def to_number(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    """Parse text as a decimal, or NULL.

    The text, trimmed of white space, must be a decimal number with optional
    sign, fraction and exponent; anything else (empty, NaN, inf, junk) gives
    NULL. The cast rounds half up, and values that do not fit the type give
    NULL instead of failing.
    """
    c = F.col(c) if isinstance(c, str) else c
    given = c.cast("string")
    text = strip_whitespace(given)
    # Most numbers have no white space around them, and removing it costs more than the cast.
    return F.when(given.rlike(BARE_DECIMAL_TEXT), given.try_cast(data_type)).when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))
