"""JSON text handling: lenient page parsing, normalization of list-like fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Either a complete JSON string literal (kept as it is) or a bare non-finite
# number token outside any string. The string branch is written as an unrolled
# loop with possessive quantifiers so long texts do not recurse deeply.
_STRING_OR_NONFINITE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?Infinity|NaN)'
_MARK = "\u0000"

# Blank text: empty or only white space (Unicode-aware).
_BLANK = r"(?U)^\s*$"
_STARTS_LIKE_CONTAINER = r"(?U)^\s*[\[{]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_nonfinite_json(c: Column | str) -> Column:
    """Rewrite bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens as ``null``.

    Tokens inside string literals are left alone. A raw NUL character is never
    valid JSON, so it marks the tokens to replace between passes; text that
    already holds one gives NULL.
    """
    text = _col(c)
    marked = F.regexp_replace(text, _STRING_OR_NONFINITE, "$1" + _MARK + "$2")
    nulled = F.regexp_replace(marked, _MARK + r"(?:-?Infinity|NaN)", "null")
    cleaned = F.regexp_replace(nulled, _MARK, "")
    return F.when(F.instr(text, _MARK) == 0, cleaned)


def parse_lenient_json(c: Column | str) -> Column:
    """Parse text as a variant, accepting bare non-finite numbers as null.

    Unparseable text gives NULL. After this step every value is strict JSON.
    """
    return F.try_parse_json(sanitize_nonfinite_json(c))


def normalize_json(c: Column | str) -> Column:
    """Normalize list-like text to JSON text.

    NULL or blank gives NULL. Text whose first non-blank character is ``[`` or
    ``{`` gives its parsed value when it parses strictly, else a JSON string
    holding the text. Any other text gives a JSON string holding it, so ``12``
    stays the string ``"12"``.
    """
    text = _col(c).cast("string")
    as_string = F.to_json(text.cast("variant"))
    parsed = F.to_json(F.try_parse_json(text))
    return (
        F.when(text.isNull() | text.rlike(_BLANK), F.lit(None).cast("string"))
        .when(text.rlike(_STARTS_LIKE_CONTAINER), F.coalesce(parsed, as_string))
        .otherwise(as_string)
    )


def json_elements(c: Column | str) -> Column:
    """Elements of text that parses strictly as a JSON list, with their JSON types; else NULL."""
    return F.try_variant_get(F.try_parse_json(_col(c).cast("string")), "$", "array<variant>")


def element_text(element: Column | str) -> Column:
    """A JSON element as text: a string's own text, other elements' JSON text, NULL for a JSON null."""
    element = _col(element)
    return F.when(~F.is_variant_null(element), F.try_variant_get(element, "$", "string"))


def json_list(c: Column | str) -> Column:
    """Elements of text that parses strictly as a JSON list, as text; else NULL."""
    return F.transform(json_elements(c), element_text)
