"""Words, as every operator of this package counts them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 these are the bytes that
``bytes.split()`` splits on, so Python code works on the encoded text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
