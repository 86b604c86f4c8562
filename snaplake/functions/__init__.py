"""Column -> Column expressions shared by every job.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from snaplake.functions.columns import column_or_null, first_present
from snaplake.functions.json_text import (
    json_list,
    normalize_json,
    parse_lenient_json,
    sanitize_nonfinite_json,
)
from snaplake.functions.keys import (
    display_title,
    display_title_trimmed,
    market_id_of,
    outcome_key,
    strip_spaces,
)
from snaplake.functions.numbers import to_number
from snaplake.functions.times import (
    extraction_instant,
    iso_instant_text,
    snapshot_hour,
    to_instant,
)

__all__ = [
    "column_or_null",
    "display_title",
    "display_title_trimmed",
    "extraction_instant",
    "first_present",
    "iso_instant_text",
    "json_list",
    "market_id_of",
    "normalize_json",
    "outcome_key",
    "parse_lenient_json",
    "sanitize_nonfinite_json",
    "snapshot_hour",
    "strip_spaces",
    "to_instant",
    "to_number",
]
