"""Market records landed as API pages: unwrap, filter, stamp and flatten them.

A page body is a JSON list of records, an object whose ``data`` member is that
list, or one bare record. Records are kept as a variant column (``rec``) so any
field, known or new, can be read without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from snaplake.functions.json_text import sanitize_nonfinite_json
from snaplake.functions.times import iso_instant_text
from snaplake.session import prepare_session

# Keywords that mark a market as one to keep (matched case-insensitively).
DEFAULT_KEYWORDS = ["CSGO", "Counter-Strike"]


def _path(field: str) -> str:
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def record_field(rec: Column, field: str) -> Column:
    """A top-level member of a record as a variant (NULL when absent)."""
    return F.try_variant_get(rec, _path(field), "variant")


def record_text(rec: Column, field: str) -> Column:
    """A top-level member as text: strings as they are, other values as JSON."""
    return F.try_variant_get(rec, _path(field), "string")


def unwrap_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per record of each page, with its position ``pos`` and ``rec``.

    The body may hold bare ``NaN`` and ``Infinity`` numbers; they become null.
    A list yields its object elements, an object whose ``data`` member is a
    list yields that list's object elements, any other object yields itself
    at position 0, and anything else (scalars, null, junk) yields nothing.
    Non-object elements are dropped but keep their place in ``pos``. The other
    page columns are carried along; ``record`` is the record as JSON text.
    """
    prepare_session(pages.sparkSession)
    body = F.col(body_col)
    clean = sanitize_nonfinite_json(body)
    parsed = F.try_parse_json(clean)
    first_char = F.substring(F.ltrim(F.regexp_replace(clean, r"^\s+", "")), 1, 1)
    as_list = F.try_variant_get(parsed, "$", "array<variant>")
    data_list = F.try_variant_get(parsed, "$.data", "array<variant>")
    elements = (
        F.when(first_char == "[", as_list)
        .when((first_char == "{") & data_list.isNotNull(), data_list)
        .when(first_char == "{", F.array(parsed))
    )
    keep = [c for c in pages.columns if c != body_col]
    exploded = pages.select(*keep, F.posexplode(elements).alias("pos", "rec"))
    objects = F.try_variant_get(F.col("rec"), "$", "map<string,variant>")
    return exploded.where(objects.isNotNull()).withColumn("record", F.to_json("rec"))


def _boolean_is(rec: Column, field: str, value: bool) -> Column:
    v = record_field(rec, field)
    return F.coalesce(
        (F.schema_of_variant(v) == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(value)),
        F.lit(False),
    )


def open_record(rec: Column) -> Column:
    """True unless ``active`` is the JSON boolean false, or ``closed`` or
    ``archived`` is true. Missing, null or non-boolean flags pass."""
    return ~(
        _boolean_is(rec, "active", False)
        | _boolean_is(rec, "closed", True)
        | _boolean_is(rec, "archived", True)
    )


def filter_open_markets(records: DataFrame, rec_col: str = "rec") -> DataFrame:
    """Keep records of markets that are active, not closed and not archived."""
    return records.where(open_record(F.col(rec_col)))


def keyword_text(title: Column, question: Column, slug: Column) -> Column:
    """Lower-cased title, question and slug, missing as empty, joined by spaces."""
    return F.lower(
        F.concat_ws(
            " ",
            F.coalesce(title, F.lit("")),
            F.coalesce(question, F.lit("")),
            F.coalesce(slug, F.lit("")),
        )
    )


def mentions_keyword(text: Column, keywords: list[str] | None = None) -> Column:
    """Whether ``text`` (already lower-cased) contains any keyword.

    Keywords are trimmed and lower-cased and blanks are ignored; with no
    keyword left every row matches.
    """
    words = [k.strip().lower() for k in (DEFAULT_KEYWORDS if keywords is None else keywords)]
    words = [w for w in words if w]
    if not words:
        return F.lit(True)
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def filter_keyword_records(
    records: DataFrame, keywords: list[str] | None = None, rec_col: str = "rec"
) -> DataFrame:
    """Keep page records whose title, question or slug mentions a keyword."""
    rec = F.col(rec_col)
    text = keyword_text(
        record_text(rec, "title"), record_text(rec, "question"), record_text(rec, "slug")
    )
    return records.where(mentions_keyword(text, keywords))


def filter_keyword_markets(raw: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Keep raw lake rows whose title, question or slug mentions a keyword."""
    from snaplake.functions.columns import column_or_null

    text = keyword_text(
        column_or_null(raw, "title"), column_or_null(raw, "question"), column_or_null(raw, "slug")
    )
    return raw.where(mentions_keyword(text, keywords))


def stamp_snapshot(df: DataFrame, extracted_at: Column) -> DataFrame:
    """Add the extraction stamp, replacing columns of the same names.

    ``_extracted_at`` is ISO text in UTC with ``Z`` (six fraction digits, none
    when they are zero), ``_extracted_at_epoch_ms`` the epoch milliseconds
    rounded down, ``_dt`` and ``_hour`` the UTC date and hour.
    """
    return df.withColumns(
        {
            "_extracted_at": iso_instant_text(extracted_at),
            "_extracted_at_epoch_ms": F.floor(F.unix_micros(extracted_at) / 1000).cast("long"),
            "_dt": F.date_format(extracted_at, "yyyy-MM-dd"),
            "_hour": F.hour(extracted_at).cast("int"),
        }
    )


def flatten_value(v: Column) -> Column:
    """A top-level record value as storable text.

    Strings stay as they are (so the string ``"[]"`` is kept), booleans become
    ``true``/``false``, numbers their decimal text, non-empty lists and objects
    their JSON text; empty lists and objects and JSON null become NULL.
    """
    j = F.to_json(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(j.isin("[]", "{}"), F.lit(None).cast("string"))
        .when(j.startswith('"'), F.try_variant_get(v, "$", "string"))
        .otherwise(j)
    )


def flatten_fields_long(records: DataFrame, rec_col: str = "rec") -> DataFrame:
    """One row per record and top-level member: ``field`` and flattened ``value``."""
    members = F.try_variant_get(F.col(rec_col), "$", "map<string,variant>")
    keep = [c for c in records.columns if c not in (rec_col, "record")]
    return records.select(*keep, F.explode(members).alias("field", "v")).select(
        *keep, "field", flatten_value(F.col("v")).alias("value")
    )


def record_field_names(records: DataFrame, rec_col: str = "rec") -> list[str]:
    """Distinct top-level member names across records, in sorted order.

    This is one small aggregate: its size is the number of distinct field
    names, not the number of records.
    """
    members = F.try_variant_get(F.col(rec_col), "$", "map<string,variant>")
    names = (
        records.select(F.explode(F.map_keys(members)).alias("name"))
        .distinct()
        .orderBy("name")
        .collect()
    )
    return [r["name"] for r in names]


def flatten_to_columns(
    records: DataFrame, names: dict[str, str], keep: list[str], rec_col: str = "rec"
) -> DataFrame:
    """One nullable string column per record field, ``_payload`` and the columns to ``keep``.

    ``names`` maps each field to its column. ``_payload`` is the whole record
    as strict JSON (non-finite numbers were already turned into null when the
    page was parsed).
    """
    members = F.try_variant_get(F.col(rec_col), "$", "map<string,variant>")
    held = records.select(*keep, F.to_json(rec_col).alias("_payload"), members.alias("_members"))
    cols = [flatten_value(F.try_element_at("_members", F.lit(field))).alias(name) for field, name in names.items()]
    return held.select(*cols, *keep, "_payload")


def type_null_columns(df: DataFrame) -> DataFrame:
    """Give columns whose type is NULL (no value in any row) a storable type.

    Parquet cannot store a column of Spark's ``void`` type. Such columns become
    strings, the type every raw lake field has, so a later batch with values
    merges into the same column.
    """
    return df.select(*[F.col(f"`{f.name}`").cast("string" if isinstance(f.dataType, NullType) else f.dataType).alias(f.name) for f in df.schema.fields])
