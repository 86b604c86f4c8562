"""Schema-aware column access for record tables whose fields drift over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """``df[name]`` if the table has that column, else a typed NULL.

    Raw batches only carry the fields their records had, so an alias such as
    ``marketId`` may be absent from one batch and present in the next.
    """
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast(data_type)


def first_present(df: DataFrame, names: list[str]) -> Column:
    """First of the named string columns that is neither NULL nor ``''``.

    Only NULL and the empty string fall through; ``'0'`` and ``' '`` are kept.
    """
    return F.coalesce(*[F.nullif(column_or_null(df, n), F.lit("")) for n in names])
