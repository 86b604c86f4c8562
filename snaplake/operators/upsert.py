"""Idempotent upserts of warehouse tables: union, then keep the newest row per key.

Each upsert is one aggregation on the table key using ``max_by`` over a version
struct. ``max_by`` aggregates partially on the map side, so a key that holds a
large share of the rows (a long-running market repeated in every extraction)
is reduced inside each task before the shuffle instead of landing in one task.
Nothing is ever deleted, and a rerun with the same updates gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.normalize import (
    existing_version,
    explode_outcomes,
    project_market_records,
    record_version,
)
from snaplake.schemas import WAREHOUSE_KEYS, WAREHOUSE_TABLES


VERSION_COLUMNS = {
    "dim_market": ["_ver", "_created_ver", "_updated_ver"],
    "fact_market_snapshot": ["_ver"],
    "dim_outcome": ["_ver"],
    "fact_outcome_snapshot": ["_ver"],
}


def _finish(df: DataFrame, keep_versions: bool) -> DataFrame:
    return df if keep_versions else df.drop("_ver", "_created_ver", "_updated_ver")


def stored_versions(name: str, table: DataFrame) -> DataFrame:
    """A warehouse table's rows with their version columns.

    Rows that were loaded from elsewhere and have none rank below any update;
    among themselves the greatest ``extracted_at`` text counts.
    """
    columns = WAREHOUSE_TABLES[name].fieldNames()
    own = existing_version(F.col("extracted_at") if "extracted_at" in columns else None)
    version = F.coalesce("_ver", own) if "_ver" in table.columns else own

    def of_time(column: str, hidden: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.coalesce(hidden, version) if hidden in table.columns else version).alias(hidden)

    times = [of_time("created_at", "_created_ver"), of_time("updated_at", "_updated_ver")] if name == "dim_market" else []
    return table.select(*columns, version.alias("_ver"), *times)


def update_versions(name: str, updates: DataFrame) -> DataFrame:
    """Normalized rows of a batch as rows of a warehouse table, with their version columns."""
    if "extracted_at" in WAREHOUSE_TABLES[name].fieldNames() and "extracted_at" not in updates.columns:
        updates = updates.withColumn("extracted_at", F.col("_extracted_at"))
    if "_ver" not in updates.columns:
        updates = updates.withColumn("_ver", record_version())
    return stored_versions(name, updates)


def combine(name: str, rows: DataFrame, values: tuple[str, ...] | None = None) -> DataFrame:
    """One row per key from versioned ``rows`` of a warehouse table, each value by its newest version.

    ``values`` names the columns wanted besides the key, all by default.
    """
    keys = WAREHOUSE_KEYS[name]
    columns = WAREHOUSE_TABLES[name].fieldNames() if values is None else [*keys, *values]
    times = {"created_at": "_created_ver", "updated_at": "_updated_ver"} if name == "dim_market" else {}
    plain = [c for c in columns if c not in keys and c not in times]
    newest = [F.max_by(F.struct(*plain), "_ver").alias("_row"), F.max("_ver").alias("_ver")]
    newest += [x for c, v in times.items() for x in (F.max_by(c, v).alias(c), F.max(v).alias(v))]
    picked = rows.groupBy(*keys).agg(*newest)
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c in plain else F.col(c) for c in columns], *VERSION_COLUMNS[name])


def _upsert(name: str, target: DataFrame, updates: DataFrame, keep_versions: bool) -> DataFrame:
    return _finish(combine(name, stored_versions(name, target).unionByName(update_versions(name, updates))), keep_versions)


def upsert_markets(target: DataFrame, updates: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Merge market rows (``project_markets`` output) into ``dim_market``.

    Title, question, slug, the flags and ``raw`` come from the newest update
    even when NULL. ``created_at`` and ``updated_at`` come from the newest
    update where that column is non-NULL, else from the target row: the last
    non-NULL value, not the greatest. Keys without updates keep their row.

    With ``keep_versions`` the result carries the versions that decided each
    value, so later merges stay correct whatever order batches arrive in.
    """
    return _upsert("dim_market", target, updates, keep_versions)


def upsert_market_snapshots(target: DataFrame, updates: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Merge hourly market snapshots (``project_market_snapshots`` output).

    A key with updates takes every column from its newest update, so several
    extractions in one hour collapse to the latest. A key only in the target
    keeps the row with the greatest ``extracted_at`` text.
    """
    return _upsert("fact_market_snapshot", target, updates, keep_versions)


def upsert_outcomes(target: DataFrame, updates: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Merge outcome rows (``explode_outcomes`` output) into ``dim_outcome``.

    Identity is positional, so only the label changes; it comes from the newest
    update even when NULL.
    """
    return _upsert("dim_outcome", target, updates, keep_versions)


def upsert_outcome_snapshots(target: DataFrame, updates: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Merge hourly outcome prices (``explode_outcomes`` output).

    Keys are judged one by one, so an outcome missing from a later record of
    the same hour keeps its earlier row.
    """
    return _upsert("fact_outcome_snapshot", target, updates, keep_versions)


#: The normalized records that each warehouse table is made from.
SOURCES = {"dim_market": "markets", "fact_market_snapshot": "markets", "dim_outcome": "outcomes", "fact_outcome_snapshot": "outcomes"}


def normalized_records(raw: DataFrame) -> dict[str, DataFrame]:
    """Raw lake rows parsed into ``markets`` and ``outcomes``, with their hour and version.

    Parsing is most of a load's work. A job that needs the rows more than once
    stores these and makes the tables' rows from them (``table_updates``).
    """
    records = {"markets": project_market_records(raw), "outcomes": explode_outcomes(raw)}
    return {name: rows.withColumn("_ver", record_version()) for name, rows in records.items()}


def table_updates(records: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The versioned rows that each warehouse table receives from ``normalized_records``."""
    return {name: update_versions(name, records[source]) for name, source in SOURCES.items() if source in records}


def warehouse_updates(raw: DataFrame) -> dict[str, DataFrame]:
    """The versioned rows that each warehouse table receives from raw lake rows."""
    return table_updates(normalized_records(raw))
