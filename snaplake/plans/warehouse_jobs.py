"""Warehouse loads and upserts.

Each job reads the existing warehouse tables and the raw lake from a table
folder, writes the merged warehouse into a fresh folder under the session's
work root (the given tables are never modified) and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import lake as L
from snaplake.operators import normalize as N
from snaplake.operators import upkeep
from snaplake.operators import upsert as U
from snaplake.schemas import WAREHOUSE_TABLES
from snaplake.session import new_work_dir, path_exists, prepare_session
from snaplake.sources.tables import read_table, spread, table_path
from snaplake.sources.warehouse import Warehouse

#: Most rows in a file of an hour's normalized records.
FILE_ROWS = 10_000

# Ad hoc query used when none is given: per market, its title, how many hourly
# snapshots and outcomes the warehouse holds and its newest snapshot hour.
DEFAULT_ADHOC_SQL = """
SELECT m.market_id,
       coalesce(m.title, m.question, m.market_id) AS title,
       coalesce(s.snapshots, 0) AS snapshots,
       s.newest_snapshot,
       coalesce(o.outcomes, 0) AS outcomes
FROM dim_market m
LEFT JOIN (
  SELECT market_id, count(DISTINCT snapshot_ts) AS snapshots, max(snapshot_ts) AS newest_snapshot
  FROM fact_market_snapshot GROUP BY market_id
) s ON s.market_id = m.market_id
LEFT JOIN (
  SELECT market_id, count(DISTINCT outcome_id) AS outcomes FROM dim_outcome GROUP BY market_id
) o ON o.market_id = m.market_id
"""


def existing_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return spread(read_table(spark, tables_dir, "raw_markets"), *N.RECORD_KEY)


def _load(spark: SparkSession, tables_dir: str, raw: DataFrame, path: str | None) -> DataFrame:
    wh = Warehouse(spark, path or new_work_dir(spark, "warehouse"))
    counts = wh.adopt(existing_tables(spark, tables_dir), spread(raw, *N.RECORD_KEY))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows long")


def load_warehouse(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Normalize every raw lake row and upsert it into the four tables.

    Returns rows per table after the load. Running it again on its own output
    changes nothing.
    """
    prepare_session(spark)
    return _load(spark, tables_dir, read_table(spark, tables_dir, "raw_markets"), path)


def load_ready_hours(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load only raw rows of hours that carry a completion marker."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, "raw_markets")
    manifest = read_table(spark, tables_dir, "raw_manifest")
    return _load(spark, tables_dir, L.ready_rows(raw, manifest), path)


def load_one_hour(
    spark: SparkSession, tables_dir: str, dt: str = "2026-03-22", hour: int = 12, path: str | None = None
) -> DataFrame:
    """The scheduled transform task: upsert one hourly raw partition."""
    prepare_session(spark)
    raw = L.read_hour(read_table(spark, tables_dir, "raw_markets"), dt, hour)
    return _load(spark, tables_dir, raw, path)


def incremental_hourly_replay(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Replay the load hour by hour over all marked hours, in order.

    The existing tables are adopted first (duplicate keys collapse). Each marked
    hour then appends its own rows to the warehouse, so it costs no more than
    its data, and readers see it before the next one is written. One compaction
    at the end merges all hours. Reports the hour's raw rows and the fact
    table's size after each step; an hour only adds snapshots of its own, so the
    sizes follow from the snapshots per hour.
    """
    prepare_session(spark)
    ready = L.ready_rows(read_table(spark, tables_dir, "raw_markets"), read_table(spark, tables_dir, "raw_manifest"))
    # One row per marked hour with rows: bounded by calendar time.
    hours = ready.groupBy("_dt", "_hour").agg(F.count(F.lit(1)).alias("n")).orderBy("_dt", "_hour").collect()
    wh = Warehouse(spark, path or new_work_dir(spark, "warehouse"))
    wh.adopt(existing_tables(spark, tables_dir))

    def snapshots() -> dict[str, int]:
        by_hour = wh.read("fact_market_snapshot").groupBy(F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH").alias("at"))
        return {x.at: x["count"] for x in by_hour.count().collect()}

    # All hours are normalized in one pass: planning that for each of hundreds
    # of small hours would take far longer than their data. A large hour gets
    # several files, so that many tasks append it.
    normalized = new_work_dir(spark, "normalized-hours")
    schemas, filled = {}, {}
    for name, rows in U.normalized_records(spread(ready, *N.RECORD_KEY)).items():
        by_hour = rows.withColumn("_at", F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH")).repartition("_at")
        by_hour.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("_at").parquet(f"{normalized}/{name}")
        schemas[name] = rows.schema
        filled[name] = {x._at for x in spark.read.schema("_at string").parquet(f"{normalized}/{name}").distinct().collect()}

    before = snapshots()
    keys = [f"{h._dt}T{h._hour:02}" for h in hours]
    for at in keys:
        records = {n: spark.read.schema(s).parquet(f"{normalized}/{n}/_at={at}") for n, s in schemas.items() if at in filled[n]}
        wh.append(U.table_updates(records))
    wh.compact()
    after = snapshots()
    steps, size = [], sum(before.values())
    for h, at in zip(hours, keys, strict=True):
        size += after.get(at, 0) - before.get(at, 0)
        steps.append((h._dt, h._hour, h.n, size))
    return spark.createDataFrame(steps, "_dt string, _hour int, raw_rows bigint, snapshot_rows bigint")


def backfill_missed_hours(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Find marked hours that the warehouse lacks or holds outdated, and load exactly these.

    The warehouse is that at ``path``; a new one starts with the given tables.
    Returns what was missing or outdated in each hour before.
    """
    raw = L.ready_rows(_raw(spark, tables_dir), read_table(spark, tables_dir, "raw_manifest"))
    wh = Warehouse(spark, path or new_work_dir(spark, "warehouse"))
    for name, table in existing_tables(spark, tables_dir).items():
        if not wh.exists(name):
            wh.write(name, table)
    # Parsed once, for the comparison and the load of four tables.
    normalized, records = new_work_dir(spark, "normalized-rows"), {}
    for name, rows in U.normalized_records(raw).items():
        rows.write.parquet(f"{normalized}/{name}")
        records[name] = spark.read.schema(rows.schema).parquet(f"{normalized}/{name}")
    updates = U.table_updates(records)
    expected = {name: U.combine(name, updates[name], values) for name, values in upkeep.COMPARED.items()}
    found = upkeep.hours_to_load(expected, {name: wh.read(name) for name in expected})
    # Stored before the load changes what it says.
    report = new_work_dir(spark, "missed-hours")
    found.write.parquet(report)
    hours = spark.read.schema(found.schema).parquet(report)
    if not hours.isEmpty():
        wh.load_hours(records, hours)
    return hours


def close_vanished_markets(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Mark markets that left the extractions as closed in the market dimension, and report all markets.

    The warehouse is that at ``path``; a new one starts with the given dimension.
    """
    prepare_session(spark)
    wh = Warehouse(spark, path or new_work_dir(spark, "warehouse"))
    if not wh.exists("dim_market"):
        wh.write("dim_market", read_table(spark, tables_dir, "dim_market"))
    marked = upkeep.vanished_markets(wh.stored_rows("dim_market"), read_table(spark, tables_dir, "raw_markets"))
    report = new_work_dir(spark, "vanished-markets")
    marked.write.parquet(report)
    marked = spark.read.schema(marked.schema).parquet(report)
    wh.write("dim_market", marked.drop("vanished", "last_seen"))
    return marked.select("market_id", "active", "closed", "vanished", "last_seen")


def bootstrap_warehouse(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Take over the given tables as they are, create those that are absent and
    report the catalog of all four."""
    prepare_session(spark)
    wh = Warehouse(spark, path or new_work_dir(spark, "warehouse"))
    for name in WAREHOUSE_TABLES:
        if not wh.exists(name) and path_exists(spark, table_path(tables_dir, name)):
            wh.write(name, read_table(spark, tables_dir, name))
    return wh.create()


def _upserted(spark: SparkSession, tables_dir: str, name: str, updates: DataFrame) -> DataFrame:
    """A copy of one of the given tables with ``updates`` merged into it.

    Only the dates that receive updates are written again after the copy.
    """
    wh = Warehouse(spark, new_work_dir(spark, "upsert"))
    wh.adopt({name: read_table(spark, tables_dir, name)})
    wh.merge_table(name, U.update_versions(name, updates))
    return wh.read(name)


def upsert_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge market rows of the whole raw lake into ``dim_market``; writes the
    merged dimension and returns it."""
    return _upserted(spark, tables_dir, "dim_market", N.project_markets(_raw(spark, tables_dir)))


def upsert_market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge hourly market snapshots of the raw lake into the fact table."""
    return _upserted(spark, tables_dir, "fact_market_snapshot", N.project_market_snapshots(_raw(spark, tables_dir)))


def upsert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge outcome rows of the raw lake into ``dim_outcome``."""
    return _upserted(spark, tables_dir, "dim_outcome", N.explode_outcomes(_raw(spark, tables_dir)))


def upsert_outcome_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge hourly outcome prices of the raw lake into the fact table."""
    return _upserted(spark, tables_dir, "fact_outcome_snapshot", N.explode_outcomes(_raw(spark, tables_dir)))


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ad hoc SQL over the warehouse tables, registered as temporary views.

    The query is Spark SQL and runs with the caller's rights: meant for trusted
    callers, not for text taken from untrusted users.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def adhoc_warehouse_sql(spark: SparkSession, tables_dir: str, query: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Ad hoc SQL over the four warehouse tables of a table folder."""
    prepare_session(spark)
    return run_sql(spark, existing_tables(spark, tables_dir), query)


def publish_jdbc(warehouse: Warehouse, url: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Deliver the four tables to a relational database, parents before children.

    Conflicts were already resolved by the upserts, so each table is written
    whole. The JDBC driver must be on the classpath.
    """
    for name in WAREHOUSE_TABLES:
        warehouse.read(name).write.jdbc(url, name, mode=mode, properties=properties or {})


def audit_warehouse_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and missing keys of the four warehouse tables."""
    from snaplake.operators.quality import audit_keys

    prepare_session(spark)
    return audit_keys(existing_tables(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows per warehouse relationship."""
    from snaplake.operators import quality

    prepare_session(spark)
    return quality.audit_foreign_keys(existing_tables(spark, tables_dir))


def outcome_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored outcome ids checked against their positional keys."""
    from snaplake.operators import quality

    prepare_session(spark)
    return quality.outcome_keys(read_table(spark, tables_dir, "dim_outcome"))


def display_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both display titles of every market."""
    from snaplake.operators import quality

    prepare_session(spark)
    return quality.display_titles(read_table(spark, tables_dir, "dim_market"))


# Reference SQL (DuckDB dialect, tables as views under their names).

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'fact_market_snapshot' AS child_table, 'market_id' AS child_column, 'dim_market' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.market_id) AS orphan_keys
FROM fact_market_snapshot c WHERE c.market_id IS NOT NULL AND c.market_id NOT IN (SELECT market_id FROM dim_market WHERE market_id IS NOT NULL)
UNION ALL
SELECT 'dim_outcome', 'market_id', 'dim_market', count(*), count(DISTINCT c.market_id)
FROM dim_outcome c WHERE c.market_id IS NOT NULL AND c.market_id NOT IN (SELECT market_id FROM dim_market WHERE market_id IS NOT NULL)
UNION ALL
SELECT 'fact_outcome_snapshot', 'market_id', 'dim_market', count(*), count(DISTINCT c.market_id)
FROM fact_outcome_snapshot c WHERE c.market_id IS NOT NULL AND c.market_id NOT IN (SELECT market_id FROM dim_market WHERE market_id IS NOT NULL)
UNION ALL
SELECT 'fact_outcome_snapshot', 'outcome_id', 'dim_outcome', count(*), count(DISTINCT c.outcome_id)
FROM fact_outcome_snapshot c WHERE c.outcome_id IS NOT NULL AND c.outcome_id NOT IN (SELECT outcome_id FROM dim_outcome WHERE outcome_id IS NOT NULL)
"""

OUTCOME_KEYS_SQL = """
SELECT outcome_id, market_id || ':' || CAST(outcome_index AS VARCHAR) AS derived_id,
       coalesce(market_id || ':' || CAST(outcome_index AS VARCHAR) = outcome_id, false) AS matches
FROM dim_outcome
"""

DISPLAY_TITLES_SQL = """
SELECT market_id, coalesce(title, question, market_id) AS title_plain,
       coalesce(nullif(regexp_replace(title, '^ +| +$', '', 'g'), ''),
                nullif(regexp_replace(question, '^ +| +$', '', 'g'), ''), market_id) AS title_trimmed
FROM dim_market
"""
