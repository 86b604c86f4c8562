"""The warehouse: four Parquet tables in one folder, upserted idempotently.

Layout: ``<path>/<table>/``. Fact tables are partitioned by ``snapshot_date``
(the UTC day of ``snapshot_ts``), so a load rewrites only the days it touched
and readers prune by date.

Small batches need not rewrite anything: ``append`` lays their rows beside the
tables, where readers see them at once, and ``compact`` merges them from time to
time. All rows carry versions, so tables read the same before and after.

Tables are written dimensions first. There is no transaction across tables, and
one writer at a time is assumed; replaying a load repairs a crash, because every
upsert is idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from snaplake.operators.upsert import VERSION_COLUMNS, combine, stored_versions, table_updates, warehouse_updates
from snaplake.schemas import WAREHOUSE_KEYS, WAREHOUSE_TABLES
from snaplake.session import delete_path, path_exists

FACT_TABLES = ("fact_market_snapshot", "fact_outcome_snapshot")
DATE_PARTITION = "snapshot_date"

#: Type of the hidden columns that order a row's versions.
VERSION_TYPE = (
    StructType().add("src", IntegerType()).add("ts", TimestampType()).add("seq", LongType()).add("text", StringType())
)


def touched_dates(rows: DataFrame) -> list[str]:
    """Snapshot days of fact rows: bounded by calendar time."""
    days = rows.select(F.date_format("snapshot_ts", "yyyy-MM-dd").alias("day")).distinct()
    return sorted(x.day for x in days.collect())


class Warehouse:
    """A warehouse folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder is there, with or without a success file."""
        return path_exists(self.spark, self.table_path(name))

    def create(self) -> DataFrame:
        """Create the tables that are absent, empty; existing ones are kept.

        Safe to repeat. Returns the catalog.
        """
        for name, schema in WAREHOUSE_TABLES.items():
            if not self.exists(name):
                self.write(name, self.spark.createDataFrame([], schema))
        return self.catalog()

    def catalog(self) -> DataFrame:
        """One row per stored column: table, position, name, type, key flag."""
        rows = []
        for name in WAREHOUSE_TABLES:
            for pos, field in enumerate(self.read(name).schema.fields, start=1):
                rows.append(
                    (name, pos, field.name, field.dataType.simpleString(), field.name in WAREHOUSE_KEYS[name])
                )
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, is_key boolean"
        )

    def read(self, name: str, dates: list[str] | None = None) -> DataFrame:
        """A table with its declared columns, appended rows included.

        ``dates`` restricts a fact table to those snapshot days, read by
        partition pruning.
        """
        rows = self._rows(self.table_path(name), name, dates)
        appended = self._appended(name, dates)
        if appended is not None:
            rows = combine(name, rows.unionByName(appended))
        return rows.select(WAREHOUSE_TABLES[name].fieldNames())

    def newest_hour(self) -> dt.datetime | None:
        """The newest market snapshot's hour. Partition names give its day, and only that day is read."""
        name = "fact_market_snapshot"
        paths = [self.table_path(name), f"{self.path}/_appended/{self._generation()}/{name}"]
        days = [self.spark.read.schema(f"{DATE_PARTITION} string").parquet(p) for p in paths if path_exists(self.spark, p)]
        newest = max((day for df in days if (day := df.agg(F.max(DATE_PARTITION)).first()[0])), default=None)
        if newest is None:
            return None
        # As a number, so the time zone of this process doesn't shift it.
        micros = self.read(name, [newest]).agg(F.unix_micros(F.max("snapshot_ts"))).first()[0]
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    def _rows(self, path: str, name: str, dates: list[str] | None = None) -> DataFrame:
        """Versioned rows of a folder that is laid out like a table."""
        schema = WAREHOUSE_TABLES[name]
        columns = StructType([*schema.fields, *[StructField(c, VERSION_TYPE) for c in VERSION_COLUMNS[name]]])
        if name in FACT_TABLES:
            columns = columns.add(DATE_PARTITION, StringType())
        # A declared schema also reads a table that has no files yet.
        df = self.spark.read.schema(columns).parquet(path)
        if dates is not None and name in FACT_TABLES:
            df = df.where(F.col(DATE_PARTITION).isin(dates))
        return stored_versions(name, df)

    def _generation(self) -> int:
        """Number of compactions so far; appended rows lie in a folder of this number."""
        path = f"{self.path}/_compactions"
        if not path_exists(self.spark, path):
            return 0
        return self.spark.read.schema("generation int").parquet(path).agg(F.max("generation")).first()[0] or 0

    def _appended(self, name: str, dates: list[str] | None = None) -> DataFrame | None:
        """Rows of a table that were appended since the last compaction, or None."""
        path = f"{self.path}/_appended/{self._generation()}/{name}"
        return self._rows(path, name, dates) if path_exists(self.spark, path) else None

    def write(self, name: str, table: DataFrame) -> int:
        """Write a table as it is, repeated keys included; returns its number of rows."""
        return self._write(name, table, self.table_path(name), "overwrite")

    def _write(self, name: str, rows: DataFrame, path: str, mode: str, by_date: bool = False) -> int:
        """Write ``rows`` with their version columns, if any. ``by_date`` replaces only the dates that they have."""
        schema = WAREHOUSE_TABLES[name]
        versions = [c for c in VERSION_COLUMNS[name] if c in rows.columns]
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *versions)
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        if name not in FACT_TABLES:
            out.write.mode(mode).parquet(path)
            return int(obs.get["rows"])
        writer = (
            out.withColumn(DATE_PARTITION, F.date_format("snapshot_ts", "yyyy-MM-dd"))
            .sortWithinPartitions(DATE_PARTITION, "market_id", "snapshot_ts")
            .write.partitionBy(DATE_PARTITION)
            .mode(mode)
        )
        if by_date:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
        return int(obs.get["rows"])

    def stored_rows(self, name: str, dates: list[str] | None = None) -> DataFrame:
        """A table's rows with their version columns, repeated keys included, without appended rows."""
        return self._rows(self.table_path(name), name, dates)

    def replace(self, name: str, rows: DataFrame, by_date: bool = False) -> int:
        """Replace a table by ``rows`` that are read from itself: they are written elsewhere first.

        With ``by_date`` only the dates that the rows have are replaced.
        """
        staging = f"{self.path}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._write(name, rows, staging, "errorifexists")
        written = self._write(name, self._rows(staging, name), self.table_path(name), "overwrite", by_date)
        delete_path(self.spark, staging)
        return written

    def merge_table(self, name: str, updates: DataFrame, dates: list[str] | None = None) -> int:
        """Upsert versioned rows into one table; returns the rows written.

        Of a fact table only the dates that receive updates are read, merged and
        replaced. ``dates`` names them when the caller knows them, which saves a
        pass over the updates.
        """
        touched = None
        if name in FACT_TABLES:
            touched = touched_dates(updates) if dates is None else dates
            if not touched:
                return 0
        rows = self._rows(self.table_path(name), name, touched).unionByName(updates)
        return self.replace(name, combine(name, rows), by_date=name in FACT_TABLES)

    def load_hours(self, records: dict[str, DataFrame], hours: DataFrame) -> None:
        """Upsert the ``normalized_records`` of some ``hours`` (``snapshot_ts``); facts of all other hours stay as they are."""
        hours = F.broadcast(hours.select("snapshot_ts").distinct())  # bounded by calendar time
        updates = table_updates({name: rows.join(hours, "snapshot_ts", "left_semi") for name, rows in records.items()})
        for name, rows in updates.items():
            if name not in FACT_TABLES:
                self.merge_table(name, rows)
            elif dates := touched_dates(rows):
                stored = self.stored_rows(name, dates)
                own = combine(name, stored.join(hours, "snapshot_ts", "left_semi").unionByName(rows))
                self.replace(name, stored.join(hours, "snapshot_ts", "left_anti").unionByName(own), by_date=True)

    def merge(self, updates: dict[str, DataFrame], dates: list[str] | None = None) -> dict[str, int]:
        """Upsert versioned rows (``warehouse_updates``) into the tables, dimensions before facts."""
        return {name: self.merge_table(name, updates[name], dates) for name in WAREHOUSE_TABLES if name in updates}

    def load(self, raw: DataFrame, dates: list[str] | None = None) -> dict[str, int]:
        """Normalize raw lake rows and upsert them into all four tables.

        ``dates``, when given, are the ``_dt`` values of the raw rows: the
        snapshot days they touch.
        """
        return self.merge(warehouse_updates(raw), dates)

    def append(self, updates: dict[str, DataFrame]) -> None:
        """Write a batch's versioned rows (``warehouse_updates``) beside the tables, where readers see them at once.

        The cost is that of the batch alone. A batch that is appended twice, as
        after a crash, changes nothing.
        """
        path = f"{self.path}/_appended/{self._generation()}"
        with ThreadPoolExecutor(len(WAREHOUSE_TABLES)) as pool:
            list(pool.map(lambda item: self._write(item[0], item[1], f"{path}/{item[0]}", "append"), updates.items()))

    def compact(self) -> None:
        """Merge all appended rows into the tables; no table reads differently afterwards.

        The folders of merged rows aren't read again and can be deleted when no
        reader of before is left.
        """
        generation = self._generation()
        appended = {name: rows for name in WAREHOUSE_TABLES if (rows := self._appended(name)) is not None}
        if not appended:
            return
        self.merge(appended)
        self.spark.createDataFrame([(generation + 1,)], "generation int").write.mode("append").parquet(f"{self.path}/_compactions")

    def adopt(self, tables: dict[str, DataFrame], raw: DataFrame | None = None) -> dict[str, int]:
        """Write given tables, merged with raw rows if there are any, as this warehouse's; returns rows per table.

        Duplicate keys in the given tables collapse to one row each.
        """
        updates = {} if raw is None else warehouse_updates(raw)
        counts = {}
        for name in (x for x in WAREHOUSE_TABLES if x in tables):
            rows = stored_versions(name, tables[name])
            if name in updates:
                rows = rows.unionByName(updates[name])
            counts[name] = self.write(name, combine(name, rows))
        return counts

    def counts(self) -> DataFrame:
        """Rows per table, in load order."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(n).alias("table_name"), "rows"
            )
            for n in WAREHOUSE_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

