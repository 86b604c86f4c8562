"""The hourly extraction job over landed API pages, and its parts as reports.

A run is all pages fetched by one extraction; its instant is its earliest
``fetched_at``. Records are unwrapped from the page bodies, kept when open and
mentioning a keyword, stamped with the run's instant, flattened to one string
column per field and appended to the raw lake; then one completion marker per
run is appended to the manifest, also for runs that kept nothing.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.operators import lake as L
from snaplake.operators import records as R
from snaplake.session import new_work_dir, prepare_session
from snaplake.sources import lake as lake_io
from snaplake.sources.tables import read_table, spread
from snaplake.sources.warehouse import Warehouse

RUN_STAMP = ["_extracted_at", "_extracted_at_epoch_ms", "_dt", "_hour"]


def run_instants(pages: DataFrame) -> DataFrame:
    """One row per run: its extraction instant, the earliest ``fetched_at``."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("_instant"))


def kept_records(pages: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Records of the pages that are open markets mentioning a keyword."""
    recs = R.unwrap_pages(pages.select("page_id", "run_id", "page_no", "body"))
    return R.filter_keyword_records(R.filter_open_markets(recs), keywords)


def sequence_in_run(recs: DataFrame) -> DataFrame:
    """Add ``_seq``: a record's position among its run's kept records, by page
    then position in the page.

    Page offsets come from a running sum over one narrow row per page, and the
    rank inside a page from a window over that page alone, so no task has to
    hold a whole run's records.
    """
    per_page = recs.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select(
        "run_id", "page_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")
    )
    in_page = Window.partitionBy("page_id").orderBy("pos")
    ranked = recs.withColumn("_local", F.row_number().over(in_page) - 1)
    return ranked.join(offsets, ["run_id", "page_no"]).withColumn(
        "_seq", (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_offset", "_local")


def ingest_snapshot(
    spark: SparkSession,
    pages: DataFrame,
    lake_path: str,
    manifest_path: str,
    keywords: list[str] | None = None,
    load: str | None = None,
) -> DataFrame:
    """Run the extraction job for the given pages; return one row per run.

    Writes kept records to the lake (partitioned by ``_dt`` and ``_hour``,
    schema evolving with new fields), then appends the runs' markers.
    Rerunning the same pages appends their rows again, as a rerun of an
    extraction does. Only a named ``load`` that is repeated, as by a stream
    after a crash, replaces what it wrote before.
    """
    # The run list has one row per extraction (bounded by calendar time).
    runs = R.stamp_snapshot(run_instants(pages), F.col("_instant")).drop("_instant")
    recs = sequence_in_run(kept_records(pages, keywords)).drop("record").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        existing = lake_io.read_lake(spark, lake_path)
        own = [*RUN_STAMP, "_seq"]
        # The stamp takes the place of record fields of the same names.
        fields = [f for f in R.record_field_names(recs) if f not in (*own, "_payload")]
        names = lake_io.column_names(fields, [*own, "_payload", *(existing.columns if existing else [])])
        batch = R.flatten_to_columns(recs.join(F.broadcast(runs), "run_id"), names, own)
        lake_io.append_raw(lake_io.evolve_schema(batch, existing), lake_path, load)
        counts = recs.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
        report = runs.join(counts, "run_id", "left").select(
            "run_id",
            "_dt",
            "_hour",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.col("_extracted_at").alias("extracted_at"),
        )
        # Written once, so the markers and the returned report agree and the
        # pages are not parsed again.
        path = f"{manifest_path}_runs/load={load or uuid.uuid4().hex[:12]}"
        report.write.mode("overwrite").parquet(path)
        report = spark.read.schema(report.schema).parquet(path)
        lake_io.commit_partition(spark, manifest_path, report, once=load is not None)
        return report
    finally:
        recs.unpersist()


def ingest_api_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly extraction over all landed pages into a new lake and manifest."""
    prepare_session(spark)
    base = root or new_work_dir(spark, "ingest")
    pages = spread(read_table(spark, tables_dir, "api_pages"), "page_id")
    return ingest_snapshot(spark, pages, f"{base}/raw_markets", f"{base}/raw_manifest")


def hourly_cycle(spark: SparkSession, pages: DataFrame, lake_path: str, manifest_path: str, warehouse: Warehouse) -> DataFrame:
    """The whole hourly job: ingest pages into the lake, mark their runs and load the hours just written.

    Works on any number of runs at once, in any order, and goes on with the
    lake and warehouse that it finds; missing warehouse tables are created. All
    lake rows of a run's hour are loaded, those of earlier runs included, also
    if the run kept no record. Returns one row per run.
    """
    report = ingest_snapshot(spark, pages, lake_path, manifest_path)
    warehouse.create()
    lake = lake_io.read_lake(spark, lake_path)
    if lake is not None:
        warehouse.load(L.ready_rows(lake, report))
    return report


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "api_pages")


def unwrap_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every landed page as JSON text, in page then position order."""
    recs = R.unwrap_pages(_pages(spark, tables_dir).select("page_id", "body"))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"), "record").orderBy("page_id", "pos")


def filter_open_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of page records that are open markets."""
    recs = R.unwrap_pages(_pages(spark, tables_dir).select("page_id", "body"))
    return R.filter_open_markets(recs).select("page_id", F.col("pos").cast("int").alias("pos"))


def flatten_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page record's top-level fields flattened to storable text."""
    recs = R.unwrap_pages(_pages(spark, tables_dir).select("page_id", "body"))
    return R.flatten_fields_long(recs).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "field", "value"
    )


def safe_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page record serialized as strict JSON (non-finite numbers as null)."""
    recs = R.unwrap_pages(_pages(spark, tables_dir).select("page_id", "body"))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"), F.col("record").alias("payload"))


def stamp_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction stamp of each run."""
    runs = run_instants(_pages(spark, tables_dir))
    return R.stamp_snapshot(runs, F.col("_instant")).select("run_id", *RUN_STAMP)


def evolve_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fields of newly landed records align with the raw lake's columns.

    Lists every lake column, then every new record field, with whether the
    lake has it and whether some record has it.
    """
    prepare_session(spark)
    recs = R.unwrap_pages(_pages(spark, tables_dir).select("page_id", "body"))
    fields = R.record_field_names(recs)
    table = read_table(spark, tables_dir, "raw_markets").columns
    rows = [(c, True, c in fields) for c in table] + [(f, False, True) for f in fields if f not in table]
    return spark.createDataFrame(rows, "column_name string, in_table boolean, in_batch boolean")
