"""Merge the many small files of a raw lake, hour by hour, while it stays in use.

A merge never touches the files it reads. It writes each hour's rows as a new
load beside the old ones and then publishes all of them at once, by one small file
that lists the folders they replace. Readers of before go on reading the old
folders, later ones read the merged load only. A merge that stops midway leaves
a load that nobody reads, and the next merge does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.normalize import RECORD_KEY
from snaplake.session import path_exists
from snaplake.sources.tables import LOAD, MERGED, REPLACED, lake_loads, load_folder

HOUR = ["_dt", "_hour"]
TARGET_BYTES = 128 * 1024 * 1024


def hour_files(rows: DataFrame) -> DataFrame:
    """Rows, data files, bytes and load folders of each hour, from the files' footers alone."""
    files = rows.select(
        *HOUR, LOAD, load_folder().alias("folder"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    )
    per_file = files.groupBy(*HOUR, LOAD, "folder", "file", "bytes").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*HOUR).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.collect_set("folder").alias("folders"),
        F.bool_and(F.col(LOAD).startswith(MERGED)).alias("merged"),
    )


def drop_copies(rows: DataFrame, within: list[str]) -> DataFrame:
    """One row of each record (``_extracted_at``, ``_seq``); rows that lack either all stay."""
    known = F.col(RECORD_KEY[0]).isNotNull() & F.col(RECORD_KEY[1]).isNotNull()
    marked = rows.withColumn("_own", F.when(~known, F.monotonically_increasing_id()))
    return marked.dropDuplicates([*within, *RECORD_KEY, "_own"]).drop("_own")


def merge_hours(spark: SparkSession, path: str, target_bytes: int) -> int:
    """Merge every hour that has new loads, or more files than its size needs; returns the number of such hours."""
    rows = lake_loads(spark, path)
    small = (F.col("files") > 1) & (F.col("bytes") <= target_bytes)
    # One row per hour: bounded by calendar time.
    hours = hour_files(rows).where(~F.col("merged") | (F.size("folders") > 1) | small).collect()
    if not hours:
        return 0
    load = f"{MERGED}{uuid.uuid4().hex[:12]}"
    parts = spark.createDataFrame([(x._dt, x._hour, -(-x.bytes // target_bytes)) for x in hours], "_dt string, _hour int, _parts long")
    same_hour = rows["_dt"].eqNullSafe(parts["_dt"]) & rows["_hour"].eqNullSafe(parts["_hour"])
    mine = rows.join(F.broadcast(parts), same_hour).drop(parts["_dt"], parts["_hour"])
    # Copies share a part, so one shuffle serves both the removal of copies and the files.
    mine = mine.withColumn("_part", F.pmod(F.xxhash64(*RECORD_KEY), F.col("_parts"))).drop("_parts")
    (
        drop_copies(mine.repartition(*HOUR, "_part"), [*HOUR, "_part"])
        .drop("_part")
        .withColumn(LOAD, F.lit(load))
        .write.mode("append")
        .partitionBy(*HOUR, LOAD)
        .parquet(path)
    )
    replaced = [(folder, load) for x in hours for folder in x.folders]
    log = spark.createDataFrame(replaced, "folder string, merged string").coalesce(1)  # one file appears at once
    log.write.mode("append").parquet(f"{path.rstrip('/')}/{REPLACED}")
    return len(hours)


def compact_lake(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each hour of a lake written by ``append_raw`` and drop records that were appended twice.

    Afterwards an hour lies in one file, or in several if it exceeds
    ``target_bytes``. Hours without new loads are left alone, so a second run
    changes nothing and a regular one costs only what was appended since.
    Appends may go on meanwhile; one merge at a time is assumed.

    Returns ``_dt, _hour, rows_before, rows_after, files_after`` for every hour;
    no rows for a lake that doesn't exist yet. Replaced folders stay on disk:
    ``replaced_folders`` lists them for the lake's owner to delete once no
    earlier reader is left.
    """
    schema = "_dt string, _hour int, rows_before long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, rows_after long, files_after long")
    counts = hour_files(lake_loads(spark, path)).select(*HOUR, "rows").collect()
    before = spark.createDataFrame(counts, schema)
    # Small files can shrink below the target once merged; such an hour is merged again into one file.
    if merge_hours(spark, path, target_bytes):
        merge_hours(spark, path, target_bytes)
    after = hour_files(lake_loads(spark, path))
    same_hour = before["_dt"].eqNullSafe(after["_dt"]) & before["_hour"].eqNullSafe(after["_hour"])
    return before.join(after, same_hour).select(before["_dt"], before["_hour"], "rows_before", F.col("rows").alias("rows_after"), F.col("files").alias("files_after"))
