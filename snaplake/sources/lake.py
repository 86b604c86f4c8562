"""The raw lake: an append-only Parquet folder partitioned by ``_dt`` and ``_hour``,
and its manifest of completion markers, kept in a separate folder."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.records import type_null_columns
from snaplake.schemas import MANIFEST
from snaplake.session import path_exists
from snaplake.sources.tables import LOAD, read_raw_lake


def column_names(fields: list[str], existing: list[str]) -> dict[str, str]:
    """The lake column of each record field.

    Field names are case-sensitive, column names aren't. A field that differs
    from an existing column or an earlier field only in case gets its own name
    with a checksum behind it, the same in every batch.
    """
    names, taken = {}, {c.lower() for c in existing}
    for field in sorted(fields, key=lambda f: (f not in existing, f)):
        name = field or "_"
        if field not in existing and name.lower() in taken:
            name = f"{name}_{zlib.crc32(field.encode()):08x}"
        names[field] = name
        taken.add(name.lower())
    return names


def evolve_schema(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Align a batch with a table: all existing columns first (NULL where the
    batch lacks them), then the batch's new columns. No table, no change."""
    if existing is None:
        return batch
    kept = [
        (F.col(f"`{f.name}`") if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in existing.schema
    ]
    return batch.select(*kept, *[F.col(f"`{c}`") for c in batch.columns if c not in existing.columns])


def append_raw(df: DataFrame, path: str, load: str | None = None) -> int:
    """Write a batch partitioned by ``_dt`` and ``_hour``; return its row count.

    An empty batch writes nothing and returns 0. Each load has its own folder
    within the hour: a rerun adds the rows again, while a batch written again
    under the same ``load`` after a crash replaces its own rows only. New
    columns merge into the lake's schema on reading; one that is NULL in all
    rows is stored as text.
    """
    if df.isEmpty():
        return 0
    obs = Observation("append_raw")
    (
        # Few files per hour, while a large hour is still split over tasks.
        type_null_columns(df)
        .hint("rebalance", F.col("_dt"), F.col("_hour"))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .withColumn(LOAD, F.lit(load or uuid.uuid4().hex[:12]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_dt", "_hour", LOAD)
        .parquet(path)
    )
    return int(obs.get["rows"])


def read_lake(spark: SparkSession, path: str) -> DataFrame | None:
    """The lake at ``path`` or None when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    return read_raw_lake(spark, path)


def commit_partition(
    spark: SparkSession, manifest_path: str, markers: DataFrame, once: bool = False
) -> None:
    """Append completion markers (``_dt``, ``_hour``, ``rows``, ``extracted_at``).

    With ``once``, markers that the manifest already has are left out.

    Call it only after the hour's data is written: readers trust a marker to
    mean the data is complete.
    """
    markers = markers.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MANIFEST.fields])
    if once:
        markers = markers.join(read_manifest(spark, manifest_path), markers.columns, "left_anti")
    markers.write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The manifest table, empty when no marker was written yet."""
    if not path_exists(spark, manifest_path):
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(manifest_path)
