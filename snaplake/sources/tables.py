"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import path_exists

#: Innermost partition of a raw lake: the load that wrote the rows.
LOAD = "_load"
#: Folder within a lake that lists the load folders replaced by merged ones.
REPLACED = "_replaced"
#: How the names of merged loads begin.
MERGED = "merged-"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out over all cores by ``columns``, if it is read in fewer parts than there are cores.

    For costly parsing of tables that lie in a few files. Larger tables are read
    in more parts and aren't shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *columns) if df.rdd.getNumPartitions() < cores else df


def load_folder() -> Column:
    """The folder of a lake row within the lake, as ``2026-03-25/7/<load>``."""
    return F.concat_ws("/", "_dt", "_hour", LOAD)


def replaced_folders(spark: SparkSession, path: str) -> DataFrame:
    """Load folders (``folder``) whose rows a merged load (``merged``) holds now."""
    schema, log = "folder string, merged string", f"{path.rstrip('/')}/{REPLACED}"
    return spark.read.schema(schema).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], schema)


def lake_loads(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a raw lake with the load that wrote them.

    Folders that a merge replaced, or that an unfinished merge left behind, are
    pruned by their names and not read. The list of them has a line per load and
    hour ever merged, bounded by calendar time.
    """
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    if LOAD in df.columns:
        replaced = replaced_folders(spark, path).collect()
        finished = sorted({x.merged for x in replaced})
        df = df.where(~F.col(LOAD).startswith(MERGED) | F.col(LOAD).isin(finished))
        if replaced:
            df = df.where(~load_folder().isin([x.folder for x in replaced]))
    if "_hour" in df.columns:
        df = df.withColumn("_hour", df["_hour"].cast("int"))
    return df


def read_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw lake, keeping ``_dt`` as text and ``_hour`` as int.

    A lake written by ``append_raw`` is partitioned by ``_dt`` and ``_hour``;
    partition inference would otherwise turn ``_dt`` into a date. Schemas of
    files with different fields are merged.
    """
    return lake_loads(spark, path).drop(LOAD)
