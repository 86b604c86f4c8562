"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snaplake.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    This cuts the lineage and computes costly columns once. Spark also learns
    the table's true size, from which it chooses between broadcast and
    shuffled joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
