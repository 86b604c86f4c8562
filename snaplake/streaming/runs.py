"""Complete extraction runs, from the streams of landed pages and of the extractor's log.

A run's log row says how many pages it fetched, and each landed page says which
one it is. Either may arrive first, and pages may arrive late or never. So both
streams are counted together per run. There is no watermark: the state is one
row per run, bounded by calendar time, and a page that arrives weeks late still
completes its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snaplake.session import path_exists
from snaplake.streaming.jobs import drained, file_stream

STATES = "run_id long, pages int, landed long, status string, first_lost int, first_page_at timestamp"


def run_states(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, pages, landed, status, first_lost, first_page_at`` of every run in either table, batch or stream.

    ``status`` is unfinished without a log row, complete once every page from 0
    on has landed, whatever it holds, and else incomplete, with the first lost
    page.
    """
    landed = pages.select("run_id", F.col("page_no").cast("int").alias("page_no"), "fetched_at", F.lit(None).cast("int").alias("pages"))
    logged = runs.select("run_id", F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("timestamp").alias("fetched_at"), F.col("pages").cast("int"))
    counted = landed.unionByName(logged).groupBy("run_id").agg(
        F.max("pages").alias("pages"), F.collect_set("page_no").alias("numbers"), F.min("fetched_at").alias("first_page_at")
    )
    wanted = F.when(F.col("pages") > 0, F.sequence(F.lit(0), F.col("pages") - 1)).otherwise(F.array().cast("array<int>"))
    lost = F.array_min(F.array_except(wanted, "numbers"))
    status = F.when(F.col("pages").isNull(), "unfinished").when(lost.isNull(), "complete").otherwise("incomplete")
    return counted.select(
        "run_id",
        "pages",
        F.size("numbers").cast("long").alias("landed"),
        status.alias("status"),
        F.when(F.col("pages").isNotNull(), lost).alias("first_lost"),
        "first_page_at",
    )


def mark_complete_runs(changed: DataFrame, batch_id: int, root: str) -> None:
    """Write the states that a batch changed, and a marker for each run that it completed.

    Each batch writes to folders of its own, so repeating it after a crash
    changes nothing, and a run that later pages touch again isn't marked twice.
    """
    spark = changed.sparkSession
    changed.write.mode("overwrite").parquet(f"{root}/states/batch={batch_id}")
    # Read back, so the stream's state isn't computed twice.
    complete = spark.read.schema(STATES).parquet(f"{root}/states/batch={batch_id}").where("status = 'complete'")
    if path_exists(spark, f"{root}/markers"):
        marked = spark.read.schema("run_id long, batch long").parquet(f"{root}/markers").where(F.col("batch") < batch_id)
        complete = complete.join(marked, "run_id", "left_anti")
    markers = complete.select(
        "run_id", F.date_format("first_page_at", "yyyy-MM-dd").alias("_dt"), F.hour("first_page_at").alias("_hour"), "pages"
    )
    markers.write.mode("overwrite").parquet(f"{root}/markers/batch={batch_id}")


def stream_complete_runs(
    spark: SparkSession,
    pages_dir: str,
    runs_dir: str,
    root: str,
    pages_schema: StructType | str,
    runs_schema: StructType | str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Follow pages and runs as they arrive; keep states and completion markers under ``root``.

    Started again with the same ``root``, it goes on where it stopped.
    """
    pages, runs = file_stream(spark, pages_dir, pages_schema, max_files_per_trigger), file_stream(spark, runs_dir, runs_schema, max_files_per_trigger)
    writer = (
        run_states(pages, runs)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: mark_complete_runs(batch, int(batch_id), root))
    )
    return drained(writer, available_now, interval)


def current_states(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of every run that ``stream_complete_runs`` has seen."""
    log = spark.read.schema(f"{STATES}, batch long").parquet(f"{root}/states")
    newest = log.groupBy("run_id").agg(F.max_by(F.struct("pages", "landed", "status", "first_lost"), "batch").alias("state"))
    return newest.select("run_id", "state.*")


def complete_runs(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, _dt, _hour, pages``: the completion markers written so far."""
    return spark.read.schema("run_id long, _dt string, _hour int, pages int").parquet(f"{root}/markers").drop("batch")
