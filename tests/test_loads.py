"""Creating a warehouse, appending batches to it, and odd values on the way in."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from snaplake.functions.times import to_instant
from snaplake.operators import records as R
from snaplake.operators.analytics import close_of_newest_hour
from snaplake.operators.upsert import warehouse_updates
from snaplake.schemas import WAREHOUSE_TABLES
from snaplake.sources.warehouse import Warehouse


def rows_of(warehouse):
    return {n: sorted(map(repr, warehouse.read(n).collect())) for n in WAREHOUSE_TABLES}


def test_create_keeps_rows_and_appends_equal_one_load(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_markets.parquet").where("_dt = '2026-03-22' AND _hour < 2")
    once, parts = Warehouse(spark, f"{scratch}/once"), Warehouse(spark, f"{scratch}/parts")
    once.create()
    once.load(raw)
    loaded = rows_of(once)
    assert all(loaded.values())
    os.remove(f"{scratch}/once/dim_market/_SUCCESS")
    once.create()
    assert rows_of(once) == loaded
    parts.create()
    for hour in (1, 0, 0):  # out of order, and one batch replayed as after a crash
        parts.append(warehouse_updates(raw.where(F.col("_hour") == hour)))
    parts.compact()
    assert rows_of(parts) == loaded


def test_long_fractions_and_local_time_zone(spark):
    times = spark.createDataFrame([("1772360100.1234567",)], "t string").select(to_instant("t").alias("snapshot_ts"))
    micros = times.select(F.unix_micros("snapshot_ts")).first()[0]
    assert micros == 1772360100123457
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        close = close_of_newest_hour(times)
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert close == dt.datetime.fromtimestamp(1772360100, dt.timezone.utc) + dt.timedelta(hours=1, microseconds=123457)


def test_repeated_member_names_keep_the_page(spark):
    pages = spark.createDataFrame([('[{"id": 1, "id": 2}, {"id": 3}]',)], "body string")
    assert [x.id for x in R.unwrap_pages(pages).select(R.record_text(F.col("rec"), "id").alias("id")).collect()] == ["2", "3"]
