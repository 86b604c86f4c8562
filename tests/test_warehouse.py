"""Upserts and warehouse loads on small raw batches built here."""

import datetime as dt
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplake.operators import normalize as N
from snaplake.operators import upsert as U
from snaplake.operators.lake import distinct_markets_between
from snaplake.operators.upkeep import stale_hours, vanished_markets
from snaplake.plans import lake_jobs, rankings, warehouse_jobs
from snaplake.plans.warehouse_jobs import existing_tables
from snaplake.schemas import DIM_MARKET, DIM_OUTCOME, FACT_MARKET_SNAPSHOT, FACT_OUTCOME_SNAPSHOT, WAREHOUSE_TABLES
from snaplake.sources.lake import append_raw
from snaplake.sources.tables import read_raw_lake, read_table
from snaplake.sources.warehouse import Warehouse

RAW_COLS = "id string, title string, question string, createdAt string, updatedAt string, volume string, " \
    "outcomes string, outcomePrices string, _extracted_at string, _dt string, _hour int, _payload string, _seq long"


def raw_rows(spark, rows):
    full = []
    for r in rows:
        d = dict(id=None, title=None, question=None, createdAt=None, updatedAt=None, volume=None,
                 outcomes=None, outcomePrices=None, _dt="2026-03-01", _hour=10, _seq=0)
        d.update(r)
        d["_payload"] = json.dumps({k: v for k, v in d.items() if not k.startswith("_")})
        full.append(tuple(d[c.split()[0]] for c in RAW_COLS.split(", ")))
    return spark.createDataFrame(full, RAW_COLS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_markets_last_write_wins_but_times_keep_last_non_null(spark):
    raw = raw_rows(spark, [
        dict(id="m1", title="Old", createdAt="2026-03-01T00:00:00Z", updatedAt="2026-03-01T09:00:00Z",
             _extracted_at="2026-03-01T10:05:00Z"),
        dict(id="m1", title=None, createdAt=None, updatedAt="2026-02-01T00:00:00Z",
             _extracted_at="2026-03-01T10:40:00Z"),
    ])
    got = U.upsert_markets(empty(spark, DIM_MARKET), N.project_markets(raw)).collect()
    assert len(got) == 1
    row = got[0]
    assert row.title is None
    assert row.created_at == dt.datetime(2026, 3, 1)
    # An older update time from the newer record is stored: last write, not greatest.
    assert row.updated_at == dt.datetime(2026, 2, 1)


def test_extractions_in_one_hour_collapse_to_the_newest(spark):
    raw = raw_rows(spark, [
        dict(id="m1", volume="100", _extracted_at="2026-03-01T10:40:00Z", _seq=0),
        dict(id="m1", volume="50", _extracted_at="2026-03-01T10:05:00Z", _seq=7),
    ])
    got = U.upsert_market_snapshots(empty(spark, FACT_MARKET_SNAPSHOT), N.project_market_snapshots(raw)).collect()
    assert len(got) == 1 and float(got[0].volume) == 100.0
    assert got[0].snapshot_ts == dt.datetime(2026, 3, 1, 10)


def test_outcome_dropped_by_a_later_record_of_the_hour_survives(spark):
    raw = raw_rows(spark, [
        dict(id="m1", outcomes='["A","B","C"]', outcomePrices='["0.2","0.3","0.5"]', _extracted_at="2026-03-01T10:05:00Z"),
        dict(id="m1", outcomes='["A","B"]', outcomePrices='["0.6"]', _extracted_at="2026-03-01T10:40:00Z"),
    ])
    ex = N.explode_outcomes(raw)
    facts = U.upsert_outcome_snapshots(empty(spark, FACT_OUTCOME_SNAPSHOT), ex).orderBy("outcome_id").collect()
    assert [r.outcome_id for r in facts] == ["m1:0", "m1:1", "m1:2"]
    assert [None if r.probability is None else float(r.probability) for r in facts] == [0.6, None, 0.5]
    dims = U.upsert_outcomes(empty(spark, DIM_OUTCOME), ex).orderBy("outcome_id").collect()
    assert [r.outcome_label for r in dims] == ["A", "B", "C"]


def test_outcomes_need_both_lists(spark):
    raw = raw_rows(spark, [
        dict(id="m1", outcomes='["A","B"]', outcomePrices="[]", _extracted_at="2026-03-01T10:05:00Z", _seq=0),
        dict(id="m2", outcomes='["A","B"]', outcomePrices="[1,", _extracted_at="2026-03-01T10:05:00Z", _seq=1),
        dict(id="m3", outcomes='["A"]', outcomePrices='["0.6","0.4"]', _extracted_at="2026-03-01T10:05:00Z", _seq=2),
        dict(id="", title="no id", outcomes='["A"]', outcomePrices='["1"]', _extracted_at="2026-03-01T10:05:00Z", _seq=3),
    ])
    got = N.explode_outcomes(raw).orderBy("outcome_id").collect()
    got = [(r.outcome_id, None if r.probability is None else float(r.probability)) for r in got]
    assert got == [("m1:0", None), ("m1:1", None), ("m3:0", 0.6)]


def _warehouse_tables(wh):
    return {n: sorted(tuple(r) for r in wh.read(n).collect()) for n in WAREHOUSE_TABLES}


def test_load_is_idempotent_and_order_independent(spark, sf001, scratch):
    raw = read_table(spark, sf001, "raw_markets").where("_dt = '2026-03-22' AND _hour < 10")
    existing = existing_tables(spark, sf001)
    one_shot = Warehouse(spark, f"{scratch}/a")
    one_shot.adopt(existing, raw)
    first = _warehouse_tables(one_shot)
    # Loading the same rows again changes nothing.
    one_shot.load(raw)
    assert _warehouse_tables(one_shot) == first
    # Hour by hour, newest hours first, gives the same tables.
    stepwise = Warehouse(spark, f"{scratch}/b")
    stepwise.adopt(existing)
    hours = sorted({r._hour for r in raw.select("_hour").distinct().collect()}, reverse=True)
    for h in hours:
        stepwise.load(raw.where(F.col("_hour") == h), dates=["2026-03-22"])
    assert _warehouse_tables(stepwise) == first


def test_create_keeps_existing_tables(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/w")
    wh.create()
    wh.write("dim_market", spark.createDataFrame([("m1",) + (None,) * 9], DIM_MARKET))
    catalog = wh.create()
    assert wh.read("dim_market").count() == 1
    assert catalog.where("table_name = 'fact_market_snapshot' AND is_key").count() == 2


def test_appended_hours_are_visible_at_once_and_compaction_changes_nothing(spark, sf001, scratch):
    raw = read_table(spark, sf001, "raw_markets").where("_dt = '2026-03-22' AND _hour < 3")
    want = Warehouse(spark, f"{scratch}/want")
    got = Warehouse(spark, f"{scratch}/got")
    for wh in (want, got):
        wh.adopt(existing_tables(spark, sf001))
    got.compact()  # nothing to merge yet
    for hour in (1, 0):
        rows = raw.where(F.col("_hour") == hour)
        want.load(rows)
        got.append(U.warehouse_updates(rows))
        assert _warehouse_tables(got) == _warehouse_tables(want)
    got.compact()
    assert got._appended("fact_market_snapshot") is None
    assert _warehouse_tables(got) == _warehouse_tables(want)
    got.append(U.warehouse_updates(raw.where("_hour = 2")))
    want.load(raw.where("_hour = 2"))
    assert _warehouse_tables(got) == _warehouse_tables(want)


def test_reports_read_only_the_days_of_their_window(spark, sf001, scratch):
    wh = Warehouse(spark, f"{scratch}/w")
    wh.adopt(existing_tables(spark, sf001))
    got = rankings.top_volume_24h(spark, wh.path)
    assert got.collect() == rankings.top_volume_24h(spark, sf001).collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "snapshot_ts" in line]
    assert len(scans) == 1 and re.search(r"PartitionFilters: \[snapshot_date#\d+ IN \(2026-03-23,2026-03-24\)", scans[0])


def test_upsert_rewrites_only_the_dates_it_touches(spark, sf001, scratch):
    wh = Warehouse(spark, f"{scratch}/w")
    wh.adopt({"fact_market_snapshot": read_table(spark, sf001, "fact_market_snapshot")})

    def files():
        return {p.parent.name: p.name for p in Path(wh.table_path("fact_market_snapshot")).rglob("*.parquet")}

    before = files()
    raw = read_table(spark, sf001, "raw_markets").where("_dt = '2026-03-22'")
    wh.merge_table("fact_market_snapshot", U.update_versions("fact_market_snapshot", N.project_market_snapshots(raw)))
    assert {day for day, name in files().items() if before[day] != name} == {"snapshot_date=2026-03-22"}


def test_bootstrap_creates_absent_tables(spark, sf001, scratch):
    read_table(spark, sf001, "dim_market").write.parquet(f"{scratch}/in/dim_market.parquet")
    for _ in range(2):
        catalog = warehouse_jobs.bootstrap_warehouse(spark, f"{scratch}/in", f"{scratch}/w")
        assert catalog.count() == 30
    wh = Warehouse(spark, f"{scratch}/w")
    assert wh.read("dim_market").count() > 0 == wh.read("dim_outcome").count()
    created = read_table(spark, sf001, "dim_market").where("created_at IS NOT NULL").count()
    assert wh.read("dim_market").where("created_at IS NOT NULL").count() == created


def test_a_lake_reads_back_as_written(spark, scratch):
    batch = raw_rows(spark, [dict(id="m1", _extracted_at="2026-03-01T10:05:00Z")]).withColumn("tags", F.lit(None))
    assert append_raw(batch, f"{scratch}/lake") == 1
    back = read_raw_lake(spark, f"{scratch}/lake")
    assert set(back.columns) == set(batch.columns) and dict(back.dtypes)["tags"] == "string"
    assert tuple(back.select(batch.columns).first()) == tuple(batch.first())


def test_day_summaries_answer_ranges_and_stay_as_they_are(spark, scratch):
    ids = {"2026-03-01": range(0, 4000), "2026-03-02": range(3000, 6000), "2026-03-03": range(10)}
    raw = spark.createDataFrame([(day, str(i)) for day, own in ids.items() for i in own] * 2, "_dt string, id string")
    path = f"{scratch}/days"
    lake_jobs.store_market_sketches(spark, raw.where("_dt < '2026-03-03'"), path)
    old = {p: p.read_bytes() for p in Path(path).rglob("*.parquet")}
    got = distinct_markets_between(lake_jobs.store_market_sketches(spark, raw, path)).collect()
    assert len(got) == 6 and all(p.read_bytes() == x for p, x in old.items())
    for x in got:
        exact = len(set().union(*[own for day, own in ids.items() if x.from_dt <= day <= x.to_dt]))
        assert abs(x.markets_approx - exact) <= 0.05 * exact


def test_missed_hours_are_found_and_loaded_once(spark, sf001, scratch):
    path = f"{scratch}/w"
    first = warehouse_jobs.backfill_missed_hours(spark, sf001, path).collect()
    assert any(x.markets_missing for x in first) and any(x.markets_outdated for x in first)
    assert warehouse_jobs.backfill_missed_hours(spark, sf001, path).count() == 0
    # Facts of other hours keep even their repeated keys.
    hours = [x.snapshot_ts for x in first]
    old = read_table(spark, sf001, "fact_market_snapshot").where(~F.col("snapshot_ts").isin(hours))
    new = Warehouse(spark, path).read("fact_market_snapshot").where(~F.col("snapshot_ts").isin(hours))
    assert sorted(map(repr, old.collect())) == sorted(map(repr, new.select(old.columns).collect()))


def test_stale_hours_by_hand(spark):
    schema = "snapshot_ts timestamp, market_id string, outcome_id string, extracted_at string, probability double"
    hour = [dt.datetime(2026, 3, 1, h) for h in range(4)]
    wanted = [(hour[0], "m", "m:0", "a", 0.5), (hour[1], "m", "m:0", "a", None), (hour[2], "m", "m:0", "a", 0.1), (hour[2], "m", "m:1", "a", 0.1)]
    stored = [wanted[0], wanted[1], (hour[2], "m", "m:0", "a", 0.1), (hour[2], "m", "m:0", "b", 0.1), (hour[3], "m", "m:0", "a", 0.1)]
    got = stale_hours("fact_outcome_snapshot", spark.createDataFrame(wanted, schema), spark.createDataFrame(stored, schema))
    assert [tuple(x) for x in got.collect()] == [(hour[2], 1, 1)]


def test_markets_that_left_the_extractions_are_closed(spark):
    raw = raw_rows(spark, [
        dict(id="old", _extracted_at="2026-03-01T10:05:00Z", _hour=10), dict(id="m1", _extracted_at="2026-03-01T12:05:00Z", _hour=12),
        dict(id="m2", _extracted_at="2026-03-01T15:05:00Z", _hour=15),
    ])
    rows = [(m, None, None, None, active, None, None, None, None, None) for m, active in (("old", True), ("m1", None), ("m2", True), ("never", None))]
    markets = spark.createDataFrame(rows, DIM_MARKET)
    got = {x.market_id: (x.active, x.closed, x.vanished, x.last_seen and x.last_seen.hour) for x in vanished_markets(markets, raw, 2).collect()}
    assert got == {"old": (False, True, True, 10), "m1": (None, None, False, 12), "m2": (True, None, False, 15), "never": (False, True, True, None)}
    assert vanished_markets(markets, raw.where("false")).where("vanished OR closed").count() == 0


def test_hours_loaded_one_by_one_equal_one_load(spark, scratch):
    tables = {name: empty(spark, schema) for name, schema in WAREHOUSE_TABLES.items()}
    own = dict(outcomes='["A","B"]', outcomePrices="[0.4]")
    tables["raw_markets"] = raw_rows(spark, [
        dict(id="m1", volume="1", _extracted_at="2026-03-01T10:05:00Z", **own), dict(id="m2", volume="2", _extracted_at="2026-03-01T10:05:00Z", _seq=1),
        dict(id="m1", volume="3", title="New", _extracted_at="2026-03-01T11:05:00Z", _hour=11, **own),
        dict(id="m3", volume="4", _extracted_at="2026-03-01T12:05:00Z", _hour=12), dict(id="m1", volume="5", _extracted_at="2026-03-01T13:05:00Z", _hour=13),
    ])
    marked = [("2026-03-01", h, 1, f"2026-03-01T{h}:05:00Z") for h in (13, 10, 11, 11)]
    tables["raw_manifest"] = spark.createDataFrame(marked, "_dt string, _hour int, rows long, extracted_at string")
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    steps = warehouse_jobs.incremental_hourly_replay(spark, scratch, f"{scratch}/steps").orderBy("_hour").collect()
    assert [(x._hour, x.raw_rows, x.snapshot_rows) for x in steps] == [(10, 2, 2), (11, 1, 3), (13, 1, 4)]
    warehouse_jobs.load_ready_hours(spark, scratch, f"{scratch}/once")
    for name in WAREHOUSE_TABLES:
        stepwise, once = (sorted(map(repr, Warehouse(spark, f"{scratch}/{x}").read(name).collect())) for x in ("steps", "once"))
        assert stepwise == once and once


@pytest.mark.parametrize("job", [warehouse_jobs.backfill_missed_hours, warehouse_jobs.incremental_hourly_replay])
def test_raw_rows_are_parsed_once_for_markets_and_once_for_outcomes(spark, scratch, monkeypatch, job):
    tables = {name: empty(spark, schema) for name, schema in WAREHOUSE_TABLES.items()}
    stamp = "2026-03-01T10:05:00Z"
    tables["raw_markets"] = raw_rows(spark, [dict(id=f"m{i}", outcomes='["A"]', outcomePrices="[0.4]", _extracted_at=stamp, _seq=i) for i in range(5)])
    tables["raw_manifest"] = spark.createDataFrame([("2026-03-01", 10, 5, stamp)], "_dt string, _hour int, rows long, extracted_at string")
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    parsed = spark.sparkContext.accumulator(0)

    def counted(seq):
        parsed.add(1)
        return seq

    ready = warehouse_jobs.L.ready_rows
    count = F.udf(counted, "long")
    monkeypatch.setattr(warehouse_jobs.L, "ready_rows", lambda raw, manifest: ready(raw, manifest).withColumn("_seq", count("_seq")))
    assert job(spark, scratch, f"{scratch}/w").count() == 1
    assert {n: Warehouse(spark, f"{scratch}/w").read(n).count() for n in WAREHOUSE_TABLES} == dict.fromkeys(WAREHOUSE_TABLES, 5)
    assert parsed.value == 2 * 5
