"""Merging a lake's small files keeps every record, drops copies and survives a stop."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplake.sources import compaction
from snaplake.sources.compaction import compact_lake
from snaplake.sources.lake import append_raw
from snaplake.sources.tables import read_raw_lake, read_table, replaced_folders


def batch(spark, hour, seqs, text="x", at="2026-03-01T10:05:00Z"):
    rows = [("2026-03-01", hour, at, s, f"{text}{s}") for s in seqs]
    return spark.createDataFrame(rows, "_dt string, _hour int, _extracted_at string, _seq long, title string")


def contents(spark, path):
    return Counter(tuple(x) for x in read_raw_lake(spark, path).select("_dt", "_hour", "_extracted_at", "_seq", "title").collect())


def report(df):
    return {x._hour: (x.rows_before, x.rows_after, x.files_after) for x in df.collect()}


def test_copies_go_and_all_records_stay(spark, scratch):
    path = f"{scratch}/lake"
    first = batch(spark, 10, range(5))
    for rows in (first, first, batch(spark, 10, [1], at="2026-03-01T10:40:00Z"), batch(spark, 11, [None, None, 7])):
        append_raw(rows, path)
    old = read_raw_lake(spark, path)
    want = contents(spark, path)
    assert report(compact_lake(spark, path)) == {10: (11, 6, 1), 11: (3, 3, 1)}
    got = contents(spark, path)
    assert set(got) == set(want) and got[("2026-03-01", 11, "2026-03-01T10:05:00Z", None, None)] == want[("2026-03-01", 11, "2026-03-01T10:05:00Z", None, None)]
    # A reader from before still finds its files.
    assert old.count() == 14 and replaced_folders(spark, path).count() == 4


def test_a_second_run_changes_nothing_and_appends_go_on(spark, scratch):
    path = f"{scratch}/lake"
    for seqs in ([1, 2], [3]):
        append_raw(batch(spark, 10, seqs), path)
    append_raw(batch(spark, 11, [1]), path)
    compact_lake(spark, path)
    log = replaced_folders(spark, path).count()
    files = sorted(Path(path).rglob("*.parquet"))
    assert report(compact_lake(spark, path)) == {10: (3, 3, 1), 11: (1, 1, 1)}
    assert sorted(Path(path).rglob("*.parquet")) == files
    # A new field and a repeated record arrive; only their hour is merged again.
    append_raw(batch(spark, 10, [3, 4]).withColumn("tags", F.lit("new")), path)
    assert read_raw_lake(spark, path).count() == 6
    assert report(compact_lake(spark, path)) == {10: (5, 4, 1), 11: (1, 1, 1)}
    assert replaced_folders(spark, path).count() == log + 2 and "tags" in read_raw_lake(spark, path).columns


def test_a_stop_before_publishing_loses_and_doubles_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/lake"
    for seqs in ([1, 2], [2, 3]):
        append_raw(batch(spark, 10, seqs), path)
    want = contents(spark, path)
    with monkeypatch.context() as m:
        # The log can't be written below a file name that holds a NUL character.
        m.setattr(compaction, "REPLACED", "\0")
        with pytest.raises(Exception):
            compact_lake(spark, path)
    assert contents(spark, path) == want
    assert report(compact_lake(spark, path)) == {10: (4, 3, 1)}


def test_large_hours_are_split_at_the_target(spark, scratch):
    path = f"{scratch}/lake"
    for i in range(2):
        rows = spark.range(20000).select(
            F.lit("2026-03-01").alias("_dt"), F.lit(10).alias("_hour"), F.lit("a").alias("_extracted_at"), (F.col("id") + i * 20000).alias("_seq"),
            F.sha2((F.col("id") + i).cast("string"), 256).alias("title"),
        )
        append_raw(rows, path)
    before, after, files = report(compact_lake(spark, path, target_bytes=500_000))[10]
    assert before == after == 40000 and files > 1
    assert report(compact_lake(spark, path, target_bytes=500_000))[10] == (before, after, files)
    assert report(compact_lake(spark, path))[10] == (before, after, 1)


def test_an_absent_lake_has_no_hours(spark, scratch):
    assert compact_lake(spark, f"{scratch}/none").count() == 0


def test_the_given_lake_keeps_its_records(spark, sf001, scratch):
    raw, path = read_table(spark, sf001, "raw_markets"), f"{scratch}/lake"
    for i in range(2):
        append_raw(raw.where(F.col("_seq") % 2 == i), path)
    rows = compact_lake(spark, path).collect()
    key = ["_extracted_at", "_seq"]
    assert sum(x.rows_before for x in rows) == raw.count()
    assert sum(x.rows_after for x in rows) == raw.select(key).distinct().count() and all(x.files_after == 1 for x in rows)
    back = read_raw_lake(spark, path).select(raw.columns)
    assert back.exceptAll(raw).isEmpty() and raw.distinct().exceptAll(back).isEmpty()
