"""Streams of pages, runs, questions and markers: order, batches and restarts change nothing. Rows are made up here."""

import datetime as dt
import random

import pytest
from snaplake.streaming import runs

PAGES, LOG = "page_id long, run_id long, fetched_at timestamp, page_no int, body string", "run_id long, page_size int, pages int"


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("seed", [1, 2])
def test_complete_runs_in_any_order(spark, scratch, seed):
    start = dt.datetime(2026, 3, 1, 10)
    fetched = {1: [0, 1, 2], 2: [0, 2], 3: [0], 4: [1], 6: [0, 0]}
    pages = [(100 * run + i, run, start + dt.timedelta(hours=run, minutes=n), n, "junk") for run, own in fetched.items() for i, n in enumerate(own)]
    log = [(1, 10, 3), (2, 10, 3), (4, 10, 2), (5, 10, 1), (6, 10, 1), (7, 10, 0)]
    arrivals = [(p, PAGES, "pages") for p in pages] + [(x, LOG, "log") for x in log]
    random.Random(seed).shuffle(arrivals)
    land(spark, [], PAGES, f"{scratch}/pages")
    land(spark, [], LOG, f"{scratch}/log")
    for k in range(0, len(arrivals), 6):
        for row, schema, folder in arrivals[k : k + 6]:
            land(spark, [row], schema, f"{scratch}/{folder}")
        # Every call is a restart from the checkpoint.
        runs.stream_complete_runs(spark, f"{scratch}/pages", f"{scratch}/log", scratch, PAGES, LOG, max_files_per_trigger=4)
    got = sorted(map(tuple, runs.current_states(spark, scratch).collect()))
    assert got == [
        (1, 3, 3, "complete", None), (2, 3, 2, "incomplete", 1), (3, None, 1, "unfinished", None), (4, 2, 1, "incomplete", 0),
        (5, 1, 0, "incomplete", 0), (6, 1, 1, "complete", None), (7, 0, 0, "complete", None),
    ]
    marked = sorted(map(tuple, runs.complete_runs(spark, scratch).collect()))
    assert marked == [(1, "2026-03-01", 11, 3), (6, "2026-03-01", 16, 1), (7, None, None, 0)]
