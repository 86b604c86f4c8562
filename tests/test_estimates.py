"""Estimates stay within their error of exact figures, and rejects and windows are right by hand."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from snaplake.operators.analytics import ranges_at
from snaplake.operators.lake import null_columns_per_batch, record_rejects
from snaplake.plans import lake_jobs, rankings
from snaplake.sources.tables import read_table


@pytest.fixture(scope="module")
def markets(spark, sf001):
    rows = read_table(spark, sf001, "raw_markets").select("_dt", "id", "marketId", "market_id").collect()
    return [(x._dt, x.id or x.marketId or x.market_id or None) for x in rows]


def test_heavy_markets_are_all_found(spark, sf001, markets):
    counts = Counter(m for _, m in markets if m)
    got = {x.market_id: x for x in lake_jobs.approx_heavy_markets(spark, sf001).collect()}
    assert {m for m, n in counts.items() if n >= 0.01 * len(markets)} <= set(got)
    for m, x in got.items():
        assert counts[m] >= 0.009 * len(markets) and abs(x.rows_approx - counts[m]) <= 0.001 * len(markets)
        assert x.share == pytest.approx(x.rows_approx / len(markets))


def test_distinct_markets_of_a_day(spark, sf001, markets):
    exact = defaultdict(set)
    for day, m in markets:
        if m:
            exact[day].add(m)
    got = {x._dt: x.markets_approx for x in lake_jobs.approx_distinct_markets_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(n - len(exact[day])) <= 0.05 * len(exact[day]) for day, n in got.items())


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    as_of = dt.datetime(2026, 3, 24)
    changes = [x.volume_change for x in rankings.metric_ranges_7d(spark, sf001, as_of=as_of).collect() if x.volume_change is not None]
    got = {x["quantile"]: x.value for x in rankings.approx_volume_change_quantiles(spark, sf001, as_of=as_of).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    slack = max(1, 0.01 * len(changes))
    for q, value in got.items():
        wanted = math.ceil(q * len(changes))
        assert value in changes
        assert sum(x < value for x in changes) + 1 - slack <= wanted <= sum(x <= value for x in changes) + slack


def test_each_reject_has_its_first_reason(spark):
    good = dict(id="m", marketId=None, market_id=None, outcomes='["A"]', outcomePrices="[1]", outcome_prices=None, volume="1e3", liquidity=" ")
    changes = {
        None: {}, "no_market_id": dict(id="", outcomes="["), "bad_outcomes": dict(outcomePrices="", outcome_prices="[1,", volume="x"), "bad_measure": dict(liquidity="NaN"),
    }
    rows = [("t", i, *(good | change).values()) for i, change in enumerate(changes.values())]
    raw = spark.createDataFrame(rows * 2, "_extracted_at string, _seq long, " + ", ".join(f"{c} string" for c in good))
    got = sorted(tuple(x) for x in record_rejects(raw).collect())
    assert got == [("t", 1, None, "no_market_id"), ("t", 2, "m", "bad_outcomes"), ("t", 3, "m", "bad_measure")]


def test_columns_without_a_value_are_reported_per_batch(spark):
    rows = [("a", 1, "x", None), ("a", 2, None, None), ("b", 1, None, "y")]
    raw = spark.createDataFrame(rows, "_extracted_at string, _seq long, title string, slug string")
    got = {(x._extracted_at, x.column_name) for x in null_columns_per_batch(raw).collect()}
    assert got == {("a", "slug"), ("b", "title")}


@pytest.mark.parametrize("hours", [[0, 24, 48], [5, 7.5, 30], [12]])
def test_ranges_at_equal_a_scan_of_each_window(spark, hours):
    start, length = dt.datetime(2026, 3, 5), dt.timedelta(days=2)
    facts = [(f"m{i % 3}", start + dt.timedelta(minutes=30 * i - 3600), (i * 7919) % 101) for i in range(200)]
    points = [start + dt.timedelta(hours=h) for h in hours]
    want = {}
    for p in points:
        for m in ("m0", "m1", "m2"):
            if inside := [v for k, t, v in facts if k == m and p - length <= t <= p]:
                want[p, m] = (min(inside), max(inside))
    df = spark.createDataFrame(facts, "market_id string, snapshot_ts timestamp, volume int")
    assert want and {(x.as_of, x.market_id): (x.min, x.max) for x in ranges_at(df, "volume", points, length).collect()} == want
