"""Market histories on small tables made up here."""

import datetime as dt

from snaplake.operators import history


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute)


def test_series_fills_gaps_and_missing_values(spark):
    rows = [("a", at(1), "x", 10, 1), ("a", at(1), "y", None, 2), ("a", at(4), "x", 25, None), ("b", at(2), None, None, 7)]
    facts = spark.createDataFrame(
        [(m, t, e, v, q, None, None) for m, t, e, v, q in rows],
        "market_id string, snapshot_ts timestamp, extracted_at string, volume int, liquidity int, best_bid int, best_ask int",
    )
    for c in history.MEASURES:
        facts = facts.withColumn(c, facts[c].cast("decimal(30,12)"))
    got = history.hourly_market_series(facts).orderBy("market_id", "snapshot_ts").collect()
    def number(x):
        return None if x is None else int(x)

    assert [(r.market_id, r.snapshot_ts.hour, r.observed, *map(number, (r.volume, r.liquidity, r.volume_traded))) for r in got] == [
        ("a", 1, True, 10, 2, None),
        ("a", 2, False, 10, 2, 0),
        ("a", 3, False, 10, 2, 0),
        ("a", 4, True, 25, 2, 15),
        ("b", 2, True, None, 7, None),
    ]


def test_versions_start_where_a_value_changes(spark):
    rows = [
        ("m", " T ", "true", "2026-03-01T01:00:00Z", 0),
        ("m", "old", "true", "2026-03-01T02:00:00Z", 0),
        ("m", "T", None, "2026-03-01T02:00:00Z", 1),
        ("m", "", "FALSE", "2026-03-01T03:00:00Z", 0),
        ("m", "U", "no", "2026-03-01T04:00:00Z", 0),
        ("", "x", "true", "2026-03-01T04:00:00Z", 1),
        ("n", None, None, "2026-03-01T04:00:00Z", 2),
    ]
    raw = spark.createDataFrame(rows + rows[:2], "id string, title string, active string, _extracted_at string, _seq long")
    got = history.market_change_history(raw).orderBy("market_id", "valid_from").collect()
    assert [(r.market_id, r.valid_from, r.valid_to, r.title, r.active, r.closed) for r in got] == [
        ("m", at(1), at(3), "T", True, None),
        ("m", at(3), at(4), "T", False, None),
        ("m", at(4), None, "U", False, None),
        ("n", at(4), None, None, None, None),
    ]
