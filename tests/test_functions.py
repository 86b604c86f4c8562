"""Edge cases of the column functions and record operators on small built rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from snaplake.functions import json_list, normalize_json, to_instant, to_number
from snaplake.operators import records as R

UTC = dt.timezone.utc


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_number_is_lenient(spark):
    got = _one_col(spark, [" 1.5 ", "1e3", "", "x", "NaN", "inf", None, "0", "-2.5E-1", "1e18"], to_number)
    as_float = [None if g is None else float(g) for g in got]
    assert as_float == [1.5, 1000.0, None, None, None, None, None, 0.0, -0.25, None]


def test_to_instant_accepts_iso_and_epoch_seconds(spark):
    values = [
        "2026-03-01T10:15:00Z", "1772360100", "2026-03-01T11:15:00+01:00", "2026-03-01 10:15",
        "2026-03-01", "0", "", "bad", "10:15:00", "-5", None, "2026",
    ]
    got = _one_col(spark, values, to_instant)
    ten15 = dt.datetime(2026, 3, 1, 10, 15)
    assert got[:5] == [ten15, ten15, ten15, ten15, dt.datetime(2026, 3, 1)]
    assert got[5:11] == [None] * 6
    # Bare digits are epoch seconds, even when they look like a year.
    assert got[11] == dt.datetime(1970, 1, 1, 0, 33, 46)


def test_normalize_json_keeps_malformed_text_as_string(spark):
    got = _one_col(spark, ["[1, 2]", "[1,", "12", "  ", "[]", None, '{"a": 1}'], normalize_json)
    assert [None if g is None else json.loads(g) for g in got] == [[1, 2], "[1,", "12", None, [], None, {"a": 1}]


def test_json_list_needs_a_strict_list(spark):
    got = _one_col(spark, ['["A", "B"]', '["0.6"]', "[1,", '"[]"', "[]", '[1, null, "x"]'], json_list)
    assert got == [["A", "B"], ["0.6"], None, None, [], ["1", None, "x"]]


def _pages(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")


def test_unwrap_pages_handles_every_page_shape(spark):
    bodies = [
        '[{"id": 1}, 7, {"id": 2, "v": NaN}]',
        '{"data": [{"id": 3}]}',
        '{"id": 4, "x": [Infinity, -Infinity]}',
        "[]", '{"data": []}', "7", "null", "<html>oops</html>", '[{"id": 5},',
        '{"error": "rate limited"}',
    ]
    got = R.unwrap_pages(_pages(spark, bodies)).select("page_id", "pos", "record").orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos) for r in got] == [(0, 0), (0, 2), (1, 0), (2, 0), (9, 0)]
    records = [json.loads(r.record) for r in got]
    assert records[1] == {"id": 2, "v": None}
    assert records[3] == {"id": 4, "x": [None, None]}


def test_nan_inside_strings_is_kept(spark):
    got = R.unwrap_pages(_pages(spark, ['[{"t": "NaN \\" Infinity", "n": NaN}]'])).collect()
    assert json.loads(got[0].record) == {"t": 'NaN " Infinity', "n": None}


def test_open_filter_only_drops_boolean_flags(spark):
    bodies = [
        '[{"id": 1, "closed": true}, {"id": 2}, {"id": 3, "active": false}, '
        '{"id": 4, "active": "false"}, {"id": 5, "archived": null}, {"id": 6, "archived": true}]'
    ]
    recs = R.filter_open_markets(R.unwrap_pages(_pages(spark, bodies)))
    assert sorted(r.pos for r in recs.collect()) == [1, 3, 4]


def test_keyword_filter(spark):
    bodies = ['[{"slug": "csgo-final"}, {"title": "CS2 final"}, {"question": "Counter-Strike?"}, {"title": null}]']
    recs = R.filter_keyword_records(R.unwrap_pages(_pages(spark, bodies)))
    assert sorted(r.pos for r in recs.collect()) == [0, 2]
    everything = R.filter_keyword_records(R.unwrap_pages(_pages(spark, bodies)), keywords=["  ", ""])
    assert everything.count() == 4


def test_flatten_values(spark):
    bodies = ['{"a": [], "b": {}, "c": "[]", "d": [1, 2], "e": true, "f": 1.50, "g": null, "h": NaN, "i": "x"}']
    got = {r.field: r.value for r in R.flatten_fields_long(R.unwrap_pages(_pages(spark, bodies))).collect()}
    assert got["a"] is None and got["b"] is None and got["g"] is None and got["h"] is None
    assert got["c"] == "[]" and json.loads(got["d"]) == [1, 2] and got["e"] == "true"
    assert float(got["f"]) == 1.5 and got["i"] == "x"


def test_stamp_snapshot_formats_the_instant(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 10, 15, 0, 123400, tzinfo=UTC),), (dt.datetime(2026, 3, 1, 23, 5, tzinfo=UTC),)],
        "ts timestamp",
    )
    got = R.stamp_snapshot(df, F.col("ts")).collect()
    assert got[0]._extracted_at == "2026-03-01T10:15:00.123400Z"
    assert got[1]._extracted_at == "2026-03-01T23:05:00Z"
    assert got[0]._extracted_at_epoch_ms == 1772360100123
    assert (got[1]._dt, got[1]._hour) == ("2026-03-01", 23)
