"""Ranking and range reports over the warehouse tables.

``as_of`` defaults to the close of the newest loaded snapshot hour, the
instant a report run right after the latest hourly load would use. Reports over
a window take a folder of table files or a warehouse's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import analytics as A
from snaplake.operators import history as H
from snaplake.operators import ratings
from snaplake.session import path_exists, prepare_session
from snaplake.sources.tables import read_table, table_path
from snaplake.sources.warehouse import Warehouse


def _facts_dims(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    return (
        read_table(spark, tables_dir, "fact_market_snapshot"),
        read_table(spark, tables_dir, "dim_market"),
    )


def _as_of(facts: DataFrame, as_of):
    if as_of is not None:
        return A.as_instant(as_of)
    found = A.close_of_newest_hour(facts)
    # An empty fact table has no newest hour; any instant gives empty windows.
    return found or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _window(spark: SparkSession, tables_dir: str, as_of, duration: dt.timedelta, *names: str) -> tuple[dt.datetime, list[DataFrame]]:
    """The reporting instant and the named tables; of a warehouse's facts only the days of the window are read."""
    prepare_session(spark)
    if path_exists(spark, table_path(tables_dir, names[0])):
        tables = [read_table(spark, tables_dir, name) for name in names]
        facts = tables[0] if names[0] == "fact_market_snapshot" else read_table(spark, tables_dir, "fact_market_snapshot")
        return _as_of(facts, as_of), tables
    warehouse = Warehouse(spark, tables_dir)
    if as_of is None:
        newest = warehouse.newest_hour()
        as_of = newest + dt.timedelta(hours=1) if newest else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    days = A.days_of_window(as_of, duration)
    return A.as_instant(as_of), [warehouse.read(name, days) for name in names]


def _top_volume(spark: SparkSession, tables_dir: str, as_of, duration: dt.timedelta, k: int, label: str) -> DataFrame:
    as_of, (facts, dims) = _window(spark, tables_dir, as_of, duration, "fact_market_snapshot", "dim_market")
    return A.top_volume(facts, dims, as_of, duration, k, label)


def _top_liquidity_change(spark: SparkSession, tables_dir: str, as_of, duration: dt.timedelta, k: int, label: str) -> DataFrame:
    as_of, (facts, dims) = _window(spark, tables_dir, as_of, duration, "fact_market_snapshot", "dim_market")
    return A.top_liquidity_change(facts, dims, as_of, duration, k, label)


def top_volume_24h(spark: SparkSession, tables_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The markets whose cumulative volume grew most in the 24 hours before ``as_of``."""
    return _top_volume(spark, tables_dir, as_of, A.DAY, k, "24h")


def top_volume_default(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Top ten by 24-hour volume growth: the answer when a question names no window."""
    return _top_volume(spark, tables_dir, as_of, A.DAY, k, "24h")


def top_volume_7d(spark: SparkSession, tables_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The markets whose cumulative volume grew most in the seven days before ``as_of``."""
    return _top_volume(spark, tables_dir, as_of, A.WEEK, k, "7d")


def top_liquidity_change_24h(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The markets whose liquidity ranged most in the 24 hours before ``as_of``."""
    return _top_liquidity_change(spark, tables_dir, as_of, A.DAY, k, "24h")


def top_liquidity_change_7d(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The markets whose liquidity ranged most in the seven days before ``as_of``."""
    return _top_liquidity_change(spark, tables_dir, as_of, A.WEEK, k, "7d")


def top_probability_change_24h(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The outcomes whose price moved over the widest range in the 24 hours before ``as_of``."""
    as_of, tables = _window(spark, tables_dir, as_of, A.DAY, "fact_outcome_snapshot", "dim_market", "dim_outcome")
    return A.top_probability_change(*tables, as_of, A.DAY, k)


def most_active_markets(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most recently updated markets flagged active."""
    prepare_session(spark)
    return A.most_active_markets(read_table(spark, tables_dir, "dim_market"), k)


def recent_snapshots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The newest market snapshots across all markets."""
    prepare_session(spark)
    return A.recent_snapshots(read_table(spark, tables_dir, "fact_market_snapshot"), k)


def count_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of markets ever loaded into the warehouse."""
    prepare_session(spark)
    return A.count_markets(read_table(spark, tables_dir, "dim_market"))


def metric_ranges_7d(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per market: range of volume and liquidity over the seven days before ``as_of``."""
    as_of, (facts,) = _window(spark, tables_dir, as_of, A.WEEK, "fact_market_snapshot")
    return A.metric_ranges(facts, as_of, A.WEEK)


def probability_ranges_24h(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per market outcome: range of its price over the 24 hours before ``as_of``."""
    prepare_session(spark)
    facts = read_table(spark, tables_dir, "fact_market_snapshot")
    outcome_facts = read_table(spark, tables_dir, "fact_outcome_snapshot")
    if as_of is None:
        as_of = A.close_of_newest_hour(outcome_facts) or _as_of(facts, None)
    return A.probability_ranges(outcome_facts, A.as_instant(as_of), A.DAY)


def daily_market_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and UTC day: growth of the cumulative volume counter."""
    prepare_session(spark)
    return A.daily_volume(read_table(spark, tables_dir, "fact_market_snapshot"))


def latest_market_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market board: each known market's newest snapshot with its title."""
    facts, dims = _facts_dims(spark, tables_dir)
    return A.latest_market_state(facts, dims)


def hourly_market_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market's measures for every hour, gaps filled, for charts and models."""
    prepare_session(spark)
    return H.hourly_market_series(read_table(spark, tables_dir, "fact_market_snapshot"))


def market_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each market's title or status flags changed, rebuilt from the raw lake."""
    prepare_session(spark)
    return H.market_change_history(read_table(spark, tables_dir, "raw_markets"))


def corrected_volume_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each market really traded where its volume counter was corrected downwards."""
    prepare_session(spark)
    return H.corrected_growth(read_table(spark, tables_dir, "fact_market_snapshot"))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of each team by the odds of its matches, comparable between teams that never meet."""
    prepare_session(spark)
    odds = ratings.match_odds(read_table(spark, tables_dir, "dim_outcome"), read_table(spark, tables_dir, "fact_outcome_snapshot"))
    return ratings.team_ratings(odds)


def daily_top_volume_history(
    spark: SparkSession, tables_dir: str, as_ofs: list | None = None, k: int = 5
) -> DataFrame:
    """The seven-day volume ranking as it stood at each midnight.

    By default the midnights are those after the first snapshot up to the
    close of the newest loaded hour.
    """
    facts, dims = _facts_dims(spark, tables_dir)
    if as_ofs is None:
        bounds = facts.agg({"snapshot_ts": "min"}).collect()[0][0]
        end = A.close_of_newest_hour(facts)
        as_ofs = [] if bounds is None else A.midnights_between(bounds, end)
    return A.daily_top_volume_history(facts, dims, as_ofs, k)


def approx_volume_change_quantiles(
    spark: SparkSession, tables_dir: str, as_of=None, quantiles=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of the seven-day volume change across markets."""
    as_of, (facts,) = _window(spark, tables_dir, as_of, A.WEEK, "fact_market_snapshot")
    return A.volume_change_quantiles(facts, as_of, quantiles)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the reports return at the reporting instant 2026-03-24 00:00 UTC, the
# close of the newest loaded hour of the bundled sample tables.

_AS_OF = "TIMESTAMPTZ '2026-03-24 00:00:00+00'"


def _top_range_sql(metric: str, hours: int, k: int, change: str, latest: str) -> str:
    return f"""
WITH w AS (
  SELECT market_id, {metric} AS m FROM fact_market_snapshot
  WHERE snapshot_ts BETWEEN {_AS_OF} - INTERVAL {hours} HOUR AND {_AS_OF} AND {metric} IS NOT NULL
), a AS (SELECT market_id, max(m) - min(m) AS chg, max(m) AS mx FROM w GROUP BY market_id)
SELECT coalesce(d.title, d.question, d.market_id) AS title,
       CAST(a.chg AS DOUBLE) AS {change}, CAST(a.mx AS DOUBLE) AS {latest}
FROM a JOIN dim_market d ON d.market_id = a.market_id
ORDER BY a.chg DESC, a.market_id ASC LIMIT {k}
"""


TOP_VOLUME_24H_SQL = _top_range_sql("volume", 24, 5, "volume_24h", "volume_latest")
TOP_VOLUME_DEFAULT_SQL = _top_range_sql("volume", 24, 10, "volume_24h", "volume_latest")
TOP_VOLUME_7D_SQL = _top_range_sql("volume", 168, 5, "volume_7d", "volume_latest")
TOP_LIQUIDITY_CHANGE_24H_SQL = _top_range_sql("liquidity", 24, 10, "liquidity_change_24h", "liquidity_latest")
TOP_LIQUIDITY_CHANGE_7D_SQL = _top_range_sql("liquidity", 168, 10, "liquidity_change_7d", "liquidity_latest")

TOP_PROBABILITY_CHANGE_24H_SQL = f"""
WITH a AS (
  SELECT market_id, outcome_id, max(probability) - min(probability) AS chg
  FROM fact_outcome_snapshot
  WHERE snapshot_ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
  GROUP BY market_id, outcome_id
)
SELECT m.title, o.outcome_label, CAST(a.chg AS DOUBLE) AS prob_change_24h
FROM a JOIN dim_market m ON m.market_id = a.market_id JOIN dim_outcome o ON o.outcome_id = a.outcome_id
ORDER BY abs(a.chg) DESC NULLS LAST, a.market_id, a.outcome_id LIMIT 10
"""

MOST_ACTIVE_MARKETS_SQL = """
SELECT market_id,
       coalesce(nullif(regexp_replace(title, '^ +| +$', '', 'g'), ''),
                nullif(regexp_replace(question, '^ +| +$', '', 'g'), ''), market_id) AS title,
       updated_at
FROM dim_market WHERE active
ORDER BY updated_at DESC NULLS LAST, market_id LIMIT 20
"""

COUNT_MARKETS_SQL = "SELECT count(*) AS markets FROM dim_market"

METRIC_RANGES_7D_SQL = f"""
SELECT market_id,
       CAST(min(volume) AS DOUBLE) AS volume_min, CAST(max(volume) AS DOUBLE) AS volume_max,
       CAST(max(volume) - min(volume) AS DOUBLE) AS volume_change,
       CAST(min(liquidity) AS DOUBLE) AS liquidity_min, CAST(max(liquidity) AS DOUBLE) AS liquidity_max,
       CAST(max(liquidity) - min(liquidity) AS DOUBLE) AS liquidity_change
FROM fact_market_snapshot
WHERE snapshot_ts BETWEEN {_AS_OF} - INTERVAL 7 DAY AND {_AS_OF}
GROUP BY market_id
"""

PROBABILITY_RANGES_24H_SQL = f"""
SELECT market_id, outcome_id,
       CAST(min(probability) AS DOUBLE) AS p_min, CAST(max(probability) AS DOUBLE) AS p_max,
       CAST(max(probability) - min(probability) AS DOUBLE) AS prob_change
FROM fact_outcome_snapshot
WHERE snapshot_ts BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
GROUP BY market_id, outcome_id
"""

DAILY_MARKET_VOLUME_SQL = """
SELECT market_id, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day,
       CAST(max(volume) - min(volume) AS DOUBLE) AS volume_change, CAST(max(volume) AS DOUBLE) AS volume_max
FROM fact_market_snapshot WHERE volume IS NOT NULL
GROUP BY 1, 2
"""

RECENT_SNAPSHOTS_SQL = """
SELECT market_id, snapshot_ts, CAST(volume AS DOUBLE) AS volume, CAST(liquidity AS DOUBLE) AS liquidity
FROM fact_market_snapshot ORDER BY snapshot_ts DESC, market_id LIMIT 10
"""

CORRECTED_VOLUME_GROWTH_SQL = """
WITH hours AS (
  SELECT market_id, snapshot_ts, volume FROM fact_market_snapshot WHERE volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_ts ORDER BY extracted_at DESC NULLS LAST, volume DESC) = 1
),
steps AS (SELECT market_id, coalesce(volume - lag(volume) OVER (PARTITION BY market_id ORDER BY snapshot_ts), 0) AS step FROM hours)
SELECT market_id, CAST(sum(greatest(step, 0)) AS DOUBLE) AS growth, count(*) FILTER (WHERE step < 0) AS corrections,
       CAST(sum(greatest(-step, 0)) AS DOUBLE) AS corrected
FROM steps GROUP BY market_id
"""

DAILY_TOP_VOLUME_HISTORY_SQL = """
WITH facts AS (SELECT snapshot_ts, market_id, volume FROM fact_market_snapshot WHERE volume IS NOT NULL),
days AS (
  SELECT unnest(range(date_trunc('day', min(snapshot_ts)) + INTERVAL 1 DAY, max(snapshot_ts) + INTERVAL 61 MINUTE, INTERVAL 1 DAY)) AS as_of
  FROM fact_market_snapshot
),
ranges AS (
  SELECT as_of, market_id, max(volume) - min(volume) AS growth, max(volume) AS latest
  FROM days JOIN facts ON snapshot_ts BETWEEN as_of - INTERVAL 7 DAY AND as_of GROUP BY as_of, market_id
)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY growth DESC, market_id) AS INTEGER) AS rank, market_id,
       coalesce(title, question, market_id) AS title, CAST(growth AS DOUBLE) AS volume_7d, CAST(latest AS DOUBLE) AS volume_latest
FROM ranges JOIN dim_market USING (market_id)
QUALIFY rank <= 5
"""

LATEST_MARKET_STATE_SQL = """
SELECT market_id, coalesce(title, question, market_id) AS title, snapshot_ts, CAST(volume AS DOUBLE) AS volume,
       CAST(liquidity AS DOUBLE) AS liquidity, CAST(best_bid AS DOUBLE) AS best_bid, CAST(best_ask AS DOUBLE) AS best_ask
FROM fact_market_snapshot JOIN dim_market USING (market_id)
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY snapshot_ts DESC, extracted_at DESC NULLS LAST) = 1
"""
