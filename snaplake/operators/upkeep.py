"""What a warehouse lacks after missed loads, and which of its markets have closed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.keys import market_id_of
from snaplake.functions.times import extraction_instant
from snaplake.schemas import WAREHOUSE_KEYS

#: Columns that tell whether a stored fact is up to date.
COMPARED = {
    "fact_market_snapshot": ("extracted_at", "volume", "liquidity", "best_bid", "best_ask"),
    "fact_outcome_snapshot": ("extracted_at", "probability"),
}
#: Extractions without a market after which it counts as closed.
RECENT_HOURS = 24


def stale_hours(name: str, expected: DataFrame, stored: DataFrame) -> DataFrame:
    """``snapshot_ts, missing, outdated``: hours with expected facts that ``stored`` lacks or holds with other values.

    A key counts as outdated if any of its stored rows differs. Stored keys that
    aren't expected don't matter.
    """
    keys = WAREHOUSE_KEYS[name]

    def valued(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*COMPARED[name]).alias(alias))

    same = F.col("wanted").eqNullSafe(F.col("found"))
    return (
        valued(expected, "wanted")
        .join(valued(stored, "found"), keys, "left")
        .groupBy(*keys)
        .agg(F.bool_or(F.col("found").isNull()).alias("missing"), F.bool_or(~same).alias("differs"))
        .where("differs")
        .groupBy("snapshot_ts")
        .agg(F.count_if("missing").alias("missing"), F.count_if(~F.col("missing")).alias("outdated"))
    )


def hours_to_load(expected: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """``snapshot_ts, markets_missing, markets_outdated, outcomes_missing, outcomes_outdated`` of hours that need a load."""
    found = []
    for name, what in (("fact_market_snapshot", "markets"), ("fact_outcome_snapshot", "outcomes")):
        hours = stale_hours(name, expected[name], stored[name])
        found.append(hours.withColumnsRenamed({"missing": f"{what}_missing", "outdated": f"{what}_outdated"}))
    return functools.reduce(lambda a, b: a.join(b, "snapshot_ts", "full"), found).fillna(0)


def vanished_markets(markets: DataFrame, raw: DataFrame, recent_hours: int = RECENT_HOURS) -> DataFrame:
    """``markets`` with ``vanished`` and ``last_seen``; those that vanished are no longer active but closed.

    Only open markets are extracted, so one that none of the latest extracted
    hours holds has closed. Hours without any row don't count, so an outage
    closes nothing, nor does an empty lake.
    """
    # One row per extracted hour: bounded by calendar time.
    hours = raw.select("_dt", "_hour").distinct().orderBy(F.desc("_dt"), F.desc("_hour")).limit(recent_hours).withColumn("recent", F.lit(True))
    seen = (
        raw.select("_dt", "_hour", market_id_of(raw).alias("market_id"), extraction_instant().alias("at"))
        .join(F.broadcast(hours), ["_dt", "_hour"], "left")
        .groupBy("market_id")
        .agg(F.max("at").alias("last_seen"), F.coalesce(F.bool_or("recent"), F.lit(False)).alias("recent"))
    )
    gone = F.lit(not raw.isEmpty()) & ~F.coalesce("recent", F.lit(False))
    return (
        markets.join(seen, "market_id", "left")
        .withColumn("vanished", gone)
        .withColumn("active", F.when(F.col("vanished"), False).otherwise(F.col("active")))
        .withColumn("closed", F.when(F.col("vanished"), True).otherwise(F.col("closed")))
        .drop("recent")
    )
