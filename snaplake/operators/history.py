"""Histories of single markets: gap-free hourly series, and versions of titles and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import column_or_null
from snaplake.functions.times import extraction_instant
from snaplake.operators.normalize import with_market_id

MEASURES = ("volume", "liquidity", "best_bid", "best_ask")
FLAGS = ("active", "closed", "archived")


def hourly_market_series(facts: DataFrame) -> DataFrame:
    """One row per market and hour from its first to its last snapshot.

    Hours without a snapshot, or without a value, take the last earlier value;
    ``observed`` tells whether the hour has a snapshot. Of repeated rows the
    newest extraction with a value counts. ``volume_traded`` is the growth of
    the volume counter since the hour before, so growth over a gap falls into
    the first hour after it.
    """
    newest = [F.max_by(m, F.struct(F.col(m).isNotNull(), "extracted_at")).alias(m) for m in MEASURES]
    hours = facts.groupBy("market_id", F.date_trunc("hour", "snapshot_ts").alias("hour")).agg(*newest)
    # A market has at most one row per hour here, so its window is bounded by calendar time.
    in_order = Window.partitionBy("market_id").orderBy("hour")
    filled = hours.withColumns({m: F.last(m, ignorenulls=True).over(in_order) for m in MEASURES}).withColumns(
        {"before": F.lag("volume").over(in_order), "next": F.lead("hour").over(in_order)}
    )
    last = F.coalesce(F.col("next") - F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    spread = filled.withColumn("snapshot_ts", F.explode(F.sequence("hour", last, F.expr("INTERVAL 1 HOUR"))))
    observed = F.col("snapshot_ts") == F.col("hour")
    traded = F.col("volume") - F.when(observed, F.col("before")).otherwise(F.col("volume"))
    return spread.select(
        "market_id", "snapshot_ts", observed.alias("observed"), *MEASURES, traded.cast("decimal(30,12)").alias("volume_traded")
    )


def market_change_history(raw: DataFrame) -> DataFrame:
    """Versions of each market's title and status flags, from raw records.

    A missing value takes the market's last earlier one. A version lasts while
    all four stay equal over successive extractions that hold the market;
    ``valid_to`` is NULL for the current one.
    """
    records = with_market_id(raw)
    title = F.regexp_replace(column_or_null(records, "title"), r"(?U)^\s+|\s+$", "")
    flags = [F.lower(column_or_null(records, f)) for f in FLAGS]
    values = F.struct(
        F.when(title != "", title).alias("title"),
        *[F.when(t == "true", True).when(t == "false", False).alias(f) for f, t in zip(FLAGS, flags, strict=True)],
    )
    states = (
        records.select(F.col("_market_id").alias("market_id"), extraction_instant().alias("valid_from"), "_seq", values.alias("state"))
        .where("valid_from IS NOT NULL")
        .groupBy("market_id", "valid_from")
        .agg(F.max_by("state", "_seq").alias("state"))
        .select("market_id", "valid_from", "state.*")
    )
    in_order = Window.partitionBy("market_id").orderBy("valid_from")
    columns = ["title", *FLAGS]
    filled = states.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in columns})
    state = F.struct(*columns)
    first = F.row_number().over(in_order) == 1
    changed = filled.withColumn("starts", first | ~state.eqNullSafe(F.lag(state).over(in_order))).where("starts")
    return changed.select("market_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), *columns)


def corrected_growth(facts: DataFrame) -> DataFrame:
    """``market_id, growth, corrections, corrected``: what a market traded, and how its volume counter was corrected.

    Growth is summed from hour to hour, over gaps too, and goes on from the
    lower value where the counter falls. Of repeated rows that with the
    greatest ``extracted_at`` counts, then that with the greatest volume.
    """
    hours = (
        facts.where("volume IS NOT NULL")
        .groupBy("market_id", "snapshot_ts")
        .agg(F.max(F.struct("extracted_at", "volume"))["volume"].alias("volume"))
    )
    in_order = Window.partitionBy("market_id").orderBy("snapshot_ts")
    step = F.col("volume") - F.lag("volume").over(in_order)
    return (
        hours.withColumn("step", F.coalesce(step, F.lit(0)))
        .groupBy("market_id")
        .agg(
            F.sum(F.greatest("step", F.lit(0))).cast("double").alias("growth"),
            F.count_if(F.col("step") < 0).alias("corrections"),
            F.sum(F.greatest(-F.col("step"), F.lit(0))).cast("double").alias("corrected"),
        )
    )
