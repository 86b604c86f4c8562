"""Rankings and ranges over the hourly fact tables.

``volume`` is a cumulative counter, so growth over a window is the maximum
minus the minimum, never a sum; the reported "latest" value is the window's
maximum, not the last observation. Plans aggregate per market before joining
the dimension, then finish with an ordered limit (``TakeOrderedAndProject``),
so only the per-market aggregates are shuffled and only ``k`` rows reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.keys import display_title, display_title_trimmed

DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """A UTC-aware datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def close_of_newest_hour(facts: DataFrame) -> dt.datetime | None:
    """The instant right after the newest snapshot hour in ``facts``.

    This is the natural reporting instant of an hourly warehouse: a report
    run just after the latest load. One scalar aggregate, read from Parquet
    statistics where the reader supports it.
    """
    # As a number, so the time zone of this process doesn't shift it.
    micros = facts.agg(F.unix_micros(F.max("snapshot_ts"))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros, hours=1)


def trailing_window(
    facts: DataFrame, as_of: str | dt.datetime, duration: dt.timedelta, ts_col: str = "snapshot_ts"
) -> DataFrame:
    """Rows with ``as_of - duration <= ts <= as_of``; both ends are included.

    The bounds are literals, so they fold and push down to the Parquet scan.
    ``days_of_window`` names the partitions of a table partitioned by date.
    """
    end = as_instant(as_of)
    start = end - duration
    return facts.where(F.col(ts_col).between(F.lit(start), F.lit(end)))


def days_of_window(as_of: str | dt.datetime, duration: dt.timedelta) -> list[str]:
    """The UTC days that a trailing window reaches into."""
    end = as_instant(as_of)
    first = (end - duration).date()
    return [str(first + dt.timedelta(days=k)) for k in range((end.date() - first).days + 1)]


def drop_invalid_metric(df: DataFrame, metric: str) -> DataFrame:
    """Drop NULL (and, for floating columns, NaN) measurements."""
    c = F.col(metric)
    if dict(df.dtypes).get(metric) in ("double", "float"):
        return df.where(c.isNotNull() & ~F.isnan(c))
    return df.where(c.isNotNull())


def metric_range(facts: DataFrame, metric: str, keys: tuple[str, ...] = ("market_id",)) -> DataFrame:
    """Per key: ``min``, ``max`` and ``change`` (max minus min) of a measure.

    NULLs are ignored; one observation gives a change of 0 and a key whose
    values are all NULL gets NULLs. Differences are taken in decimal and
    returned as double.
    """
    c = F.col(metric)
    agg = facts.groupBy(*keys).agg(F.min(c).alias("_min"), F.max(c).alias("_max"))
    return agg.select(
        *keys,
        F.col("_min").cast("double").alias("min"),
        F.col("_max").cast("double").alias("max"),
        (F.col("_max") - F.col("_min")).cast("double").alias("change"),
    )


def attach_market(df: DataFrame, dim_market: DataFrame, title: Column | None = None) -> DataFrame:
    """Inner join of per-market rows to the dimension, adding ``title``.

    The join strategy is left to the planner: adaptive execution turns it into
    a broadcast join when the dimension is measured small at run time and keeps
    a sort-merge join otherwise.
    """
    t = display_title() if title is None else title
    dims = dim_market.select("market_id", t.alias("title"))
    return df.join(dims, "market_id", "inner")


def top_metric_range(
    facts: DataFrame,
    dim_market: DataFrame,
    metric: str,
    as_of: str | dt.datetime,
    duration: dt.timedelta,
    k: int,
    change_name: str,
    latest_name: str,
) -> DataFrame:
    """The ``k`` markets whose measure ranged most over the window.

    Markets without a valid value in the window, or missing from the
    dimension, are absent. Ties break by ``market_id``.
    """
    window = drop_invalid_metric(
        trailing_window(facts.select("snapshot_ts", "market_id", metric), as_of, duration), metric
    )
    ranges = metric_range(window, metric)
    ranked = attach_market(ranges, dim_market)
    return (
        ranked.orderBy(F.col("change").desc(), F.col("market_id").asc())
        .limit(k)
        .select("title", F.col("change").alias(change_name), F.col("max").alias(latest_name))
    )


def top_volume(facts, dim_market, as_of, duration=DAY, k=5, label="24h") -> DataFrame:
    """Markets whose cumulative volume grew most in the window."""
    return top_metric_range(
        facts, dim_market, "volume", as_of, duration, k, f"volume_{label}", "volume_latest"
    )


def top_liquidity_change(facts, dim_market, as_of, duration=DAY, k=10, label="24h") -> DataFrame:
    """Markets whose liquidity ranged most in the window."""
    return top_metric_range(
        facts,
        dim_market,
        "liquidity",
        as_of,
        duration,
        k,
        f"liquidity_change_{label}",
        "liquidity_latest",
    )


def probability_ranges(outcome_facts: DataFrame, as_of, duration=DAY) -> DataFrame:
    """Per market outcome: ``p_min``, ``p_max`` and ``prob_change`` over the
    window, with no validity filter: an all-NULL outcome stays with NULLs."""
    window = trailing_window(
        outcome_facts.select("snapshot_ts", "market_id", "outcome_id", "probability"),
        as_of,
        duration,
    )
    r = metric_range(window, "probability", ("market_id", "outcome_id"))
    return r.select(
        "market_id",
        "outcome_id",
        F.col("min").alias("p_min"),
        F.col("max").alias("p_max"),
        F.col("change").alias("prob_change"),
    )


def top_probability_change(
    outcome_facts: DataFrame, dim_market: DataFrame, dim_outcome: DataFrame, as_of, duration=DAY, k=10
) -> DataFrame:
    """The ``k`` outcomes whose price ranged most, by absolute change, NULLs last.

    Rows need both a market and an outcome dimension row. ``title`` is the
    market's title as stored, possibly NULL or blank.
    """
    r = probability_ranges(outcome_facts, as_of, duration)
    joined = attach_market(r, dim_market, F.col("title")).join(
        dim_outcome.select("outcome_id", "outcome_label"), "outcome_id", "inner"
    )
    return (
        joined.orderBy(
            F.abs(F.col("prob_change")).desc_nulls_last(),
            F.col("market_id").asc(),
            F.col("outcome_id").asc(),
        )
        .limit(k)
        .select("title", "outcome_label", F.col("prob_change").alias("prob_change_24h"))
    )


def most_active_markets(dim_market: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recently updated markets flagged active.

    NULL or false ``active`` is excluded. "Active" means recently updated, not
    recently traded. The title is space-trimmed and skips blanks.
    """
    return (
        dim_market.where(F.col("active"))
        .select("market_id", display_title_trimmed().alias("title"), "updated_at")
        .orderBy(F.col("updated_at").desc_nulls_last(), F.col("market_id").asc())
        .limit(k)
    )


def recent_snapshots(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest market snapshots across all markets."""
    return (
        facts.select(
            "market_id",
            "snapshot_ts",
            F.col("volume").cast("double").alias("volume"),
            F.col("liquidity").cast("double").alias("liquidity"),
        )
        .orderBy(F.col("snapshot_ts").desc(), F.col("market_id").asc())
        .limit(k)
    )


def count_markets(dim_market: DataFrame) -> DataFrame:
    """Number of markets ever loaded."""
    return dim_market.agg(F.count(F.lit(1)).cast("long").alias("markets"))


def metric_ranges(facts: DataFrame, as_of, duration=WEEK) -> DataFrame:
    """Per market with any window row: min, max and change of volume and of
    liquidity, whether or not the dimension knows the market."""
    window = trailing_window(
        facts.select("snapshot_ts", "market_id", "volume", "liquidity"), as_of, duration
    )
    agg = window.groupBy("market_id").agg(
        F.min("volume").alias("vmin"),
        F.max("volume").alias("vmax"),
        F.min("liquidity").alias("lmin"),
        F.max("liquidity").alias("lmax"),
    )
    return agg.select(
        "market_id",
        F.col("vmin").cast("double").alias("volume_min"),
        F.col("vmax").cast("double").alias("volume_max"),
        (F.col("vmax") - F.col("vmin")).cast("double").alias("volume_change"),
        F.col("lmin").cast("double").alias("liquidity_min"),
        F.col("lmax").cast("double").alias("liquidity_max"),
        (F.col("lmax") - F.col("lmin")).cast("double").alias("liquidity_change"),
    )


def daily_volume(facts: DataFrame) -> DataFrame:
    """Per market and UTC day with a volume: growth of the counter that day
    (max minus min) and the day's maximum."""
    valid = facts.where(F.col("volume").isNotNull()).select(
        "market_id", F.to_date("snapshot_ts").alias("day"), "volume"
    )
    r = metric_range(valid, "volume", ("market_id", "day"))
    return r.select(
        "market_id", "day", F.col("change").alias("volume_change"), F.col("max").alias("volume_max")
    )


def latest_market_state(facts: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Each known market's newest snapshot (latest hour, then latest
    ``extracted_at`` text) with its display title."""
    newest = facts.groupBy("market_id").agg(
        F.max_by(
            F.struct("snapshot_ts", "volume", "liquidity", "best_bid", "best_ask"),
            F.struct("snapshot_ts", "extracted_at"),
        ).alias("s")
    )
    return attach_market(newest, dim_market).select(
        "market_id",
        "title",
        F.col("s.snapshot_ts").alias("snapshot_ts"),
        *[F.col(f"s.{m}").cast("double").alias(m) for m in ("volume", "liquidity", "best_bid", "best_ask")],
    )


def midnights_between(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """UTC midnights ``m`` with ``first < m <= last``."""
    first, last = as_instant(first), as_instant(last)
    m = first.replace(hour=0, minute=0, second=0, microsecond=0) + DAY
    out = []
    while m <= last:
        out.append(m)
        m += DAY
    return out


def ranges_at(facts: DataFrame, metric: str, as_ofs: list[dt.datetime], duration: dt.timedelta) -> DataFrame:
    """``metric_range`` per market for the trailing window of each instant in ``as_ofs``, as ``as_of, market_id, ...``.

    The windows' ends lie on a common grid. All facts of a market between two
    neighbouring grid points belong to the same windows, as do those on one
    point, so each such group is reduced to two values before it is copied to its
    windows. For a report at every midnight that is one group per day.
    """
    points = sorted(as_instant(a) for a in as_ofs)
    first = points[0] - duration
    second = dt.timedelta(microseconds=1)
    step = math.gcd(duration // second, *[(p - points[0]) // second for p in points]) or 1
    since = F.unix_micros("snapshot_ts") - F.unix_micros(F.lit(first))
    groups = (
        facts.where(F.col("snapshot_ts").between(F.lit(first), F.lit(points[-1])))
        .groupBy("market_id", F.floor(since / step).alias("_cell"), (since % step == 0).alias("_on_grid"))
        .agg(F.min(metric).alias("_low"), F.max(metric).alias("_high"), F.min("snapshot_ts").alias("_at"))
    )
    length = F.expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")
    holding = F.filter(F.array(*[F.lit(p) for p in points]), lambda p: F.col("_at").between(p - length, p))
    ends = groups.select("market_id", F.explode(F.array("_low", "_high")).alias(metric), holding.alias("_points"))
    return metric_range(ends.select("market_id", metric, F.explode("_points").alias("as_of")), metric, ("as_of", "market_id"))


def daily_top_volume_history(
    facts: DataFrame, dim_market: DataFrame, as_ofs: list[dt.datetime], k: int = 5, duration=WEEK
) -> DataFrame:
    """The trailing-window volume ranking as it stood at each given instant.

    One aggregation serves all instants; the top ``k`` of each is a window limit,
    planned as a per-group top-k.
    """
    if not as_ofs:
        schema = "as_of timestamp, rank int, market_id string, title string, volume_7d double, volume_latest double"
        return facts.sparkSession.createDataFrame([], schema)
    ranges = ranges_at(facts.where(F.col("volume").isNotNull()), "volume", as_ofs, duration)
    w = Window.partitionBy("as_of").orderBy(F.col("change").desc(), F.col("market_id").asc())
    return (
        attach_market(ranges, dim_market)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "as_of",
            F.col("rank").cast("int").alias("rank"),
            "market_id",
            "title",
            F.col("change").alias("volume_7d"),
            F.col("max").alias("volume_latest"),
        )
    )


def volume_change_quantiles(
    facts: DataFrame, as_of, quantiles=(0.5, 0.9, 0.99), duration=WEEK, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of per-market volume growth over the window.

    ``percentile_approx`` merges fixed-size sketches, so its memory does not
    grow with the number of markets; its rank error is ``1/accuracy``.
    """
    window = trailing_window(facts.select("snapshot_ts", "market_id", "volume"), as_of, duration)
    changes = metric_range(window.where(F.col("volume").isNotNull()), "volume")
    qs = [float(q) for q in quantiles]
    agg = changes.agg(
        F.percentile_approx("change", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("x")))
    ).select(F.col("col.q").alias("quantile"), F.col("col.x").cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )
