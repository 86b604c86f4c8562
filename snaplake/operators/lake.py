"""Reports over the raw lake and its completion markers.

Counts that must ignore repeated rows (a batch appended twice) are computed
in two aggregation levels, record key first, so every level is a plain
partial-then-final aggregate and no single key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import column_or_null, first_present
from snaplake.functions.json_text import json_list, normalize_json
from snaplake.functions.keys import market_id_of
from snaplake.functions.numbers import to_number
from snaplake.functions.times import extraction_instant, snapshot_hour, to_instant
from snaplake.operators.normalize import RECORD_KEY
from snaplake.schemas import RAW_META_COLUMNS

HOUR = ["_dt", "_hour"]
#: Two to this power are the registers of a distinct count, which give an error of about 0.8%.
SKETCH_BITS = 14


def distinct_records(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(_extracted_at, _seq)`` with the named columns.

    Rows sharing a record key are identical copies, so any one represents
    them. Only the needed columns are shuffled.
    """
    cols = list(dict.fromkeys(RECORD_KEY + [c for c in columns if c in raw.columns]))
    return raw.select(*cols).dropDuplicates(RECORD_KEY)


def load_summary(raw: DataFrame) -> DataFrame:
    """Rows per hourly partition, with the snapshot hour it loads into.

    Every row counts: repeats, reruns and rows without a market id.
    """
    return (
        raw.groupBy(*HOUR)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*HOUR, snapshot_hour().alias("snapshot_ts"), "rows")
    )


def snapshot_hours(raw: DataFrame) -> DataFrame:
    """Each raw partition and the UTC hour its rows load into."""
    return raw.select(*HOUR).distinct().select(*HOUR, snapshot_hour().alias("snapshot_ts"))


def marker_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare lake partitions with completion markers, hour by hour.

    ``status`` is ``unmarked`` (rows, no marker), ``empty`` (marker, no rows),
    ``mismatch`` (reported and stored counts differ) or ``ok``.
    """
    lake = raw.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("raw_rows"))
    marks = manifest.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("markers"), F.sum("rows").alias("reported_rows")
    )
    j = lake.join(marks, HOUR, "full_outer")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    markers = F.coalesce(F.col("markers"), F.lit(0)).cast("long")
    return j.select(
        *HOUR,
        raw_rows.alias("raw_rows"),
        markers.alias("markers"),
        F.col("reported_rows").cast("long").alias("reported_rows"),
        F.when(markers == 0, "unmarked")
        .when(raw_rows == 0, "empty")
        .when(F.col("reported_rows") != raw_rows, "mismatch")
        .otherwise("ok")
        .alias("status"),
    )


def rerun_hours(raw: DataFrame) -> DataFrame:
    """Hours written by more than one extraction or holding repeated rows."""
    per_record = raw.groupBy(*HOUR, "_extracted_at", "_seq").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_record.groupBy(*HOUR, "_extracted_at").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records")
    )
    per_hour = per_run.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("extractions"),
        (F.sum("rows") - F.sum("records")).alias("repeated_rows"),
        F.min(extraction_instant("_extracted_at")).alias("first_extracted_at"),
        F.max(extraction_instant("_extracted_at")).alias("last_extracted_at"),
    )
    return per_hour.where((F.col("extractions") > 1) | (F.col("repeated_rows") > 0)).select(
        *HOUR,
        F.col("extractions").cast("long"),
        F.col("repeated_rows").cast("long"),
        "first_extracted_at",
        "last_extracted_at",
    )


def column_drift(raw: DataFrame) -> DataFrame:
    """When each record field first and last carried a value, and how often.

    One pass computes three aggregates per column; the single result row is
    then unpivoted into one row per column.
    """
    fields = [c for c in raw.columns if c not in RAW_META_COLUMNS]
    hour_ts = snapshot_hour()
    aggs = []
    for i, c in enumerate(fields):
        has = F.col(f"`{c}`").isNotNull()
        aggs += [
            F.min(F.when(has, hour_ts)).alias(f"f{i}"),
            F.max(F.when(has, hour_ts)).alias(f"l{i}"),
            F.count(F.col(f"`{c}`")).alias(f"n{i}"),
        ]
    if not fields:
        return raw.sparkSession.createDataFrame(
            [], "column_name string, first_hour timestamp, last_hour timestamp, filled_rows bigint"
        )
    wide = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"f{i}").alias("first_hour"),
                F.col(f"l{i}").alias("last_hour"),
                F.col(f"n{i}").cast("long").alias("filled_rows"),
            )
            for i, c in enumerate(fields)
        ]
    )
    return wide.select(F.inline(entries))


def market_first_seen(raw: DataFrame) -> DataFrame:
    """When each market first and last appeared, in how many extractions and
    how many raw rows (repeats included)."""
    ids = raw.select(market_id_of(raw).alias("market_id"), "_extracted_at").where(
        F.col("market_id").isNotNull()
    )
    per_run = ids.groupBy("market_id", "_extracted_at").agg(F.count(F.lit(1)).alias("n"))
    return per_run.groupBy("market_id").agg(
        F.min(extraction_instant("_extracted_at")).alias("first_seen"),
        F.max(extraction_instant("_extracted_at")).alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("extractions"),
        F.sum("n").cast("long").alias("rows"),
    )


def hour_markers(raw: DataFrame) -> DataFrame:
    """One completion marker per extraction found in the lake.

    ``rows`` counts distinct ``_seq`` values, so a batch appended twice counts
    once.
    """
    per_record = raw.select("_extracted_at", *HOUR, "_seq").distinct()
    return per_record.groupBy("_extracted_at", *HOUR).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        *HOUR, "rows", F.col("_extracted_at").alias("extracted_at")
    )


def ready_rows(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw rows of hours that carry at least one completion marker.

    A semi join: several markers for an hour do not repeat rows. The marker
    side is reduced to distinct hours, a set bounded by calendar time (24 per
    day), so it is broadcast.
    """
    hours = manifest.select(*HOUR).distinct()
    return raw.join(F.broadcast(hours), HOUR, "left_semi").select(*raw.columns)


def read_hour(raw: DataFrame, dt: str, hour: int) -> DataFrame:
    """All rows of one hourly partition, including rows of repeated runs."""
    return raw.where((F.col("_dt") == F.lit(dt)) & (F.col("_hour") == F.lit(int(hour))))


def approx_markets_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct market ids per ``_dt`` (HyperLogLog++).

    Each task keeps a fixed-size sketch per day, so the cost does not grow
    with the number of markets; repeats never change a sketch.
    """
    ids = raw.select("_dt", market_id_of(raw).alias("market_id")).where(
        F.col("market_id").isNotNull()
    )
    return ids.groupBy("_dt").agg(
        F.approx_count_distinct("market_id", rsd).cast("long").alias("markets_approx")
    )


def heavy_markets(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Market ids holding at least ``min_share`` of all raw rows.

    Row counts per id come from a partial-then-final aggregate, which is
    exact and needs no more memory than one counter per id and task; the total
    row count is one more scalar aggregate of the same scan.
    """
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    counts = raw.select(market_id_of(raw).alias("market_id")).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    n = total.collect()[0]["n"]
    if not n:
        return raw.sparkSession.createDataFrame([], "market_id string, rows_approx bigint, share double")
    return counts.where(F.col("market_id").isNotNull() & (F.col("rows") >= F.lit(min_share * n))).select(
        "market_id",
        F.col("rows").cast("long").alias("rows_approx"),
        (F.col("rows") / F.lit(float(n))).alias("share"),
    )


def record_rejects(raw: DataFrame) -> DataFrame:
    """Raw records that cannot load fully, with the first reason found.

    ``no_market_id``: no usable id. ``bad_outcomes``: outcomes or prices do
    not parse as JSON lists, so the market loads without outcome rows.
    ``bad_measure``: volume or liquidity holds text that is not a finite
    number.
    """
    needed = ["id", "marketId", "market_id", "outcomes", "outcomePrices", "outcome_prices", "volume", "liquidity"]
    recs = distinct_records(raw, needed)
    mid = market_id_of(recs)
    labels = json_list(column_or_null(recs, "outcomes"))
    prices = json_list(first_present(recs, ["outcomePrices", "outcome_prices"]))

    def bad(name):
        v = column_or_null(recs, name)
        return v.isNotNull() & ~v.rlike(r"(?U)^\s*$") & to_number(v).isNull()

    reason = (
        F.when(mid.isNull(), "no_market_id")
        .when(labels.isNull() | prices.isNull(), "bad_outcomes")
        .when(bad("volume") | bad("liquidity"), "bad_measure")
    )
    return recs.select(*RECORD_KEY, mid.alias("market_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def parsed_numbers(raw: DataFrame) -> DataFrame:
    """The numeric text fields of each record parsed into decimals."""
    recs = distinct_records(raw, ["volume", "liquidity", "bestBid", "best_bid", "bestAsk", "best_ask", "volume24hr"])
    return recs.select(
        *RECORD_KEY,
        to_number(column_or_null(recs, "volume")).alias("volume"),
        to_number(column_or_null(recs, "liquidity")).alias("liquidity"),
        to_number(first_present(recs, ["bestBid", "best_bid"])).alias("best_bid"),
        to_number(first_present(recs, ["bestAsk", "best_ask"])).alias("best_ask"),
        to_number(column_or_null(recs, "volume24hr")).alias("volume24hr"),
    )


def parsed_instants(raw: DataFrame) -> DataFrame:
    """The four time fields of each record parsed leniently into instants."""
    names = ["createdAt", "created_at", "updatedAt", "updated_at"]
    recs = distinct_records(raw, names)
    return recs.select(*RECORD_KEY, *[to_instant(column_or_null(recs, n)).alias(n) for n in names])


def normalized_json_fields(raw: DataFrame) -> DataFrame:
    """The list-like text fields of each record normalized to JSON text."""
    names = ["outcomes", "outcomePrices", "outcome_prices", "tags"]
    recs = distinct_records(raw, names)
    return recs.select(*RECORD_KEY, *[normalize_json(column_or_null(recs, n)).alias(n) for n in names])


def null_columns_per_batch(raw: DataFrame) -> DataFrame:
    """Per extraction batch, the record fields with no value in any of its rows.

    A batch landed on its own would give such a field no type (Spark's
    ``void``), which Parquet cannot store; ``stored_type`` is the type the
    lake gives it instead, string like every raw field. One aggregation
    counts values per batch and field; the result has at most one row per
    batch and field.
    """
    fields = [c for c in raw.columns if c not in RAW_META_COLUMNS]
    if not fields:
        return raw.sparkSession.createDataFrame([], "_extracted_at string, column_name string, stored_type string")
    counts = raw.groupBy("_extracted_at").agg(
        *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(fields)]
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n")) for i, c in enumerate(fields)]
    )
    return (
        counts.select("_extracted_at", F.inline(entries))
        .where(F.col("n") == 0)
        .select("_extracted_at", "column_name", F.lit("string").alias("stored_type"))
    )


def json_type_changes(raw: DataFrame) -> DataFrame:
    """``field, _dt, types, types_before``: days on which a record field's JSON types differ from its last day before.

    Types are those of all the day's values, in alphabetical order. A field's
    first day counts as a change from NULL. NULL values and days without a value
    are skipped, as are payloads that aren't a JSON object.
    """
    members = F.try_variant_get(F.try_parse_json("_payload"), "$", "map<string,variant>")
    kind = F.schema_of_variant("value")
    named = F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
    named = named.when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)).when(kind != "VOID", "number")
    # Distinct types first: each task passes on a few rows per field and day.
    found = raw.select("_dt", F.explode(members).alias("field", "value")).select("field", "_dt", named.alias("type")).where("type IS NOT NULL").distinct()
    days = found.groupBy("field", "_dt").agg(F.array_join(F.sort_array(F.collect_set("type")), ",").alias("types"))
    before = F.lag("types").over(Window.partitionBy("field").orderBy("_dt"))
    return days.withColumn("types_before", before).where(~F.col("types").eqNullSafe(F.col("types_before")))


def market_sketches(raw: DataFrame) -> DataFrame:
    """``_dt, markets``: a sketch of each day's distinct market ids, a few kilobytes whatever their number."""
    ids = raw.select("_dt", market_id_of(raw).alias("market_id")).where("market_id IS NOT NULL")
    return ids.groupBy("_dt").agg(F.hll_sketch_agg("market_id", F.lit(SKETCH_BITS)).alias("markets"))


def distinct_markets_between(sketches: DataFrame) -> DataFrame:
    """``from_dt, to_dt, markets_approx`` for every range of days in ``sketches``.

    Sketches of a range are merged day by day. The rows are pairs of days, so
    they grow with calendar time only.
    """
    first = sketches.select(F.col("_dt").alias("from_dt"))
    days = first.join(sketches.withColumnRenamed("_dt", "to_dt"), F.col("from_dt") <= F.col("to_dt"))
    so_far = F.hll_union_agg("markets").over(Window.partitionBy("from_dt").orderBy("to_dt"))
    return days.select("from_dt", "to_dt", F.hll_sketch_estimate(so_far).alias("markets_approx"))


def extraction_runs(manifest: DataFrame) -> DataFrame:
    """``first_hour, last_hour, hours, missed_hours``: unbroken runs of extracted hours and the outage after each.

    ``missed_hours`` is NULL for the last run. There are at most as many runs as
    hours, so their order is settled by one task.
    """
    hours = manifest.select(snapshot_hour().alias("hour")).distinct()
    # A session ends where nothing follows within its gap; the next hour must still be in it.
    run = F.session_window("hour", "61 minutes")
    runs = hours.groupBy(run).agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count("*").alias("hours"))
    following = F.lead("first_hour").over(Window.orderBy("first_hour"))
    missed = F.expr("timestampdiff(HOUR, last_hour, following) - 1")
    return runs.withColumn("following", following).select("first_hour", "last_hour", "hours", missed.alias("missed_hours"))
