"""Normalize raw lake rows into warehouse rows.

Every projection keeps ``_extracted_at`` and ``_seq``: together they identify a
raw record (identical repeated rows share them) and order updates, the newest
extraction winning, then the later position in the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import column_or_null, first_present
from snaplake.functions.json_text import element_text, json_elements, normalize_json
from snaplake.functions.keys import market_id_of, outcome_key
from snaplake.functions.numbers import to_number
from snaplake.functions.times import extraction_instant, snapshot_hour, to_instant

RECORD_KEY = ["_extracted_at", "_seq"]


def _flag(df: DataFrame, name: str) -> Column:
    """``'true'`` or ``'false'`` in any case give that boolean, else NULL."""
    text = F.lower(column_or_null(df, name))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def resolve_market_ids(raw: DataFrame) -> DataFrame:
    """``_extracted_at``, ``_seq`` and the resolved ``market_id`` (NULL if none)."""
    return raw.select(*RECORD_KEY, market_id_of(raw).alias("market_id"))


def with_market_id(raw: DataFrame) -> DataFrame:
    """Raw rows that carry a market id, with the id as ``market_id_resolved``.

    Rows without one stay in the lake but reach no warehouse table.
    """
    return raw.withColumn("_market_id", market_id_of(raw)).where(F.col("_market_id").isNotNull())


def project_markets(raw: DataFrame) -> DataFrame:
    """Market dimension rows of raw records, with their record key.

    Times come from ``createdAt`` (else ``created_at``) and ``updatedAt`` (else
    ``updated_at``) through the lenient instant rule; the record's JSON goes to
    ``raw``.
    """
    r = with_market_id(raw)
    return r.select(*RECORD_KEY, F.col("_market_id").alias("market_id"), *_market_columns(r), F.col("_payload").alias("raw"))


def _market_columns(r: DataFrame) -> list[Column]:
    return [
        column_or_null(r, "title").alias("title"),
        column_or_null(r, "question").alias("question"),
        column_or_null(r, "slug").alias("slug"),
        _flag(r, "active").alias("active"),
        _flag(r, "closed").alias("closed"),
        _flag(r, "archived").alias("archived"),
        to_instant(first_present(r, ["createdAt", "created_at"])).alias("created_at"),
        to_instant(first_present(r, ["updatedAt", "updated_at"])).alias("updated_at"),
    ]


def project_market_snapshots(raw: DataFrame) -> DataFrame:
    """Hourly market snapshot rows of raw records, with their record key.

    Measures are parsed leniently into decimals (0 stays 0); the outcome lists
    are normalized JSON text. ``snapshot_ts`` is the start of the partition's
    UTC hour, not the extraction instant.
    """
    r = with_market_id(raw)
    columns = _snapshot_columns(r)
    return r.select(*RECORD_KEY, columns[0], F.col("_market_id").alias("market_id"), *columns[1:], F.col("_payload").alias("raw"))


def _snapshot_columns(r: DataFrame) -> list[Column]:
    return [
        snapshot_hour("_dt", "_hour").alias("snapshot_ts"),
        F.col("_extracted_at").alias("extracted_at"),
        to_number(column_or_null(r, "volume")).alias("volume"),
        to_number(column_or_null(r, "liquidity")).alias("liquidity"),
        to_number(first_present(r, ["bestBid", "best_bid"])).alias("best_bid"),
        to_number(first_present(r, ["bestAsk", "best_ask"])).alias("best_ask"),
        normalize_json(first_present(r, ["outcomePrices", "outcome_prices"])).alias(
            "outcome_prices"
        ),
        normalize_json(column_or_null(r, "outcomes")).alias("outcomes"),
    ]


def project_market_records(raw: DataFrame) -> DataFrame:
    """The columns of ``project_markets`` and ``project_market_snapshots`` side by side, for one pass over raw records."""
    r = with_market_id(raw)
    return r.select(
        *RECORD_KEY, F.col("_market_id").alias("market_id"), *_market_columns(r), *_snapshot_columns(r), F.col("_payload").alias("raw")
    )


def explode_outcomes(raw: DataFrame) -> DataFrame:
    """One row per outcome label of each raw record, paired with the price at
    the same position.

    Labels and prices must both parse strictly as JSON lists, else the record
    yields no outcome rows (its market still loads). A missing or bad price
    gives a NULL probability and surplus prices are ignored. The outcome id is
    positional: market id, a colon, the index.
    """
    r = with_market_id(raw)
    listed = r.select(
        *RECORD_KEY,
        snapshot_hour("_dt", "_hour").alias("snapshot_ts"),
        F.col("_market_id").alias("market_id"),
        json_elements(column_or_null(r, "outcomes")).alias("labels"),
        json_elements(first_present(r, ["outcomePrices", "outcome_prices"])).alias("prices"),
    )
    # An outer explosion keeps the optimizer from testing the lists beforehand,
    # which would parse them twice.
    exploded = listed.select(
        *RECORD_KEY, "snapshot_ts", "market_id", "prices", F.posexplode_outer("labels").alias("outcome_index", "label")
    ).where("outcome_index IS NOT NULL AND prices IS NOT NULL")
    paired = exploded.withColumn("price", F.get("prices", F.col("outcome_index"))).drop("prices")
    return paired.select(
        *RECORD_KEY,
        "snapshot_ts",
        "market_id",
        outcome_key("market_id", "outcome_index").alias("outcome_id"),
        F.col("outcome_index").cast("int").alias("outcome_index"),
        element_text("label").alias("outcome_label"),
        to_number(element_text("price")).alias("probability"),
        F.to_json(
            F.struct(F.col("label").alias("outcome_label"), F.col("price").alias("outcome_price")), {"ignoreNullFields": "false"}
        ).alias("raw"),
    )


def record_version(extracted_at: Column | str = "_extracted_at", seq: Column | str = "_seq") -> Column:
    """Ordering of raw updates: later extraction instant, then larger ``_seq``.

    Updates always rank above rows already in the warehouse (``src`` 1 vs 0).
    """
    x = F.col(extracted_at) if isinstance(extracted_at, str) else extracted_at
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.struct(
        F.lit(1).alias("src"),
        extraction_instant(x).alias("ts"),
        s.cast("long").alias("seq"),
        x.cast("string").alias("text"),
    )


def existing_version(extracted_at: Column | None = None) -> Column:
    """Ordering of rows already in a table: below any update; among themselves
    the greatest ``extracted_at`` text wins."""
    return F.struct(
        F.lit(0).alias("src"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("long").alias("seq"),
        (extracted_at if extracted_at is not None else F.lit(None)).cast("string").alias("text"),
    )
