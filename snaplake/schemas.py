"""Typed schemas of the warehouse and the raw lake's fixed columns."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURE = DecimalType(30, 12)

DIM_MARKET = StructType(
    [
        StructField("market_id", StringType()),
        StructField("title", StringType()),
        StructField("question", StringType()),
        StructField("slug", StringType()),
        StructField("active", BooleanType()),
        StructField("closed", BooleanType()),
        StructField("archived", BooleanType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("raw", StringType()),
    ]
)

FACT_MARKET_SNAPSHOT = StructType(
    [
        StructField("snapshot_ts", TimestampType()),
        StructField("market_id", StringType()),
        StructField("extracted_at", StringType()),
        StructField("volume", MEASURE),
        StructField("liquidity", MEASURE),
        StructField("best_bid", MEASURE),
        StructField("best_ask", MEASURE),
        StructField("outcome_prices", StringType()),
        StructField("outcomes", StringType()),
        StructField("raw", StringType()),
    ]
)

DIM_OUTCOME = StructType(
    [
        StructField("outcome_id", StringType()),
        StructField("market_id", StringType()),
        StructField("outcome_index", IntegerType()),
        StructField("outcome_label", StringType()),
    ]
)

FACT_OUTCOME_SNAPSHOT = StructType(
    [
        StructField("snapshot_ts", TimestampType()),
        StructField("market_id", StringType()),
        StructField("outcome_id", StringType()),
        StructField("extracted_at", StringType()),
        StructField("probability", MEASURE),
        StructField("raw", StringType()),
    ]
)

# Warehouse tables in load order: parents before children.
WAREHOUSE_TABLES = {
    "dim_market": DIM_MARKET,
    "fact_market_snapshot": FACT_MARKET_SNAPSHOT,
    "dim_outcome": DIM_OUTCOME,
    "fact_outcome_snapshot": FACT_OUTCOME_SNAPSHOT,
}

WAREHOUSE_KEYS = {
    "dim_market": ["market_id"],
    "fact_market_snapshot": ["snapshot_ts", "market_id"],
    "dim_outcome": ["outcome_id"],
    "fact_outcome_snapshot": ["snapshot_ts", "market_id", "outcome_id"],
}

# Columns every raw lake row carries besides the record's own fields.
STAMP_COLUMNS = ["_extracted_at", "_extracted_at_epoch_ms", "_dt", "_hour"]
RAW_META_COLUMNS = STAMP_COLUMNS + ["_payload", "_seq"]

RAW_META_TYPES = StructType(
    [
        StructField("_extracted_at", StringType()),
        StructField("_extracted_at_epoch_ms", LongType()),
        StructField("_dt", StringType()),
        StructField("_hour", IntegerType()),
        StructField("_payload", StringType()),
        StructField("_seq", LongType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("_dt", StringType()),
        StructField("_hour", IntegerType()),
        StructField("rows", LongType()),
        StructField("extracted_at", StringType()),
    ]
)
