"""Raw lake jobs: reports, per-record parsing views, markers, appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import lake as L
from snaplake.operators import normalize as N
from snaplake.operators import records as R
from snaplake.session import new_work_dir, path_exists, prepare_session
from snaplake.sources import lake as lake_io
from snaplake.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "raw_markets")


def raw_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hourly partition with the snapshot hour it loads into."""
    return L.load_summary(_raw(spark, tables_dir))


def snapshot_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw partition and the snapshot hour its rows load into."""
    return L.snapshot_hours(_raw(spark, tables_dir))


def lake_marker_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours written but never marked, marked but empty, or with mismatched counts."""
    raw = _raw(spark, tables_dir)
    return L.marker_reconciliation(raw, read_table(spark, tables_dir, "raw_manifest"))


def rerun_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours written by more than one extraction or holding repeated batches."""
    return L.rerun_hours(_raw(spark, tables_dir))


def raw_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each record field first and last carried a value."""
    return L.column_drift(_raw(spark, tables_dir))


def market_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last appearance of each market in the lake."""
    return L.market_first_seen(_raw(spark, tables_dir))


def ready_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of hours marked complete."""
    raw = _raw(spark, tables_dir)
    return L.ready_rows(raw, read_table(spark, tables_dir, "raw_manifest"))


def read_raw_hour(spark: SparkSession, tables_dir: str, dt: str = "2026-03-25", hour: int = 14) -> DataFrame:
    """All rows of one hourly partition."""
    return L.read_hour(_raw(spark, tables_dir), dt, hour)


def approx_distinct_markets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct markets per day."""
    return L.approx_markets_per_day(_raw(spark, tables_dir))


def approx_heavy_markets(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Markets holding at least ``min_share`` of the lake's rows."""
    return L.heavy_markets(_raw(spark, tables_dir), min_share)


def resolve_market_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw record with its resolved market id."""
    raw = _raw(spark, tables_dir)
    return N.resolve_market_ids(L.distinct_records(raw, ["id", "marketId", "market_id"]))


def project_dim_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market dimension rows of every distinct raw record."""
    return N.project_markets(_raw(spark, tables_dir)).dropDuplicates(N.RECORD_KEY)


def project_market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly market snapshot rows of every distinct raw record."""
    return N.project_market_snapshots(_raw(spark, tables_dir)).dropDuplicates(N.RECORD_KEY)


def explode_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rows of every distinct raw record."""
    raw = _raw(spark, tables_dir)
    recs = L.distinct_records(
        raw, ["_dt", "_hour", "id", "marketId", "market_id", "outcomes", "outcomePrices", "outcome_prices"]
    )
    return N.explode_outcomes(recs).select(
        *N.RECORD_KEY,
        "snapshot_ts",
        "market_id",
        "outcome_id",
        "outcome_index",
        "outcome_label",
        "probability",
        "raw",
    )


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric text fields of each record parsed into decimals."""
    return L.parsed_numbers(_raw(spark, tables_dir))


def parse_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time fields of each record parsed into instants."""
    return L.parsed_instants(_raw(spark, tables_dir))


def normalize_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-like text fields of each record normalized to JSON."""
    return L.normalized_json_fields(_raw(spark, tables_dir))


def filter_keyword_markets(spark: SparkSession, tables_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Record keys of raw rows mentioning a keyword, repeats included."""
    return R.filter_keyword_markets(_raw(spark, tables_dir), keywords).select("_extracted_at", "_seq")


def raw_record_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine list of raw records that cannot load fully, with a reason.

    The list is written as a quarantine table and returned from there.
    """
    rejects = L.record_rejects(_raw(spark, tables_dir))
    out = path or f"{new_work_dir(spark, 'quarantine')}/raw_record_rejects"
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def commit_hour_markers(spark: SparkSession, tables_dir: str, manifest_path: str | None = None) -> DataFrame:
    """Write one completion marker per extraction found in the lake.

    The markers go to a manifest table outside the raw folder, after the data
    they describe already exists; returns the markers written.
    """
    markers = L.hour_markers(_raw(spark, tables_dir))
    path = manifest_path or f"{new_work_dir(spark, 'lake')}/raw_manifest"
    lake_io.commit_partition(spark, path, markers)
    return lake_io.read_manifest(spark, path)


def append_raw_batch(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append the whole raw table as one batch to a new lake folder.

    Returns the number of rows written.
    """
    raw = _raw(spark, tables_dir)
    target = path or f"{new_work_dir(spark, 'lake')}/raw_markets"
    rows = lake_io.append_raw(raw, target)
    return spark.createDataFrame([(rows,)], "rows bigint")


def type_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields with no value in a whole extraction batch, and the storable type
    they are landed with."""
    return L.null_columns_per_batch(_raw(spark, tables_dir))


def json_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a record field changed its JSON type, which breaks typed readers."""
    return L.json_type_changes(_raw(spark, tables_dir))


def store_market_sketches(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Add a summary of each day's markets to those at ``path`` and return all; days that it has stay as they are."""
    if path_exists(spark, path):
        days = spark.read.schema("_dt string").parquet(path).distinct()
        raw = raw.join(F.broadcast(days), "_dt", "left_anti")  # one row per day
    L.market_sketches(raw).write.mode("append").partitionBy("_dt").parquet(path)
    return spark.read.schema("markets binary, _dt string").parquet(path)


def distinct_markets_between_days(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct markets over every range of days, from one stored summary per day."""
    sketches = store_market_sketches(spark, _raw(spark, tables_dir), path or f"{new_work_dir(spark, 'summaries')}/markets")
    return L.distinct_markets_between(sketches)


def extraction_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of the hourly extraction and the hours missed after each."""
    prepare_session(spark)
    return L.extraction_runs(read_table(spark, tables_dir, "raw_manifest"))


# Reference SQL (DuckDB dialect, tables as views under their names).

RAW_LOAD_SUMMARY_SQL = """
SELECT _dt, _hour, make_timestamptz(year(CAST(_dt AS DATE)), month(CAST(_dt AS DATE)), day(CAST(_dt AS DATE)), _hour, 0, 0, 'UTC') AS snapshot_ts,
       count(*) AS rows
FROM raw_markets GROUP BY _dt, _hour
"""

SNAPSHOT_HOURS_SQL = """
SELECT DISTINCT _dt, _hour,
       make_timestamptz(year(CAST(_dt AS DATE)), month(CAST(_dt AS DATE)), day(CAST(_dt AS DATE)), _hour, 0, 0, 'UTC') AS snapshot_ts
FROM raw_markets
"""

LAKE_MARKER_RECONCILIATION_SQL = """
WITH l AS (SELECT _dt, _hour, count(*) AS raw_rows FROM raw_markets GROUP BY 1, 2),
     m AS (SELECT _dt, _hour, count(*) AS markers, sum(rows) AS reported_rows FROM raw_manifest GROUP BY 1, 2)
SELECT coalesce(l._dt, m._dt) AS _dt, coalesce(l._hour, m._hour) AS _hour,
       coalesce(l.raw_rows, 0) AS raw_rows, coalesce(m.markers, 0) AS markers,
       CAST(m.reported_rows AS BIGINT) AS reported_rows,
       CASE WHEN coalesce(m.markers, 0) = 0 THEN 'unmarked'
            WHEN coalesce(l.raw_rows, 0) = 0 THEN 'empty'
            WHEN m.reported_rows <> coalesce(l.raw_rows, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM l FULL OUTER JOIN m ON l._dt = m._dt AND l._hour = m._hour
"""

MARKET_ID_SQL = "coalesce(nullif(id, ''), nullif(marketId, ''), nullif(market_id, ''))"

RESOLVE_MARKET_IDS_SQL = f"""
SELECT DISTINCT _extracted_at, _seq, {MARKET_ID_SQL} AS market_id FROM raw_markets
"""

MARKET_FIRST_SEEN_SQL = f"""
SELECT {MARKET_ID_SQL} AS market_id,
       min(CAST(_extracted_at AS TIMESTAMPTZ)) AS first_seen, max(CAST(_extracted_at AS TIMESTAMPTZ)) AS last_seen,
       count(DISTINCT _extracted_at) AS extractions, count(*) AS rows
FROM raw_markets WHERE {MARKET_ID_SQL} IS NOT NULL GROUP BY 1
"""

RERUN_HOURS_SQL = """
SELECT _dt, _hour, count(DISTINCT _extracted_at) AS extractions,
       count(*) - count(DISTINCT (_extracted_at, _seq)) AS repeated_rows,
       min(CAST(_extracted_at AS TIMESTAMPTZ)) AS first_extracted_at,
       max(CAST(_extracted_at AS TIMESTAMPTZ)) AS last_extracted_at
FROM raw_markets GROUP BY 1, 2
HAVING count(DISTINCT _extracted_at) > 1 OR count(*) - count(DISTINCT (_extracted_at, _seq)) > 0
"""

COMMIT_HOUR_MARKERS_SQL = """
SELECT _dt, _hour, count(DISTINCT _seq) AS rows, _extracted_at AS extracted_at
FROM raw_markets GROUP BY _extracted_at, _dt, _hour
"""

READ_RAW_HOUR_SQL = "SELECT * FROM raw_markets WHERE _dt = '2026-03-25' AND _hour = 14"

READY_RAW_ROWS_SQL = """
SELECT * FROM raw_markets r
WHERE EXISTS (SELECT 1 FROM raw_manifest m WHERE m._dt = r._dt AND m._hour = r._hour)
"""

FILTER_KEYWORD_MARKETS_SQL = """
SELECT _extracted_at, _seq FROM raw_markets
WHERE lower(concat_ws(' ', coalesce(title, ''), coalesce(question, ''), coalesce(slug, ''))) LIKE '%csgo%'
   OR lower(concat_ws(' ', coalesce(title, ''), coalesce(question, ''), coalesce(slug, ''))) LIKE '%counter-strike%'
"""


LAKE_COMPACTION_REPORT_SQL = r"""
SELECT regexp_extract(path, '_dt=(\d{4}-\d{2}-\d{2})/_hour=\d{1,2}/[^/]*$', 1) AS _dt,
       CAST(regexp_extract(path, '/_hour=(\d{1,2})/[^/]*$', 1) AS INTEGER) AS _hour,
       count(*) AS files,
       CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE bytes < 134217728) AS small_files,
       CAST(greatest(1, ceil(sum(bytes) / 134217728.0)) AS BIGINT) AS files_after
FROM lake_files
WHERE regexp_matches(path, '(^|/)_dt=\d{4}-\d{2}-\d{2}/_hour=\d{1,2}/[^_./][^/]*\.parquet$')
GROUP BY 1, 2
"""


def lake_compaction_report(spark: SparkSession, tables_dir: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Files and bytes per lake hour, and the files that compaction would leave.

    Only data files in hourly folders count; markers, logs and leftovers of
    failed writes start with ``_`` or ``.`` or lie elsewhere.
    """
    data_file = r"(?:^|/)_dt=(\d{4}-\d{2}-\d{2})/_hour=(\d{1,2})/[^_./][^/]*\.parquet$"
    files = read_table(spark, tables_dir, "lake_files").where(F.col("path").rlike(data_file))
    return (
        files.groupBy(
            F.regexp_extract("path", data_file, 1).alias("_dt"), F.regexp_extract("path", data_file, 2).cast("int").alias("_hour")
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.count_if(F.col("bytes") < target_bytes).alias("small_files"),
        )
        .withColumn("files_after", F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("long"))
    )


JSON_TYPE_CHANGES_SQL = """
WITH payloads AS (SELECT DISTINCT _dt, CAST(_payload AS JSON) AS record FROM raw_markets WHERE json_valid(_payload)),
fields AS (SELECT _dt, record, unnest(json_keys(record)) AS field FROM payloads WHERE json_type(record) = 'OBJECT'),
kinds AS (SELECT DISTINCT field, _dt, json_type(record -> ('$."' || field || '"')) AS kind FROM fields),
types AS (
  SELECT DISTINCT field, _dt, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                                        WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type
  FROM kinds WHERE kind <> 'NULL'
),
days AS (SELECT field, _dt, string_agg(type, ',' ORDER BY type) AS types FROM types GROUP BY 1, 2)
SELECT field, _dt, types, lag(types) OVER (PARTITION BY field ORDER BY _dt) AS types_before FROM days
QUALIFY types IS DISTINCT FROM types_before
"""

EXTRACTION_OUTAGES_SQL = """
WITH hours AS (SELECT DISTINCT CAST(_dt || ' 00:00:00+00' AS TIMESTAMPTZ) + to_hours(_hour) AS hour FROM raw_manifest),
numbered AS (SELECT hour, hour - to_hours(CAST(row_number() OVER (ORDER BY hour) AS INTEGER)) AS run FROM hours),
runs AS (SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours FROM numbered GROUP BY run)
SELECT first_hour, last_hour, hours, date_diff('hour', last_hour, lead(first_hour) OVER (ORDER BY first_hour)) - 1 AS missed_hours FROM runs
"""

RAW_COLUMN_DRIFT_SQL = """
WITH fields AS (
  SELECT CAST(_dt AS TIMESTAMP) + to_hours(_hour) AS hour, COLUMNS(* EXCLUDE (_extracted_at, _extracted_at_epoch_ms, _dt, _hour, _payload, _seq))
  FROM raw_markets
),
cells AS (FROM fields UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (hour)))))
SELECT column_name, min(hour) FILTER (cell IS NOT NULL) AS first_hour, max(hour) FILTER (cell IS NOT NULL) AS last_hour, count(cell) AS filled_rows
FROM cells GROUP BY column_name
"""
