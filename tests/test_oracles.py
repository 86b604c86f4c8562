"""Each report equals its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import TABLES, duckdb_rows, normalized
from snaplake.plans import assistant, lake_jobs, rankings, warehouse_jobs

CASES = {
    "top_volume_24h": (rankings.top_volume_24h, rankings.TOP_VOLUME_24H_SQL),
    "top_volume_default": (rankings.top_volume_default, rankings.TOP_VOLUME_DEFAULT_SQL),
    "top_volume_7d": (rankings.top_volume_7d, rankings.TOP_VOLUME_7D_SQL),
    "top_liquidity_change_24h": (rankings.top_liquidity_change_24h, rankings.TOP_LIQUIDITY_CHANGE_24H_SQL),
    "top_liquidity_change_7d": (rankings.top_liquidity_change_7d, rankings.TOP_LIQUIDITY_CHANGE_7D_SQL),
    "top_probability_change_24h": (rankings.top_probability_change_24h, rankings.TOP_PROBABILITY_CHANGE_24H_SQL),
    "most_active_markets": (rankings.most_active_markets, rankings.MOST_ACTIVE_MARKETS_SQL),
    "count_markets": (rankings.count_markets, rankings.COUNT_MARKETS_SQL),
    "metric_ranges_7d": (rankings.metric_ranges_7d, rankings.METRIC_RANGES_7D_SQL),
    "probability_ranges_24h": (rankings.probability_ranges_24h, rankings.PROBABILITY_RANGES_24H_SQL),
    "daily_market_volume": (rankings.daily_market_volume, rankings.DAILY_MARKET_VOLUME_SQL),
    "daily_top_volume_history": (rankings.daily_top_volume_history, rankings.DAILY_TOP_VOLUME_HISTORY_SQL),
    "latest_market_state": (rankings.latest_market_state, rankings.LATEST_MARKET_STATE_SQL),
    "raw_column_drift": (lake_jobs.raw_column_drift, lake_jobs.RAW_COLUMN_DRIFT_SQL),
    "raw_load_summary": (lake_jobs.raw_load_summary, lake_jobs.RAW_LOAD_SUMMARY_SQL),
    "snapshot_hours": (lake_jobs.snapshot_hours, lake_jobs.SNAPSHOT_HOURS_SQL),
    "lake_marker_reconciliation": (lake_jobs.lake_marker_reconciliation, lake_jobs.LAKE_MARKER_RECONCILIATION_SQL),
    "resolve_market_ids": (lake_jobs.resolve_market_ids, lake_jobs.RESOLVE_MARKET_IDS_SQL),
    "market_first_seen": (lake_jobs.market_first_seen, lake_jobs.MARKET_FIRST_SEEN_SQL),
    "lake_compaction_report": (lake_jobs.lake_compaction_report, lake_jobs.LAKE_COMPACTION_REPORT_SQL),
    "rerun_hours": (lake_jobs.rerun_hours, lake_jobs.RERUN_HOURS_SQL),
    "commit_hour_markers": (lake_jobs.commit_hour_markers, lake_jobs.COMMIT_HOUR_MARKERS_SQL),
    "read_raw_hour": (lake_jobs.read_raw_hour, lake_jobs.READ_RAW_HOUR_SQL),
    "ready_raw_rows": (lake_jobs.ready_raw_rows, lake_jobs.READY_RAW_ROWS_SQL),
    "filter_keyword_markets": (lake_jobs.filter_keyword_markets, lake_jobs.FILTER_KEYWORD_MARKETS_SQL),
    "audit_foreign_keys": (warehouse_jobs.audit_foreign_keys, warehouse_jobs.AUDIT_FOREIGN_KEYS_SQL),
    "outcome_keys": (warehouse_jobs.outcome_keys, warehouse_jobs.OUTCOME_KEYS_SQL),
    "display_titles": (warehouse_jobs.display_titles, warehouse_jobs.DISPLAY_TITLES_SQL),
    "corrected_volume_growth": (rankings.corrected_volume_growth, rankings.CORRECTED_VOLUME_GROWTH_SQL),
    "json_type_changes": (lake_jobs.json_type_changes, lake_jobs.JSON_TYPE_CHANGES_SQL),
    "extraction_outages": (lake_jobs.extraction_outages, lake_jobs.EXTRACTION_OUTAGES_SQL),
    "route_questions": (assistant.route_questions, assistant.ROUTE_QUESTIONS_SQL),
    "tag_question_topics": (assistant.tag_question_topics, assistant.TAG_QUESTION_TOPICS_SQL),
    "answer_team_odds": (assistant.answer_team_odds, assistant.ANSWER_TEAM_ODDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    got = job(spark, tables_dir)
    want = duckdb_rows(tables_dir, TABLES, sql)
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got.columns) == len(want[0]) if want else True
    assert normalized(got_rows) == normalized(want)
