"""Compare Spark queries with independent DuckDB statements over the shared test tables."""

import decimal
import os

import duckdb
import pytest

from marquee.plans import analytics, crawl, history, loads, market, oracle, shows, warehouse

CASES = {
    "fact_versions": (history.fact_versions, history.FACT_VERSIONS_SQL),
    "silver_events": (warehouse.silver_events, oracle.SILVER_EVENTS_SQL),
    "silver_venues": (warehouse.silver_venues, oracle.SILVER_VENUES_SQL),
    "silver_tickets": (warehouse.silver_tickets, oracle.SILVER_TICKETS_SQL),
    "silver_performers": (warehouse.silver_performers, oracle.SILVER_PERFORMERS_SQL),
    "not_null_audit": (loads.not_null_audit, oracle.NOT_NULL_AUDIT_SQL),
    "event_snapshots": (warehouse.event_snapshots, oracle.EVENT_SNAPSHOTS_SQL),
    "daily_pull_summary": (analytics.daily_pull_summary, oracle.DAILY_PULL_SUMMARY_SQL),
    "dim_currency": (warehouse.dim_currency, oracle.DIM_CURRENCY_SQL),
    "dim_event_type": (warehouse.dim_event_type, oracle.DIM_EVENT_TYPE_SQL),
    "dim_event_status": (warehouse.dim_event_status, oracle.DIM_EVENT_STATUS_SQL),
    "dim_event_genre": (warehouse.dim_event_genre, oracle.DIM_EVENT_GENRE_SQL),
    "dim_venue": (warehouse.dim_venue, oracle.DIM_VENUE_SQL),
    "silver_join": (warehouse.silver_join, oracle.SILVER_JOIN_SQL),
    "fact_event_details": (warehouse.fact_event_details, oracle.FACT_EVENT_DETAILS_SQL),
    "performer_union": (warehouse.performer_union, oracle.PERFORMER_UNION_SQL),
    "late_arrivals_report": (loads.late_arrivals_report, oracle.LATE_ARRIVALS_SQL),
    "event_latest_snapshot": (analytics.event_latest_snapshot, oracle.EVENT_LATEST_SNAPSHOT_SQL),
    "event_status_changes": (analytics.event_status_changes, oracle.EVENT_STATUS_CHANGES_SQL),
    "price_changes_between_pulls": (analytics.price_changes_between_pulls, oracle.PRICE_CHANGES_SQL),
    "price_stats_by_genre": (analytics.price_stats_by_genre, oracle.PRICE_STATS_BY_GENRE_SQL),
    "genre_rollup": (analytics.genre_rollup, oracle.GENRE_ROLLUP_SQL),
    "currency_mix_by_month": (analytics.currency_mix_by_month, oracle.CURRENCY_MIX_SQL),
    "top_venues_by_listings": (analytics.top_venues_by_listings, oracle.TOP_VENUES_SQL),
    "top_performers_by_events": (analytics.top_performers_by_events, oracle.TOP_PERFORMERS_SQL),
    "lead_time_distribution": (analytics.lead_time_distribution, oracle.LEAD_TIME_SQL),
    "sale_window_days": (analytics.sale_window_days, oracle.SALE_WINDOW_SQL),
    "events_per_calendar_month": (analytics.events_per_calendar_month, oracle.EVENTS_PER_CALENDAR_MONTH_SQL),
    "venue_grid_density": (analytics.venue_grid_density, oracle.VENUE_GRID_SQL),
    "ticket_limit_values": (analytics.ticket_limit_values, oracle.TICKET_LIMIT_SQL),
    "past_event_listings": (analytics.past_event_listings, oracle.PAST_EVENT_SQL),
    "price_range_anomalies": (analytics.price_range_anomalies, oracle.PRICE_ANOMALIES_SQL),
    "events_without_sections": (analytics.events_without_sections, oracle.EVENTS_WITHOUT_SECTIONS_SQL),
    "duplicate_record_audit": (loads.duplicate_record_audit, oracle.DUPLICATE_RECORD_AUDIT_SQL),
    "performer_slot_overflow": (loads.performer_slot_overflow, oracle.PERFORMER_SLOT_OVERFLOW_SQL),
    "business_keys": (warehouse.business_keys, oracle.BUSINESS_KEYS_SQL),
    "dim_performer": (warehouse.dim_performer, oracle.DIM_PERFORMER_SQL),
    "dim_performer_delta": (warehouse.dim_performer_delta, oracle.DIM_PERFORMER_DELTA_SQL),
    "record_counts": (loads.record_counts, oracle.RECORD_COUNTS_SQL),
    "bronze_flatten": (loads.bronze_flatten, oracle.BRONZE_FLATTEN_SQL),
    "name_variant_groups": (loads.name_variant_groups, oracle.NAME_VARIANT_GROUPS_SQL),
    "performer_coappearance": (analytics.performer_coappearance, oracle.PERFORMER_COAPPEARANCE_SQL),
    "redelivered_files": (loads.redelivered_files, oracle.REDELIVERED_FILES_SQL),
    "key_collision_audit": (warehouse.key_collision_audit, oracle.KEY_COLLISION_AUDIT_SQL),
    "orphan_fact_keys": (warehouse.orphan_fact_keys, oracle.ORPHAN_FACT_KEYS_SQL),
    "surrogate_keys": (warehouse.surrogate_keys, oracle.SURROGATE_KEYS_SQL),
    "pull_dates": (crawl.pull_dates, oracle.PULL_DATES_SQL),
    "paged_source": (crawl.paged_source, oracle.PAGED_SOURCE_SQL),
    "page_events": (crawl.page_events, oracle.PAGE_EVENTS_SQL),
    "extract_event": (crawl.extract_event, oracle.EXTRACT_EVENT_SQL),
    "cap_per_date": (crawl.cap_per_date, oracle.CAP_PER_DATE_SQL),
    "cap_total": (crawl.cap_total, oracle.CAP_TOTAL_SQL),
    "page_completeness_audit": (crawl.page_completeness_audit, oracle.PAGE_COMPLETENESS_SQL),
    "fetch_error_summary": (crawl.fetch_error_summary, oracle.FETCH_ERROR_SUMMARY_SQL),
    "crawl_resume_overlap": (crawl.crawl_resume_overlap, oracle.CRAWL_RESUME_OVERLAP_SQL),
    "nightly_refresh": (loads.nightly_refresh, oracle.NIGHTLY_REFRESH_SQL),
    "refresh_silver": (loads.refresh_silver, oracle.REFRESH_SILVER_SQL),
    "refresh_gold": (loads.refresh_gold, oracle.REFRESH_GOLD_SQL),
    "landing_to_bronze": (loads.landing_to_bronze, oracle.LANDING_TO_BRONZE_SQL),
    "dim_performer_append": (loads.dim_performer_append, oracle.DIM_PERFORMER_APPEND_SQL),
    "dim_performer_rerun": (loads.dim_performer_rerun, oracle.DIM_PERFORMER_RERUN_SQL),
    "table_refresh": (loads.table_refresh, oracle.SILVER_EVENTS_SQL),
    "landing_validation_quarantine": (loads.landing_validation_quarantine, oracle.LANDING_VALIDATION_QUARANTINE_SQL),
    "fact_star_view": (warehouse.fact_star_view, oracle.FACT_STAR_VIEW_SQL),
    "venue_scd2_history": (analytics.venue_scd2_history, oracle.VENUE_SCD2_HISTORY_SQL),
    "extract_venue": (crawl.extract_venue, oracle.EXTRACT_VENUE_SQL),
    "extract_tickets": (crawl.extract_tickets, oracle.EXTRACT_TICKETS_SQL),
    "extract_performers": (crawl.extract_performers, oracle.EXTRACT_PERFORMERS_SQL),
    "landing_roundtrip": (crawl.landing_roundtrip, oracle.LANDING_ROUNDTRIP_SQL),
    "crawl_to_landing": (crawl.crawl_to_landing, oracle.CRAWL_TO_LANDING_SQL),
    "competing_shows": (shows.competing_shows, shows.COMPETING_SHOWS_SQL),
    "same_show_listings": (shows.same_show_listings, shows.SAME_SHOW_LISTINGS_SQL),
    "performer_tour_legs": (shows.performer_tour_legs, shows.PERFORMER_TOUR_LEGS_SQL),
    "daily_market_state": (market.daily_market_state, market.DAILY_MARKET_STATE_SQL),
    "onsale_survival": (market.onsale_survival, market.ONSALE_SURVIVAL_SQL),
    "ticket_price_index": (market.ticket_price_index, market.TICKET_PRICE_INDEX_SQL),
    "event_catalog": (market.event_catalog, market.EVENT_CATALOG_SQL),
    "api_field_inventory": (crawl.api_field_inventory, oracle.API_FIELD_INVENTORY_SQL),
    "segment_price_trend": (warehouse.segment_price_trend, oracle.SEGMENT_PRICE_TREND_SQL),
}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("landing_lines", "landing_arrays", "feed_pages", "crawl_runs", "performer_roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    root, con = tables
    query, sql = CASES[name]
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(query(spark, root).collect())
    assert got == expected


def test_bronze_keeps_every_value_unchanged(spark, tables):
    from pyspark.sql import functions as F

    from marquee.sources.tables import read_input

    root, _ = tables
    stored = loads.bronze_load(spark, root).select(F.to_json("raw_data").alias("j"), "filename", "loaded_at")
    lines = read_input(spark, root, "landing_lines").select(
        F.to_json(F.parse_json("raw_record")).alias("j"), F.col("source_file").alias("filename"), "loaded_at")
    arrays = read_input(spark, root, "landing_arrays").select(
        F.to_json(F.parse_json("raw_data")).alias("j"), "filename", "loaded_at")
    expected = lines.unionByName(arrays)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
