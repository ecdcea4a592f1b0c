"""Physical-plan checks: every batch query stays on JVM operators and scales out.

* no cartesian product or nested-loop join;
* no Python evaluation (UDFs, pandas maps) in batch queries;
* every window is partitioned, except over inputs with a proven bound: the top
  list after its limit, and the per-partition offsets of surrogate keys.
"""

import contextlib
import io
import os

import pytest

from marquee.plans import analytics, crawl, loads, warehouse

BATCH_QUERIES = {
    **{n: getattr(warehouse, n) for n in (
        "silver_events", "silver_venues", "silver_tickets", "silver_performers", "silver_join",
        "fact_event_details", "dim_currency", "dim_event_type", "dim_event_status", "dim_event_genre", "dim_venue",
        "performer_union", "dim_performer_delta", "dim_performer", "surrogate_keys", "business_keys",
        "key_collision_audit", "orphan_fact_keys", "fact_star_view", "event_snapshots", "segment_price_trend")},
    **{n: getattr(analytics, n) for n in (
        "event_latest_snapshot", "event_status_changes", "price_changes_between_pulls", "daily_pull_summary",
        "price_stats_by_genre", "genre_rollup", "currency_mix_by_month", "top_venues_by_listings",
        "top_performers_by_events", "lead_time_distribution", "events_per_calendar_month", "sale_window_days",
        "venue_grid_density", "ticket_limit_values", "past_event_listings", "price_range_anomalies",
        "events_without_sections", "approx_distinct_performers_per_pull", "approx_price_quantiles_by_genre",
        "venue_scd2_history", "performer_coappearance")},
    **{n: getattr(crawl, n) for n in (
        "pull_dates", "paged_source", "page_events", "extract_event", "extract_venue", "extract_tickets",
        "extract_performers", "cap_per_date", "cap_total", "page_completeness_audit", "fetch_error_summary",
        "crawl_resume_overlap")},
    **{n: getattr(loads, n) for n in (
        "bronze_flatten", "record_counts", "not_null_audit", "duplicate_record_audit", "performer_slot_overflow",
        "late_arrivals_report", "redelivered_files", "name_variant_groups")},
}

BOUNDED_GLOBAL_WINDOWS = {"top_performers_by_events", "surrogate_keys"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _bracket_groups(text: str) -> list[str]:
    """Top-level ``[...]`` groups of a plan line."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1:i])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partition spec (they print no partition group)."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        groups = _bracket_groups(line[line.index("Window [") + len("Window "):])
        partition = groups[1] if len(groups) == 3 else ""
        if not partition.strip() or " ASC" in partition or " DESC" in partition:
            found.append(line.strip())
    return found


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_plan_shape(spark, data_dir, name):
    plan = _plan(BATCH_QUERIES[name](spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    unpartitioned = unpartitioned_windows(plan)
    if name in BOUNDED_GLOBAL_WINDOWS:
        assert unpartitioned, f"{name}: the bounded global window was not detected"
    else:
        assert not unpartitioned, f"{name} has a window without partitioning: {unpartitioned}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(crawl.fetch_error_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<crawl_id:bigint,start_param:string,page_no:int,http_status:int,fetched_at" in plan
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(crawl.paged_source(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan
