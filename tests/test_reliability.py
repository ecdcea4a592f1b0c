"""Loads that are repeated, fail or arrive late."""

import os
from datetime import datetime, timedelta
from glob import glob

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marquee.operators import records as R
from marquee.operators.caps import request_log
from marquee.plans import crawl, jobs, warehouse
from marquee.sources.feed import fetch_pages, usable_pages
from marquee.sources.tables import read_table, write_table
from marquee.streaming.feed import start_feed_to_landing
from tests.fixtures import api_event, crawl_df, feed_df, lines_df, page_body, record

DAY = datetime(2025, 1, 15)
FAILED = (PySparkException, Py4JJavaError)


def _records(*capacities):
    return [record(f"E{i}", "2024-11-05", "Show", "Music", "2024-12-01", "onsale", "Rock", "Indie",
                   venue=("Hall", c, 1)) for i, c in enumerate(capacities)]


def test_performer_load_adds_nothing_on_later_days(spark, scratch):
    performers = R.silver_performers(R.line_records(lines_df(spark, _records(10, 20))))  # no performers: a null name
    counts = [jobs.load_performers(spark, scratch, performers, DAY + timedelta(days=d)).count() for d in range(3)]
    assert counts == [1, 1, 1]


def test_failed_refresh_keeps_the_previous_table(spark, scratch):
    good = lines_df(spark, _records(10, 20))
    jobs.load_bronze(good, None, scratch)
    bad = good.selectExpr("source_file", "line_no", "loaded_at", "'{broken' AS raw_record")
    with pytest.raises(FAILED):
        jobs.load_bronze(bad, None, scratch)
    assert read_table(spark, scratch, "bronze", jobs.BRONZE_TABLE).count() == 2
    write_table(spark.range(3), scratch, "gold", "dim_venue")
    with pytest.raises(FAILED):
        write_table(spark.range(9).selectExpr("IF(id = 8, raise_error('made to fail'), id) AS id"), scratch, "gold", "dim_venue")
    assert read_table(spark, scratch, "gold", "dim_venue").count() == 3


def test_stream_waits_for_unregistered_crawls(spark, scratch):
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    start = "2024-08-12T00:00:00Z"
    feed_df(spark, [(1, 1, start, 0, 200, DAY, page_body([api_event("A")])),
                    (2, 2, start, 0, 200, DAY, page_body([api_event("B")]))]).write.parquet(source)
    with pytest.raises(PySparkException):
        start_feed_to_landing(spark, source, crawl_df(spark, [(1, None, 9, 9)]), sink, checkpoint).awaitTermination()
    runs = crawl_df(spark, [(1, None, 9, 9), (2, None, 9, 9)])
    start_feed_to_landing(spark, source, runs, sink, checkpoint).awaitTermination()
    assert sorted(r.id_event for r in spark.read.parquet(sink).collect()) == ["A", "B"]


def test_fractions_are_no_integers(spark):
    with pytest.raises(FAILED):
        R.silver_venues(R.line_records(lines_df(spark, _records(2.5)))).collect()
    assert R.silver_venues(R.line_records(lines_df(spark, _records(2, None)))).count() == 2


def test_rules_without_failures_report_zero(spark, scratch):
    jobs.quarantine_landing(lines_df(spark, _records(1)), scratch)
    got = {tuple(r) for r in read_table(spark, scratch, "audit", "quarantine_rules").collect()}
    assert got == {("event_name_null", 0), ("event_date_null", 0), ("venue_name_null", 0)}


def test_merge_writes_one_file_per_date(spark, scratch):
    path = os.path.join(scratch, "current")
    rows = [record(f"E{i}", f"2024-11-{1 + i % 4:02d}", "Show", "Music", "2024-12-01", "onsale", "Rock", "Indie") for i in range(200)]
    jobs.merge_current(lines_df(spark, rows).repartition(16), path)
    assert len(glob(f"{path}/rows/version=*/pull_date=*/*.parquet")) == 4


def test_fact_parses_landing_lines_once(spark, data_dir):
    """All four sides of the join read the typed records that one pass over the lines stored."""
    plan = warehouse.fact_event_details(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "parse_json" not in plan and "landing_lines" not in plan


def test_fetching_stops_at_the_limit_and_reaches_the_fact(spark, scratch):
    # A made-up API: each date has four pages of two events.
    def fetch(start_param, page):
        from tests.fixtures import api_event, page_body
        return 200, page_body([api_event(f"{start_param[:10]}-{page}-{k}") for k in range(2)], total_pages=4)

    dates = spark.createDataFrame([(1, "2024-08-12T00:00:00Z"), (1, "2024-08-11T00:00:00Z")], "crawl_id long, start_param string")
    fetched = fetch_pages(dates, fetch, per_date_limit=3).checkpoint()
    assert fetched.groupBy("start_param").count().select("count").distinct().collect() == [(2,)]
    runs = crawl_df(spark, [(1, None, 3, 5)])
    fetched.write.parquet(f"{scratch}/feed_pages.parquet")
    runs.write.parquet(f"{scratch}/crawl_runs.parquet")
    assert crawl.crawl_to_landing(spark, scratch).count() == 5
    pages = usable_pages(fetched, runs).select("crawl_id", "pull_date", "page_no", "start_param", "n_events").join(
        runs.select("crawl_id", "per_date_limit", "max_records"), "crawl_id")
    log = sorted(((str(r.pull_date), r.page_no, r.n_events, r.n_kept, r.total_kept) for r in request_log(pages).collect()),
                 key=lambda r: r[4])
    assert log == [("2024-08-12", 0, 2, 2, 2), ("2024-08-12", 1, 2, 1, 3), ("2024-08-11", 0, 2, 2, 5)]
    crawl.crawl_to_fact(spark, scratch).count()


def test_pages_without_events_agree(spark):
    from marquee.operators.crawl_audit import resume_overlap

    start = "2024-08-12T00:00:00Z"
    fetches = feed_df(spark, [(1, 1, start, 0, 200, DAY, page_body([], embedded=False)), (2, 2, start, 0, 200, DAY, page_body([]))])
    row = resume_overlap(fetches, crawl_df(spark, [(1, None, 9, 9), (2, 1, 9, 9)])).first()
    assert (row.n_overlap_pages, row.n_same_events) == (1, 1)
