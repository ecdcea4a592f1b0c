import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee.operators import caps as CP
from marquee.sources import feed
from tests.fixtures import api_event, crawl_df, feed_df, page_body

T0 = datetime(2024, 8, 12, 6)
SP = "2024-08-12T00:00:00Z"


def _pages(spark, events, total_pages=1):
    fp = feed_df(spark, [(1, 1, SP, 0, 200, T0, page_body(events, total_pages))])
    return feed.usable_pages(fp, crawl_df(spark, [(1, None, 1000, 9000)]))


def test_usable_pages_choose_first_success_per_logical_crawl(spark):
    body = page_body([api_event("A")], total_pages=2)
    rows = [
        (1, 1, SP, 0, 200, T0, body),
        (2, 1, SP, 1, 503, T0 + timedelta(seconds=1), "<html>busy</html>"),
        (3, 1, SP, 1, 200, T0 + timedelta(seconds=5), body),
        (4, 2, SP, 1, 200, T0 + timedelta(hours=5), body),          # resumed crawl fetches it again
        (5, 3, SP, 1, 200, T0 + timedelta(hours=6), body),          # second resumption
        (6, 3, SP, 2, 200, T0 + timedelta(hours=6), body),          # beyond the announced pages
    ]
    runs = crawl_df(spark, [(1, None, 1000, 9000), (2, 1, 1000, 9000), (3, 2, 1000, 9000)])
    roots = {r.crawl_id: r.root_id for r in feed.logical_crawls(runs).collect()}
    assert roots == {1: 1, 2: 1, 3: 1}
    pages = feed.usable_pages(feed_df(spark, rows), runs).collect()
    assert sorted((p.crawl_id, p.page_no, p.fetch_id) for p in pages) == [(1, 0, 1), (1, 1, 3)]


def _brute_caps(pages, per_date, total):
    """pages: list of (pull_date, page_no, n). Returns kept (pull_date, page_no, pos)."""
    kept = []
    for d in sorted({p[0] for p in pages}):
        taken = 0
        for _, page_no, n in sorted(p for p in pages if p[0] == d):
            for pos in range(n):
                if per_date is None or taken < per_date:
                    kept.append((d, page_no, pos))
                    taken += 1
    if total is not None:
        kept = sorted(kept, key=lambda k: (-k[0].toordinal(), k[1], k[2]))[:total]
    return sorted(kept)


def test_caps_match_brute_force(spark):
    from datetime import date
    pages = [(date(2024, 8, 12), 0, 20), (date(2024, 8, 12), 1, 7), (date(2024, 8, 12), 2, 0),
             (date(2024, 8, 12), 3, 20), (date(2024, 8, 11), 0, 20), (date(2024, 8, 11), 1, 20),
             (date(2024, 8, 10), 0, 5)]
    df = spark.createDataFrame([(1, d, p, d.isoformat(), n, 25, 52) for d, p, n in pages],
                               "crawl_id long, pull_date date, page_no int, start_param string, n_events int, "
                               "per_date_limit int, max_records long")
    for (per_date, total), block in [((p, t), b) for p, t in [(25, None), (None, 52), (25, 52)] for b in (1, 2, 1024)]:
        c = df
        keep = F.col("n_events")
        if per_date:
            c = CP.per_date_keep(c, block_size=block)
            keep = F.col("keep_date")
        if total:
            c = CP.total_keep(c.withColumn("_e", keep), "_e", block_size=block)
            keep = F.col("keep_total")
        got = sorted((r.pull_date, r.page_no, pos) for r in c.select("pull_date", "page_no", keep.alias("k")).collect()
                     for pos in range(r.k))
        assert got == _brute_caps(pages, per_date, total), (per_date, total)
