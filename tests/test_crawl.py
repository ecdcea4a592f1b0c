"""Crawls that stop at their limits."""

import os
import re
from datetime import datetime
from glob import glob

from marquee.plans import crawl
from marquee.sources import feed
from tests.fixtures import api_event, crawl_df, feed_df, page_body

DATES = [f"2024-08-{d:02d}T00:00:00Z" for d in range(12, 0, -1)]


def _made_up_api(folder, events_per_date, page_size=2):
    """An API with so many events on each date, which notes every request as a file in ``folder``."""
    def fetch(start_param, page):
        open(os.path.join(folder, f"{start_param[:10]}_{page}"), "x").close()  # asking twice would fail
        n = events_per_date[start_param]
        here = range(page * page_size, min(n, (page + 1) * page_size))
        return 200, page_body([api_event(f"{start_param[:10]}-{k}") for k in here], total_pages=max(1, -(-n // page_size)))

    return fetch


def _one_by_one(events_per_date, per_date, budget, page_size=2):
    """The requests of a crawler that asks for one page after the other."""
    out, kept = [], 0
    for start in DATES:
        n, page, listed = events_per_date[start], 0, 0
        while page < max(1, -(-n // page_size)) and listed < per_date and kept < budget:
            out.append(f"{start[:10]}_{page}")
            here = min(page_size, n - page * page_size)
            kept += min(here, per_date - listed, budget - kept)
            listed, page = listed + here, page + 1
    return sorted(out)


def _crawl(spark, folder, events_per_date, per_date, budget, in_flight=0):
    dates = spark.createDataFrame([(1, s) for s in DATES], "crawl_id long, start_param string").select(
        "crawl_id", feed.pull_date_of("start_param").alias("pull_date"), "start_param")
    limits = spark.createDataFrame([(1, per_date, budget)], "crawl_id long, per_date_limit int, max_records long")
    fetched = feed.crawl_pages(dates, limits, feed.live_pages(_made_up_api(folder, events_per_date)), in_flight)
    return fetched.count(), sorted(os.path.basename(f) for f in glob(f"{folder}/2024*"))


def test_no_page_is_requested_once_a_limit_rules_it_out(spark, tmp_path):
    few = {s: k % 5 for k, s in enumerate(DATES)}
    for name, events, per_date, budget in (("a", few, 3, 7), ("b", few, 4, 1000), ("c", {s: 9 for s in DATES}, 4, 10), ("d", few, 3, 0)):
        (tmp_path / name).mkdir()
        n, requests = _crawl(spark, str(tmp_path / name), events, per_date, budget)
        assert requests == _one_by_one(events, per_date, budget) and n == len(requests)


def test_dates_in_flight_are_bounded(spark, tmp_path):
    events = {s: 4 for s in DATES}
    _, requests = _crawl(spark, str(tmp_path), events, 4, 4, in_flight=2)
    assert {r[:10] for r in requests} == {s[:10] for s in DATES[:3]}


def _shuffled_columns(df):
    """Names of the columns that each shuffle of the plan moves."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", columns) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def test_limits_join_the_pages_where_they_are_stored(spark, scratch):
    at = datetime(2024, 8, 12, 6)
    # Made-up fetches: page 1 is fetched again by the crawl that resumes the first, one fetch is stored twice and one crawl is unknown.
    rows = [(k, c, DATES[d], p, 200, at, page_body([api_event(f"{d}-{p}-{n}") for n in range(3)], total_pages=2))
            for k, (c, d, p) in enumerate([(1, 0, 0), (1, 0, 1), (2, 0, 1), (2, 1, 0), (2, 1, 1), (7, 0, 0)])]
    fetches, runs = feed_df(spark, rows + rows[:1]), crawl_df(spark, [(1, None, 4, 6), (2, 1, 9, 9), (3, None, 9, 9)])
    assert not [c for c in _shuffled_columns(feed.usable_pages(fetches, runs)) if "body" in c]
    fetches.write.parquet(f"{scratch}/feed_pages.parquet")
    runs.write.parquet(f"{scratch}/crawl_runs.parquet")
    pages = crawl._limited_pages(spark, scratch, per_date=True, total=True)
    shuffled = _shuffled_columns(pages)
    assert shuffled and not [c for c in shuffled if "page" in c]
    assert sorted((r.crawl_id, r.start_param, r.page_no, r.fetch_id, r.keep) for r in pages.collect()) == [
        (1, DATES[1], 0, 3, 2), (1, DATES[0], 0, 0, 3), (1, DATES[0], 1, 1, 1)]
    assert crawl.crawl_to_landing(spark, scratch).count() == 6
