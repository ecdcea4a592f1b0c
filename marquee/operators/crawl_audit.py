"""Audits of crawls: fetch failures, page completeness and resumed crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import json as J


def fetch_errors(feed_pages: DataFrame) -> DataFrame:
    """Per stored crawl and status: fetches, pages, and pages recovered or repeated.

    For a failed status, a page counts as recovered when the same crawl fetched
    it with status 200 later; for 200, a page counts when it was fetched with
    200 more than once.
    """
    page = ["crawl_id", "start_param", "page_no"]
    ok = (feed_pages.where(F.col("http_status") == 200).groupBy(*page)
          .agg(F.max("fetched_at").alias("last_ok_at"), F.count(F.lit(1)).alias("n_ok")))
    rows = feed_pages.select(*page, "http_status", "fetched_at").join(ok, page, "left")
    recovered = F.when(
        F.col("http_status") == 200, F.col("n_ok") > 1
    ).otherwise(F.coalesce(F.col("last_ok_at") > F.col("fetched_at"), F.lit(False)))
    per_page = rows.groupBy("crawl_id", "http_status", "start_param", "page_no").agg(
        F.count(F.lit(1)).alias("n"), F.max(recovered.cast("int")).alias("rec"))
    return per_page.groupBy("crawl_id", "http_status").agg(
        F.sum("n").cast("bigint").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("rec").cast("bigint").alias("n_recovered"))


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per logical crawl and start parameter: announced pages, pages present, pages missing.

    Present pages are only counted (a combinable aggregate); missing pages are
    the announced page numbers left after an anti-join with the present ones,
    so only the missing list -- the answer itself -- is ever gathered per date.
    """
    key = ["crawl_id", "start_param"]
    per_date = pages.groupBy(*key).agg(
        F.coalesce(F.max("total_pages"), F.lit(0)).cast("bigint").alias("total_pages"),
        F.count_distinct("page_no").alias("pages_present"))
    announced = (per_date.where(F.col("total_pages") > 0)
                 .select(*key, F.explode(F.sequence(F.lit(0), (F.col("total_pages") - 1).cast("int"))).alias("page_no")))
    missing = (announced.join(pages.select(*key, "page_no"), [*key, "page_no"], "left_anti")
               .groupBy(*key).agg(F.sort_array(F.collect_list("page_no")).alias("missing_pages")))
    return (per_date.join(missing, key, "left")
            .withColumn("missing_pages", F.coalesce("missing_pages", F.array().cast("array<int>")))
            .withColumn("complete", F.size("missing_pages") == 0)
            .select("crawl_id", "start_param", "total_pages", "pages_present", "missing_pages", "complete"))


def resume_overlap(feed_pages: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """For each resumed crawl: pages both crawls fetched successfully, and whether they agree."""
    page = ["crawl_id", "start_param", "page_no"]
    first_ok = (feed_pages.where(F.col("http_status") == 200).groupBy(*page)
                .agg(F.min(F.struct("fetched_at", "fetch_id", "body")).alias("f")))
    ids = F.transform(J.array_at(F.parse_json("f.body"), "$._embedded.events"),
                      lambda e: F.try_variant_get(e, "$.id", "string"))
    listed = first_ok.select(*page, F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))
    resumed = crawl_runs.where(F.col("resumed_from").isNotNull()).select("crawl_id", "resumed_from")
    mine = listed.withColumnRenamed("ids", "ids_new")
    theirs = listed.select(F.col("crawl_id").alias("resumed_from"), "start_param", "page_no",
                           F.col("ids").alias("ids_old"))
    both = (resumed.join(mine, "crawl_id").join(theirs, ["resumed_from", "start_param", "page_no"])
            .groupBy("crawl_id").agg(
                F.count(F.lit(1)).alias("n_overlap_pages"),
                F.count_if(F.col("ids_new").eqNullSafe(F.col("ids_old"))).alias("n_same_events")))
    first_fetch = (feed_pages.groupBy("crawl_id")
                   .agg(F.min(F.struct("fetched_at", "fetch_id", "start_param")).alias("e"))
                   .select("crawl_id", F.col("e.start_param").alias("first_start_param")))
    return (resumed.join(both, "crawl_id", "left").join(first_fetch, "crawl_id", "left")
            .select("crawl_id", "resumed_from",
                    F.coalesce("n_overlap_pages", F.lit(0)).alias("n_overlap_pages"),
                    F.coalesce("n_same_events", F.lit(0)).alias("n_same_events"),
                    "first_start_param"))
