"""Extract side: replayed API pages to landing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import caps as CP
from marquee.operators import crawl_audit as CA
from marquee.operators import extract as X
from marquee.operators.fields import field_inventory
from marquee.plans import DEFAULT_AS_OF, jobs
from marquee.session import checkpoint_root, run_folder, stored_once
from marquee.sources import feed
from marquee.sources.landing_files import load_raw, read_landing, write_landing
from marquee.sources.tables import read_input, session_conf

DEFAULT_DAYS = 30


def _feed(spark: SparkSession, root: str):
    return read_input(spark, root, "feed_pages"), read_input(spark, root, "crawl_runs")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return feed.usable_pages(*_feed(spark, root))


def pull_dates(spark: SparkSession, root: str) -> DataFrame:
    """The pull dates and start parameters each crawl requests (30 days back)."""
    return feed.pull_dates(read_input(spark, root, "crawl_runs"), DEFAULT_DAYS)


def paged_source(spark: SparkSession, root: str) -> DataFrame:
    """The one usable response per logical crawl, start parameter and page."""
    return _pages(spark, root).select("crawl_id", "start_param", "pull_date", "page_no", "total_pages",
                                      "n_events", "fetch_id")


def page_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event listed on a usable page, with page and position."""
    ev = X.page_events(_pages(spark, root))
    return ev.select(*X.EVENT_KEY, F.try_variant_get("event", "$.id", "string").alias("event_id"),
                     F.try_variant_get("event", "$.name", "string").alias("event_name"))


def api_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every path and JSON type in the API's events, with how often it occurs."""
    return field_inventory(X.page_events(_pages(spark, root)))


def extract_event(spark: SparkSession, root: str) -> DataFrame:
    """The event section of each page event's landing record."""
    return X.page_events(_pages(spark, root)).select(*X.EVENT_KEY, *X.event_section())


def extract_venue(spark: SparkSession, root: str) -> DataFrame:
    """The venue section of each page event's landing record, or its absence."""
    ev = X.page_events(_pages(spark, root))
    return ev.select(*X.EVENT_KEY, X.has_venue().alias("has_venue"), *X.venue_section())


def extract_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The ticket section of each page event's landing record, or its absence."""
    ev = X.page_events(_pages(spark, root))
    return ev.select(*X.EVENT_KEY, X.has_tickets().alias("has_tickets"), *X.ticket_section())


def extract_performers(spark: SparkSession, root: str) -> DataFrame:
    """One row per attraction of each page event, in billing order."""
    return X.performer_rows(X.page_events(_pages(spark, root)))


def landing_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write all page events as landing JSON Lines and read them back."""
    records = X.page_events(_pages(spark, root)).select(*X.landing_record())
    path = f"{run_folder(spark, 'landing-roundtrip')}/landing"
    write_landing(records, path)
    back = read_landing(spark, path)
    return back.select(
        F.col("event_information.id_event").alias("id_event"),
        F.col("event_information.date_event_pull").alias("date_event_pull"),
        F.col("event_information.name").alias("event_name"),
        F.col("venue_details.name").alias("venue_name"),
        F.col("ticket_sales.price_range.min").alias("min_price"),
        F.col("ticket_sales.price_range.currency").alias("currency"),
        F.size("artist_performer_details").cast("int").alias("n_performers"),
        F.transform("artist_performer_details", lambda p: p["name"]).alias("performer_names"),
    )


def _limited_pages(spark: SparkSession, root: str, per_date: bool, total: bool) -> DataFrame:
    feed_pages, runs = _feed(spark, root)
    checkpoint_root(spark)
    pages = feed.usable_pages(feed_pages, runs)
    # An adaptive plan forgets how it dealt out its rows. A fixed one keeps each page in place for the join below.
    with session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        pages = pages.checkpoint()
    limits = feed.crawl_limits(runs)
    counts = pages.select("crawl_id", "pull_date", "page_no", "start_param", "n_events").join(limits, "crawl_id")
    keep = F.col("n_events")
    if per_date:
        counts = CP.per_date_keep(counts)
        keep = F.col("keep_date")
    if total:
        counts = CP.total_keep(counts.withColumn("_eligible", keep), "_eligible")
        keep = F.col("keep_total")
    kept = counts.select("crawl_id", "start_param", "page_no", keep.alias("keep")).where(F.col("keep") > 0)
    return pages.join(kept, ["crawl_id", "start_param", "page_no"])


def _capped_events(spark: SparkSession, root: str, per_date: bool, total: bool) -> DataFrame:
    ev = X.page_events(_limited_pages(spark, root, per_date, total).drop("n_events"))
    return ev.where(F.col("pos") < F.col("keep"))


def cap_per_date(spark: SparkSession, root: str) -> DataFrame:
    """The first events of each pull date, up to the crawl's per-date limit."""
    ev = _capped_events(spark, root, per_date=True, total=False)
    return ev.select(*X.EVENT_KEY, F.try_variant_get("event", "$.id", "string").alias("event_id"))


def cap_total(spark: SparkSession, root: str) -> DataFrame:
    """The first events of each crawl, newest pull date first, up to its record budget."""
    ev = _capped_events(spark, root, per_date=False, total=True)
    return ev.select(*X.EVENT_KEY, F.try_variant_get("event", "$.id", "string").alias("event_id"))


def _land(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the capped landing records to ``path``; returns them with their place in the crawl."""
    checkpoint_root(spark)
    ev = _capped_events(spark, root, per_date=True, total=True)
    kept = ev.select("crawl_id", "page_no", "pos", *X.landing_record()).checkpoint()
    write_landing(kept.select("event_information", "venue_details", "ticket_sales", "artist_performer_details"), path)
    return kept


def crawl_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Extract job: capped landing records written as the landing dataset.

    The kept events are checkpointed once; the landing files and the returned
    summary both read that copy.
    """
    kept = _land(spark, root, f"{run_folder(spark, 'crawl-to-landing')}/landing")
    return kept.select(
        "crawl_id",
        F.col("event_information.id_event").alias("id_event"),
        F.col("event_information.date_event_pull").alias("date_event_pull"),
        "page_no", "pos",
        F.col("event_information.name").alias("event_name"),
        F.col("venue_details").isNotNull().alias("has_venue"),
        F.col("ticket_sales").isNotNull().alias("has_tickets"),
        F.size("artist_performer_details").cast("int").alias("n_performers"),
    )


def crawl_requests(spark: SparkSession, root: str) -> DataFrame:
    """Extract job with its log: every page the crawl asks for until a limit stops it, and what it keeps.

    The API is replayed from the stored responses. The kept events are written as landing records.
    """
    feed_pages, runs = _feed(spark, root)
    pages = stored_once(feed.usable_pages(feed_pages, runs), "usable-pages")
    limits = feed.crawl_limits(runs)
    dates = pages.select("crawl_id", "pull_date", "start_param").distinct()
    places = pages.select("crawl_id", "pull_date", "start_param", "page_no", "n_events")
    requested = feed.crawl_pages(dates, limits, feed.stored_pages(places)).drop("wave")
    log = CP.request_log(requested.join(limits, "crawl_id")).checkpoint()
    kept = log.where("n_kept > 0").select("crawl_id", "pull_date", "page_no", F.col("n_kept").alias("keep"))
    events = X.page_events(pages.join(kept, ["crawl_id", "pull_date", "page_no"]).drop("n_events"))
    write_landing(events.where(F.col("pos") < F.col("keep")).select(*X.landing_record()),
                  f"{run_folder(spark, 'crawl-requests')}/landing")
    return log


def crawl_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: API pages to landing files, and those files through all layers to the event fact."""
    folder = run_folder(spark, "crawl-to-fact")
    _land(spark, root, f"{folder}/landing")
    bronze = load_raw(spark, f"{folder}/landing", "lines", DEFAULT_AS_OF)
    return jobs.refresh_all(bronze, f"{folder}/warehouse", DEFAULT_AS_OF)


def page_completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per logical crawl and pull date: announced, present and missing pages."""
    return CA.page_completeness(_pages(spark, root))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetches, pages and recovered or repeated pages per stored crawl and status."""
    return CA.fetch_errors(read_input(spark, root, "feed_pages"))


def crawl_resume_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pages a resumed crawl fetched again from the crawl it resumes, and whether they agree."""
    return CA.resume_overlap(*_feed(spark, root))
