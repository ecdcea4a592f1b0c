"""Replayed responses of the listing API: crawl settings, logical crawls and usable pages.

A crawl that stopped can be resumed by another crawl (``resumed_from``). A crawl
and every crawl resuming it, followed back to the root, form one logical crawl
named by the root's id. For each logical crawl, pull date parameter and page,
the usable response is the earliest successful fetch; failed fetches (429, 503)
and later repeats are ignored, and a page beyond the announced page count is
dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.operators.caps import events_before
from marquee.session import checkpoint_root, run_folder, stored_once

MAX_RESUME_DEPTH_ROUNDS = 64
# Rounds between checkpoints of the crawl-chain table; each round adds one join
# to its lineage, and chains resolve in about log2(depth) rounds.
CHECKPOINT_EVERY = 4


def pull_date_of(start_param) -> F.Column:
    """The date of a ``yyyy-MM-ddT00:00:00Z`` start parameter."""
    c = F.col(start_param) if isinstance(start_param, str) else start_param
    return c.cast("timestamp_ntz").cast("date")


def pull_dates(crawl_runs: DataFrame, days: int = 30) -> DataFrame:
    """The pull dates a crawl requests, walking back one day at a time from its first date."""
    first = pull_date_of("first_start_param")
    return (crawl_runs.select("crawl_id", first.alias("_first"),
                              F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_offset"))
            .select("crawl_id", F.col("day_offset").cast("int"),
                    F.date_sub("_first", F.col("day_offset")).alias("pull_date"))
            .withColumn("start_param", F.date_format("pull_date", "yyyy-MM-dd'T'00:00:00'Z'")))


def logical_crawls(crawl_runs: DataFrame) -> DataFrame:
    """``(crawl_id, root_id)``: each crawl with the root of its chain of resumptions.

    Pointer jumping: every round replaces a crawl's parent by its parent's
    parent, so a chain of length d resolves in about log2(d) rounds. A
    ``resumed_from`` naming an unknown crawl ends the chain.
    """
    spark = crawl_runs.sparkSession
    checkpoint_root(spark)
    runs = crawl_runs.select("crawl_id", "resumed_from").distinct()
    known = runs.select(F.col("crawl_id").alias("_pid"))
    parent = (runs.join(known, runs.resumed_from == known._pid, "left")
              .select("crawl_id", F.coalesce("_pid", "crawl_id").alias("root_id")))
    for round_no in range(1, MAX_RESUME_DEPTH_ROUNDS + 1):
        up = parent.select(F.col("crawl_id").alias("_p"), F.col("root_id").alias("_pp"))
        nxt = (parent.join(up, parent.root_id == up._p, "left")
               .select("crawl_id", F.coalesce("_pp", "root_id").alias("root_id")))
        if round_no % CHECKPOINT_EVERY == 0:
            nxt = nxt.checkpoint()
        changed = (nxt.join(parent.withColumnRenamed("root_id", "_old"), "crawl_id")
                   .where(F.col("root_id") != F.col("_old")).limit(1).count())
        parent = nxt
        if changed == 0:
            parent = stored_once(parent, "logical-crawls")  # its size is known, so joining it needn't shuffle pages
            followed = runs.join(known, runs.resumed_from == known._pid).select(F.col("crawl_id").alias("root_id"))
            if not parent.join(followed, "root_id", "left_semi").isEmpty():
                break  # a crawl that resumes another can't be a root
            return parent
    raise RuntimeError("resumed_from chains do not end (a cycle?)")


def usable_pages(feed_pages: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row per usable page.

    Columns: ``crawl_id`` (logical root), ``start_param``, ``pull_date``,
    ``page_no``, ``total_pages``, ``n_events``, ``fetch_id``, ``fetched_at``,
    ``fetch_crawl_id`` (the crawl that fetched it), ``provider_key`` and
    ``page`` (the parsed body).
    """
    roots = logical_crawls(crawl_runs)
    ok = (feed_pages.where(F.col("http_status") == 200)
          .select("crawl_id", "start_param", "page_no", "fetched_at", "fetch_id", "body")
          .join(roots, "crawl_id"))
    chosen = (ok.groupBy(F.col("root_id").alias("root"), "start_param", "page_no")
              .agg(F.min(F.struct("fetched_at", "fetch_id", F.col("crawl_id").alias("fetch_crawl_id"), "body"))
                   .alias("f")))
    providers = crawl_runs.select(F.col("crawl_id").alias("fetch_crawl_id"), "provider_key")
    parsed = chosen.select(
        F.col("root").alias("crawl_id"), "start_param", pull_date_of("start_param").alias("pull_date"),
        "page_no", "f.fetch_id", "f.fetched_at", "f.fetch_crawl_id",
        F.explode(F.array(F.parse_json("f.body"))).alias("page"))  # behind a generator a body is parsed once
    events = J.array_at("page", "$._embedded.events")
    return (parsed.withColumn("total_pages", J.try_get("page", "$.page.totalPages", "bigint"))
            .withColumn("n_events", F.coalesce(F.array_size(events), F.lit(0)).cast("int"))
            .where((F.col("page_no") == 0) | (F.col("page_no") < F.col("total_pages")))
            .join(providers, "fetch_crawl_id", "left"))


def crawl_limits(crawl_runs: DataFrame) -> DataFrame:
    """Per logical crawl, the caps of its root: ``(crawl_id, per_date_limit, max_records)``."""
    return crawl_runs.select("crawl_id", "per_date_limit", "max_records")


FETCHED_SCHEMA = ("crawl_id long, start_param string, page_no int, attempt int, http_status int, "
                  "fetched_at timestamp_ntz, body string")


def fetch_pages(dates: DataFrame, fetch, retries: int = 3, partitions: int | None = None,
                per_date_limit: int | None = None) -> DataFrame:
    """Read every page of every requested pull date from the listing API.

    ``dates`` holds ``(crawl_id, start_param)`` and, if dates have limits of their own,
    ``most``; ``fetch(start_param, page_no)``
    returns ``(http_status, body)`` and is supplied by the caller (an HTTP client
    with its key and market parameters, or a replay of stored responses). Dates
    are spread over tasks; within a date, pages are read in order until the
    announced page count, or until they list ``most`` or ``per_date_limit`` events, and a failed
    fetch is retried up to ``retries`` times before the task fails. A task holds the
    pages of one date at a time. Every attempt, failed ones included, is a row in the
    same layout as ``feed_pages``, so the result feeds :func:`usable_pages`.

    Remote reads are not repeatable: land the result (write it, or checkpoint
    it) before transforming it, so a retried task does not fetch again.
    """
    import json as _json
    from datetime import datetime as _dt
    from datetime import timezone as _tz

    import pandas as pd

    def read_dates(batches):
        for pdf in batches:
            for crawl_id, start_param, most in zip(pdf["crawl_id"], pdf["start_param"], pdf["most"]):
                out, page, total, listed = [], 0, 1, 0
                while page < total and listed < most:
                    for attempt in range(retries + 1):
                        status, body = fetch(start_param, page)
                        out.append((crawl_id, start_param, page, attempt, status, _dt.now(_tz.utc).replace(tzinfo=None), body))
                        if status == 200:
                            break
                    else:
                        raise RuntimeError(f"page {page} of {start_param} failed {retries + 1} times")
                    found = _json.loads(body)
                    total = int((found.get("page") or {}).get("totalPages") or 0)
                    listed += len((found.get("_embedded") or {}).get("events") or [])
                    page += 1
                yield pd.DataFrame(out, columns=["crawl_id", "start_param", "page_no", "attempt", "http_status",
                                                 "fetched_at", "body"])

    most = F.col("most") if "most" in dates.columns else F.lit(per_date_limit)
    spread_dates = dates.select("crawl_id", "start_param", F.coalesce(most.cast("long"), F.lit(2 ** 62)).alias("most")).repartition(
        partitions or dates.sparkSession.sparkContext.defaultParallelism)
    fetched = spread_dates.mapInPandas(read_dates, FETCHED_SCHEMA)
    return fetched.select(
        F.xxhash64("crawl_id", "start_param", "page_no", "attempt").alias("fetch_id"),
        "crawl_id", "start_param", "page_no", "http_status", "fetched_at", "body")


def crawl_pages(dates: DataFrame, limits: DataFrame, source: Callable[[DataFrame], DataFrame], in_flight: int = 0) -> DataFrame:
    """Request the pages of each crawl's pull dates, newest first, until its limits are reached.

    ``dates`` holds ``(crawl_id, pull_date, start_param)`` and ``limits``
    ``(crawl_id, per_date_limit, max_records)``. ``source(requests)`` answers requests
    ``(crawl_id, pull_date, start_param, most)``: it asks for a date's pages in order until they
    list ``most`` events, and returns them with ``crawl_id``, ``start_param``, ``page_no`` and
    ``n_events``. :func:`live_pages` makes one of an API client.

    A crawl goes on in waves, each a Spark job over many dates. A wave takes as many dates as the
    rest of the budget can hold if each lists its limit in full, so no page is requested that the
    budget rules out. ``in_flight`` more dates a wave save time where dates list few events; their
    pages may be requested in vain.
    """
    spark = dates.sparkSession
    folder = run_folder(spark, "crawl")
    newest_first = Window.partitionBy("crawl_id").orderBy(F.desc("pull_date"), "start_param")
    queue = dates.select("crawl_id", "pull_date", "start_param", (F.row_number().over(newest_first) - 1).alias("place"))
    queue = queue.join(limits, "crawl_id").checkpoint()
    state = limits.select("crawl_id", F.lit(0).alias("next"), F.lit(0).cast("long").alias("kept"))
    left = F.col("max_records") - F.col("kept")
    for wave in count():
        take = F.greatest(F.floor(left / F.col("per_date_limit")), F.lit(1)) + in_flight
        requests = (queue.join(state, "crawl_id")
                    .where((left > 0) & (F.col("per_date_limit") > 0) & F.col("place").between(F.col("next"), F.col("next") + take - 1))
                    .select("crawl_id", "pull_date", "start_param", F.least("per_date_limit", left).alias("most"), "place").checkpoint())
        if requests.isEmpty():
            break
        source(requests.drop("place")).write.parquet(f"{folder}/wave={wave}")
        listed = (spark.read.parquet(f"{folder}/wave={wave}").groupBy("crawl_id", "start_param").agg(F.sum("n_events").alias("n")))
        done = (requests.join(listed, ["crawl_id", "start_param"], "left").groupBy("crawl_id")
                .agg((F.max("place") + 1).alias("reached"), F.sum(F.least(F.coalesce("n", F.lit(0)), "most")).alias("more")))
        state = state.join(done, "crawl_id", "left").select(
            "crawl_id", F.coalesce("reached", "next").alias("next"), (F.col("kept") + F.coalesce("more", F.lit(0))).alias("kept")).checkpoint()
    return spark.read.parquet(folder) if wave else source(requests.drop("place")).withColumn("wave", F.lit(0))


def live_pages(fetch, retries: int = 3) -> Callable[[DataFrame], DataFrame]:
    """A source for :func:`crawl_pages` that reads the listing API through ``fetch``; see :func:`fetch_pages`."""
    def source(requests: DataFrame) -> DataFrame:
        fetched = fetch_pages(requests, fetch, retries)
        events = F.coalesce(F.array_size(J.array_at(F.try_parse_json("body"), "$._embedded.events")), F.lit(0))
        return fetched.withColumn("n_events", F.when(F.col("http_status") == 200, events).otherwise(0))

    return source


def stored_pages(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A source for :func:`crawl_pages` that replays usable pages: each date's in order until they list enough."""
    def source(requests: DataFrame) -> DataFrame:
        asked = pages.join(requests.select("crawl_id", "start_param", "most"), ["crawl_id", "start_param"])
        before = events_before(asked, ["crawl_id", "pull_date"], [F.col("_blk")], [F.col("page_no"), F.col("start_param")],
                               "n_events", "listed")
        return before.where(F.col("listed") < F.col("most")).drop("listed", "most")

    return source
