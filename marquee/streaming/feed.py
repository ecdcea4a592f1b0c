"""API fetches as they arrive, turned into landing event rows.

Fetches arrive in ``fetched_at`` order. Only status 200 counts, and only the
first usable fetch of each (logical crawl, start parameter, page) is used: the
set of pages already seen is kept as streaming state, so a page fetched again --
in the same batch, a later one, or after a restart -- adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.operators import extract as X
from marquee.sources import feed, schemas
from marquee.sources.tables import session_conf

_PAGE_KEY = ["crawl_id", "start_param", "page_no"]
_CHOSEN_SCHEMA = ("crawl_id long, start_param string, page_no int, fetch_id long, "
                  "fetched_at timestamp_ntz, body string")

DISK_STATE = ("spark.sql.streaming.stateStore.providerClass",
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
# A batch adds what it changed to the checkpoint, not a snapshot of each state partition.
STATE_CHANGES = ("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def first_fetches(fetches: DataFrame, roots: DataFrame) -> DataFrame:
    """The first successful fetch per logical page, as a streaming-safe stateful operator.

    The state holds one flag per page ever seen. A fetch of a crawl that ``roots``
    doesn't have fails the batch, so it isn't counted as read: start the stream
    again once the crawl is registered.

    The state function is defined here, so it is shipped to executors with the
    query and needs nothing from this package there.
    """
    def first_fetch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Emit the earliest fetch of a page the first time the page is seen, then nothing.
        frames = list(batches)
        if state.exists or not frames:
            return
        state.update((True,))
        best = pd.concat(frames, ignore_index=True).sort_values(["fetched_at", "fetch_id"], kind="mergesort").head(1)
        yield best[["crawl_id", "start_param", "page_no", "fetch_id", "fetched_at", "body"]]

    unknown = F.raise_error(F.concat(F.lit("fetch of an unregistered crawl: "), "crawl_id")).cast("bigint")
    ok = (fetches.where(F.col("http_status") == 200)
          .join(roots, "crawl_id", "left")
          .select(F.coalesce("root_id", unknown).alias("crawl_id"), "start_param", "page_no", "fetch_id",
                  "fetched_at", "body"))
    return ok.groupBy(*_PAGE_KEY).applyInPandasWithState(
        first_fetch, _CHOSEN_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def event_rows(chosen: DataFrame) -> DataFrame:
    """Page range check, then one event-section row per listed event."""
    pages = (chosen.withColumn("page", F.parse_json("body"))
             .withColumn("total_pages", F.try_variant_get("page", "$.page.totalPages", "bigint"))
             .where((F.col("page_no") == 0) | (F.col("page_no") < F.col("total_pages")))
             .withColumn("pull_date", feed.pull_date_of("start_param"))
             .withColumn("provider_key", F.lit(None).cast("string")))
    return X.page_events(pages).select(*X.EVENT_KEY, *X.event_section())


def start_feed_to_landing(spark: SparkSession, source: str, crawl_runs: DataFrame, sink: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from fetch files in ``source`` to event-section rows in ``sink``.

    Crawls are read from ``crawl_runs`` once, at the start. The pages seen are kept on
    the executors' disks and in the checkpoint, not in memory.
    """
    roots = feed.logical_crawls(crawl_runs)
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fetches = reader.parquet(source)
    rows = event_rows(first_fetches(fetches, roots))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with session_conf(spark, *DISK_STATE), session_conf(spark, *STATE_CHANGES):
        return writer.start(sink)
