"""Record caps of a crawl: a per-date limit and a total budget, in arrival order.

Arrival order is pull date (newest first for the budget), then page, then
position in the page. Positions in a page are ``0..n-1``, so keeping the first
``k`` events of a page is ``pos < k``. The caps are therefore computed on the
page table -- one row per page, a twentieth of the events -- and events are
filtered by their page's keep count right after they are exploded from the
page, with no shuffle of events at all.

The count of events before each page is a running sum. To keep every window
small even when one crawl or one pull date holds a large share of all pages,
the sum is taken in two levels: pages are grouped into blocks of ``block_size``
consecutive page numbers, block totals get a running sum (one row per block),
and each page adds the running sum inside its own block (at most
``block_size`` rows per window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1024


def _clamp(x: Column, hi: Column) -> Column:
    return F.greatest(F.lit(0), F.least(x, hi))


def events_before(pages: DataFrame, group: list[str], block_order: list[Column], page_order: list[Column],
                  count_col: str, out: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the sum of ``count_col`` over earlier pages of the same ``group``.

    ``block_order`` orders blocks (it may use the column ``_blk``, the block
    number of a page); ``page_order`` orders pages inside a block.
    """
    blocked = pages.withColumn("_blk", F.floor(F.col("page_no") / F.lit(block_size)))
    block_keys = [c for c in ("pull_date",) if c not in group]
    totals = blocked.groupBy(*group, *block_keys, "_blk").agg(F.sum(count_col).alias("_blk_sum"))
    wb = Window.partitionBy(*group).orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, *block_keys, "_blk",
                            F.coalesce(F.sum("_blk_sum").over(wb), F.lit(0)).alias("_blk_before"))
    wp = (Window.partitionBy(*group, *block_keys, "_blk").orderBy(*page_order)
          .rowsBetween(Window.unboundedPreceding, -1))
    inside = blocked.withColumn("_in_before", F.coalesce(F.sum(count_col).over(wp), F.lit(0)))
    return (inside.join(offsets, [*group, *block_keys, "_blk"])
            .withColumn(out, F.col("_blk_before") + F.col("_in_before"))
            .drop("_blk", "_blk_before", "_in_before"))


def per_date_keep(pages: DataFrame, limit_col: str = "per_date_limit", block_size: int = BLOCK_SIZE) -> DataFrame:
    """``keep_date``: how many leading events of each page survive the per-date limit."""
    before = events_before(pages, ["crawl_id", "pull_date"], [F.col("_blk")],
                           [F.col("page_no"), F.col("start_param")], "n_events", "_before", block_size)
    return before.withColumn("keep_date", _clamp(F.col(limit_col) - F.col("_before"), F.col("n_events"))) \
        .drop("_before")


def total_keep(pages: DataFrame, count_col: str, limit_col: str = "max_records",
               block_size: int = BLOCK_SIZE) -> DataFrame:
    """``keep_total``: leading events of each page within the crawl's total budget.

    Pages are taken newest pull date first, then by page number; ``count_col``
    holds the events still eligible in each page.
    """
    before = events_before(pages, ["crawl_id"], [F.desc("pull_date"), F.asc("_blk")],
                           [F.col("page_no"), F.col("start_param")], count_col, "_before", block_size)
    return before.withColumn("keep_total", _clamp(F.col(limit_col) - F.col("_before"), F.col(count_col))) \
        .drop("_before")


def request_log(pages: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The pages a crawl requests before a limit rules them out, with the events it keeps.

    A page is requested while its date's earlier pages list fewer events than the
    per-date limit and the crawl has kept fewer than its budget.
    """
    by_date = events_before(pages, ["crawl_id", "pull_date"], [F.col("_blk")],
                            [F.col("page_no"), F.col("start_param")], "n_events", "_listed", block_size)
    eligible = by_date.withColumn("_eligible", _clamp(F.col("per_date_limit") - F.col("_listed"), F.col("n_events")))
    counted = events_before(eligible, ["crawl_id"], [F.desc("pull_date"), F.asc("_blk")],
                            [F.col("page_no"), F.col("start_param")], "_eligible", "_kept", block_size)
    kept = _clamp(F.col("max_records") - F.col("_kept"), F.col("_eligible"))
    return (counted.where((F.col("_listed") < F.col("per_date_limit")) & (F.col("_kept") < F.col("max_records")))
            .select("crawl_id", "pull_date", "page_no", "n_events", kept.cast("int").alias("n_kept"),
                    (F.col("_kept") + kept).cast("bigint").alias("total_kept")))
