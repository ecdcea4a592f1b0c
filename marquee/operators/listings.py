"""Analytics over event snapshots: changes between pulls, summaries, rankings and audits.

All operators take snapshot rows (see :mod:`marquee.operators.snapshots`) and
use built-in aggregations and windows. Windows are partitioned by event or venue
and only ever hold one row per pull of that entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalize_code, normalize_name, normalize_segment


def _differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: null differs from any value, two nulls are equal."""
    return ~a.eqNullSafe(b)


def status_changes(snaps: DataFrame) -> DataFrame:
    """Snapshots whose status differs from the event's previous snapshot."""
    w = Window.partitionBy("id_event").orderBy("date_event_pull")
    return (snaps.select(
        "id_event", "date_event_pull", "event_status",
        F.lag("date_event_pull").over(w).alias("previous_pull"),
        F.lag("event_status").over(w).alias("previous_status"))
        .where(F.col("previous_pull").isNotNull()
               & _differs(F.col("event_status"), F.col("previous_status")))
        .select("id_event", "date_event_pull", "previous_pull", "previous_status", "event_status"))


def price_changes(snaps: DataFrame) -> DataFrame:
    """Priced snapshots whose prices differ from the event's previous priced snapshot."""
    w = Window.partitionBy("id_event").orderBy("date_event_pull")
    priced = snaps.where(F.col("has_tickets"))
    return (priced.select(
        "id_event", "date_event_pull", "min_price", "max_price",
        F.lag("date_event_pull").over(w).alias("_prev_pull"),
        F.lag("min_price").over(w).alias("prev_min_price"),
        F.lag("max_price").over(w).alias("prev_max_price"))
        .where(F.col("_prev_pull").isNotNull()
               & (_differs(F.col("min_price"), F.col("prev_min_price"))
                  | _differs(F.col("max_price"), F.col("prev_max_price"))))
        .select("id_event", "date_event_pull", "prev_min_price", "min_price", "prev_max_price",
                "max_price", (F.col("min_price") - F.col("prev_min_price")).alias("min_change")))


DAILY_COLUMNS = ["pull_date", "has_tickets", "venue_name", "event_status", "min_price"]


def daily_summary(groups: DataFrame) -> DataFrame:
    """Per pull date counts from :func:`snapshot_groups` over ``DAILY_COLUMNS``.

    Raw rows count every landing row whose pull date parses, whatever its id;
    snapshot counts use the groups that have a snapshot. Both come from the same
    group table, so the landing data is read and parsed once.
    """
    s = F.col("s")
    per_group = groups.select(
        F.to_date(F.col("key_pull").cast("timestamp_ntz")).alias("pull_date"), "n_rows", "s")
    per_day = (per_group.where(F.col("pull_date").isNotNull()).groupBy("pull_date").agg(
        F.count(s).alias("n_events"),
        F.count_if(s["has_tickets"]).alias("n_priced"),
        F.count_if(s.isNotNull() & s["venue_name"].isNull()).alias("n_no_venue"),
        F.count_if(F.lower(s["event_status"]) == "cancelled").alias("n_cancelled"),
        F.avg(s["min_price"]).alias("avg_min_price"),
        F.sum("n_rows").alias("n_raw_rows")))
    return per_day.where(F.col("n_events") > 0).select(
        "pull_date", "n_events", "n_priced", "n_no_venue", "n_cancelled", "avg_min_price",
        F.col("n_raw_rows").cast("bigint"))


def price_stats_by_genre(snaps: DataFrame) -> DataFrame:
    """Price level per genre and normalised currency."""
    return (snaps.where(F.col("min_price").isNotNull())
            .withColumn("currency", normalize_code("price_currency"))
            .groupBy("event_genre", "currency").agg(
                F.count(F.lit(1)).alias("n_snapshots"),
                F.count_distinct("id_event").alias("n_events"),
                F.avg("min_price").alias("avg_min_price"),
                F.min("min_price").alias("lowest_min_price"),
                F.max("max_price").alias("highest_max_price")))


def genre_rollup(snaps: DataFrame) -> DataFrame:
    """Counts per (segment, genre, subgenre) with every rollup level and a grand total."""
    gid = F.grouping_id("segment", "genre", "subgenre")
    return (snaps.select(normalize_segment("event_type").alias("segment"),
                         F.col("event_genre").alias("genre"),
                         F.col("event_subgenre").alias("subgenre"), "id_event")
            .rollup("segment", "genre", "subgenre")
            .agg(F.count_distinct("id_event").alias("n_events"),
                 F.count(F.lit(1)).alias("n_snapshots"),
                 gid.alias("_gid"))
            .select((F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
                    "segment", "genre", "subgenre", "n_events", "n_snapshots"))


# Currencies that get their own column in the monthly mix, in column order.
MIX_CURRENCIES = ["USD", "CAD", "EUR", "GBP"]


def currency_mix_by_month(snaps: DataFrame) -> DataFrame:
    """A fixed pivot: conditional counts in one aggregation, no pivot-value discovery pass."""
    cur = F.col("currency")
    priced = snaps.where(F.col("has_tickets")).select(
        F.date_format("pull_date", "yyyy-MM").alias("month"),
        normalize_code("price_currency").alias("currency"))
    aggs = [F.count_if(cur == c).alias(c.lower()) for c in MIX_CURRENCIES]
    aggs += [
        F.count_if(cur.isNotNull() & ~cur.isin(*MIX_CURRENCIES)).alias("other"),
        F.count_if(cur.isNull()).alias("missing"),
        F.count(F.lit(1)).alias("total"),
    ]
    return priced.groupBy("month").agg(*aggs)


def top_venues_by_month(snaps: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` venues with most distinct events per pull month (a per-month top-k)."""
    counts = (snaps.where(F.col("venue_name").isNotNull())
              .select(F.date_format("pull_date", "yyyy-MM").alias("month"),
                      normalize_name("venue_name").alias("venue"), "id_event")
              .groupBy("month", "venue").agg(F.count_distinct("id_event").alias("n_events")))
    w = Window.partitionBy("month").orderBy(F.desc("n_events"), F.asc("venue"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "venue", "n_events"))


def performer_appearances(snaps: DataFrame) -> DataFrame:
    """Distinct (id_event, date_event_pull, performer) with normalised, non-null names."""
    return (snaps.select("id_event", "date_event_pull", F.explode("performer_names").alias("name"))
            .where(F.col("name").isNotNull())
            .select("id_event", "date_event_pull", normalize_name("name").alias("performer"))
            .distinct())


def top_performers(snaps: DataFrame, k: int = 20) -> DataFrame:
    """Top performers by distinct events, then snapshots; two combinable aggregations."""
    per_event = (performer_appearances(snaps)
                 .groupBy("performer", "id_event").agg(F.count(F.lit(1)).alias("n")))
    per_performer = per_event.groupBy("performer").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("n").alias("n_snapshots"))
    top = per_performer.orderBy(F.desc("n_events"), F.desc("n_snapshots"), F.asc("performer")).limit(k)
    w = Window.orderBy(F.desc("n_events"), F.desc("n_snapshots"), F.asc("performer"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "performer", "n_events",
                      F.col("n_snapshots").cast("bigint"))


def lead_time_band(lead_days: Column) -> Column:
    """Lead-time band of a day count."""
    return (F.when(lead_days < 0, "past").when(lead_days <= 6, "0-6").when(lead_days <= 29, "7-29")
            .when(lead_days <= 89, "30-89").when(lead_days <= 179, "90-179").otherwise("180+"))


def lead_time_distribution(snaps: DataFrame) -> DataFrame:
    """Snapshots and events per segment and lead-time band."""
    return (snaps.where(F.col("event_date").isNotNull())
            .select(normalize_segment("event_type").alias("segment"),
                    lead_time_band(F.datediff("event_date", "pull_date")).alias("band"), "id_event")
            .groupBy("segment", "band").agg(F.count(F.lit(1)).alias("n_snapshots"),
                                            F.count_distinct("id_event").alias("n_events")))


def events_per_calendar_month(latest: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each event's show date to the calendar.

    The calendar has a fixed number of rows (one per day of its range), so it is
    broadcast by a proven bound.
    """
    cal = calendar.select(F.col("date").alias("event_date"), "month_id", "month_name", "year", "day_of_week")
    return (latest.where(F.col("event_date").isNotNull())
            .join(F.broadcast(cal), "event_date")
            .groupBy("month_id", "month_name", "year")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("day_of_week").isin(0, 6)).alias("n_weekend")))


def sale_windows(latest: DataFrame) -> DataFrame:
    """Days between public sale start and show, from each event's latest snapshot."""
    return (latest.where(F.col("sale_start_date").isNotNull() & F.col("event_date").isNotNull())
            .select("id_event", F.to_date("sale_start_date").alias("sale_start"), "event_date")
            .withColumn("window_days", F.datediff("event_date", "sale_start").cast("int")))


def venue_grid_density(snaps: DataFrame) -> DataFrame:
    """Events, venues and snapshots per one-degree cell."""
    return (snaps.where(F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull())
            .select(F.floor("venue_latitude").cast("int").alias("cell_lat"),
                    F.floor("venue_longitude").cast("int").alias("cell_lon"),
                    "id_event", F.lower(F.trim("venue_name")).alias("venue"))
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count_distinct("id_event").alias("n_events"),
                 F.count_distinct("venue").alias("n_venues"),
                 F.count(F.lit(1)).alias("n_snapshots")))


def ticket_limit_values(snaps: DataFrame) -> DataFrame:
    """Numeric limit and usage per distinct ticket-limit text."""
    digits = F.regexp_extract("ticket_limit", "[0-9]+", 0)
    return (snaps.where(F.col("ticket_limit").isNotNull())
            .groupBy("ticket_limit")
            .agg(F.count(F.lit(1)).alias("n_snapshots"), F.count_distinct("id_event").alias("n_events"))
            .select("ticket_limit",
                    F.when(digits == "", None).otherwise(digits).try_cast("bigint").alias("limit_value"),
                    "n_snapshots", "n_events"))


def past_listings(snaps: DataFrame) -> DataFrame:
    """Snapshots listed after their show date."""
    return (snaps.where(F.col("event_date") < F.col("pull_date"))
            .select("id_event", "date_event_pull", "event_date",
                    F.datediff("pull_date", "event_date").cast("int").alias("days_after"),
                    "event_status"))


def price_anomalies(snaps: DataFrame) -> DataFrame:
    """Priced snapshots with the first price-range problem that applies."""
    mn, mx = F.col("min_price"), F.col("max_price")
    issue = (F.when(mn.isNull(), "missing_min").when(mx.isNull(), "missing_max")
             .when(mn > mx, "min_above_max").when(mn <= 0, "non_positive_min"))
    return (snaps.where(F.col("has_tickets"))
            .select("id_event", "date_event_pull", "min_price", "max_price", "price_currency",
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def missing_sections(snaps: DataFrame) -> DataFrame:
    """Per pull date, snapshots missing each section and complete ones."""
    return snaps.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(~F.col("has_venue")).alias("n_no_venue"),
        F.count_if(~F.col("has_tickets")).alias("n_no_tickets"),
        F.count_if(~F.col("has_performers")).alias("n_no_performers"),
        F.count_if(F.col("has_venue") & F.col("has_tickets") & F.col("has_performers")).alias("n_complete"),
    )


def approx_performers_per_pull(snaps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised performers per pull date.

    A relative standard deviation of 1% keeps estimates well inside 5%; the
    sketch is merged map-side, so no day's names are ever gathered in one place.
    ``posexplode_outer`` keeps snapshots without performers so the snapshot count
    stays exact.
    """
    rows = snaps.select("pull_date", F.posexplode_outer("performer_names").alias("pos", "name"))
    return rows.groupBy("pull_date").agg(
        F.approx_count_distinct(normalize_name("name"), rsd).alias("approx_performers"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_snapshots"),
    )


def approx_price_quantiles(snaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per genre; rank error at most n / accuracy."""
    q = F.percentile_approx("min_price", [0.5, 0.9], accuracy)
    return (snaps.where(F.col("min_price").isNotNull())
            .groupBy(F.col("event_genre").alias("genre"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def venue_versions(snaps: DataFrame) -> DataFrame:
    """Type-2 history of venue state (capacity, upcoming count, address) across pulls."""
    named = snaps.where(F.col("venue_name").isNotNull()).select(
        normalize_name("venue_name").alias("venue"), "date_event_pull",
        "venue_capacity", "event_schedule", "venue_address")
    # State per pull: the most frequent tuple, ties to the smallest (nulls first).
    tuples = named.groupBy("venue", "date_event_pull", "venue_capacity", "event_schedule",
                           "venue_address").agg(F.count(F.lit(1)).alias("n"))
    state = (tuples.groupBy("venue", "date_event_pull")
             .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "venue_capacity", "event_schedule",
                                 "venue_address")).alias("s"))
             .select("venue", "date_event_pull", "s.venue_capacity", "s.event_schedule", "s.venue_address"))
    w = Window.partitionBy("venue").orderBy("date_event_pull")
    prev = F.lag(F.struct("venue_capacity", "event_schedule", "venue_address")).over(w)
    cur = F.struct("venue_capacity", "event_schedule", "venue_address")
    starts = (state.withColumn("_prev", prev)
              .where(F.col("_prev").isNull() | _differs(cur, F.col("_prev"))))
    wv = Window.partitionBy("venue").orderBy("date_event_pull")
    return (starts.select(
        "venue",
        F.row_number().over(wv).cast("int").alias("version"),
        "venue_capacity", "event_schedule", "venue_address",
        F.col("date_event_pull").alias("valid_from"),
        F.lead("date_event_pull").over(wv).alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull()))
