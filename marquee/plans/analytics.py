"""Snapshot analytics over landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalize_name
from marquee.operators import calendar as C
from marquee.operators import graph as G
from marquee.operators import listings as L
from marquee.operators import records as R
from marquee.operators import snapshots as S
from marquee.plans.common import line_records, snapshots
from marquee.session import checkpoint_root

LATEST_COLUMNS = ["id_event", "date_event_pull", "event_name", "event_status", "event_date",
                  "venue_name", "min_price", "max_price", "price_currency"]


def event_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every event: its latest snapshot, first pull and pull count."""
    snaps = snapshots(spark, root, LATEST_COLUMNS)
    return S.latest_snapshots(snaps, LATEST_COLUMNS)


def event_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of an event's status between consecutive pulls (null counts as a status)."""
    return L.status_changes(snapshots(spark, root, ["id_event", "date_event_pull", "event_status"]))


def price_changes_between_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Price movements of each event between its consecutive priced pulls."""
    cols = ["id_event", "date_event_pull", "has_tickets", "min_price", "max_price"]
    return L.price_changes(snapshots(spark, root, cols))


def daily_pull_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pull date: snapshots, priced, without venue, cancelled, average minimum price, raw rows."""
    return L.daily_summary(S.snapshot_groups(line_records(spark, root), L.DAILY_COLUMNS))


def price_stats_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Price level per genre and normalised currency across priced snapshots."""
    cols = ["id_event", "event_genre", "price_currency", "min_price", "max_price"]
    return L.price_stats_by_genre(snapshots(spark, root, cols))


def genre_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events and snapshots by segment, genre and subgenre, with every rollup level."""
    return L.genre_rollup(snapshots(spark, root, ["id_event", "event_type", "event_genre", "event_subgenre"]))


def currency_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Priced snapshots per pull month, one count column per currency."""
    return L.currency_mix_by_month(snapshots(spark, root, ["pull_date", "has_tickets", "price_currency"]))


def top_venues_by_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five venues with most distinct events in each pull month."""
    return L.top_venues_by_month(snapshots(spark, root, ["id_event", "pull_date", "venue_name"]))


def top_performers_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The twenty performers billed on most distinct events, over all slots."""
    return L.top_performers(snapshots(spark, root, ["id_event", "date_event_pull", "performer_names"]))


def lead_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot and event counts per segment and listing lead-time band."""
    return L.lead_time_distribution(
        snapshots(spark, root, ["id_event", "pull_date", "event_date", "event_type"]))


def events_per_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming events per calendar month of the show, with weekend shows, via the calendar."""
    snaps = snapshots(spark, root, ["id_event", "date_event_pull", "event_date"])
    latest = S.latest_snapshots(snaps, ["id_event", "date_event_pull", "event_date"])
    return L.events_per_calendar_month(latest, C.dim_date(spark))


def sale_window_days(spark: SparkSession, root: str) -> DataFrame:
    """Days between public sale start and show, per event, from its latest snapshot."""
    cols = ["id_event", "date_event_pull", "sale_start_date", "event_date"]
    latest = S.latest_snapshots(snapshots(spark, root, cols), cols)
    return L.sale_windows(latest)


def venue_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Events, venues and snapshots per one-degree latitude/longitude cell."""
    cols = ["id_event", "venue_name", "venue_latitude", "venue_longitude"]
    return L.venue_grid_density(snapshots(spark, root, cols))


def ticket_limit_values(spark: SparkSession, root: str) -> DataFrame:
    """The numeric limit read from each distinct ticket-limit text, with usage counts."""
    return L.ticket_limit_values(snapshots(spark, root, ["id_event", "ticket_limit"]))


def past_event_listings(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of events still listed after their show date."""
    cols = ["id_event", "date_event_pull", "pull_date", "event_date", "event_status"]
    return L.past_listings(snapshots(spark, root, cols))


def price_range_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Priced snapshots with a missing, inverted or non-positive price range."""
    cols = ["id_event", "date_event_pull", "has_tickets", "min_price", "max_price", "price_currency"]
    return L.price_anomalies(snapshots(spark, root, cols))


def events_without_sections(spark: SparkSession, root: str) -> DataFrame:
    """Per pull date, snapshots missing a venue, ticket or performer section."""
    cols = ["pull_date", "has_venue", "has_tickets", "has_performers"]
    return L.missing_sections(snapshots(spark, root, cols))


def approx_distinct_performers_per_pull(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct performers per pull date, with exact snapshot counts."""
    return L.approx_performers_per_pull(snapshots(spark, root, ["pull_date", "performer_names"]))


def approx_price_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile minimum price per genre."""
    return L.approx_price_quantiles(snapshots(spark, root, ["event_genre", "min_price"]))


def venue_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of venue capacity, upcoming count and address across pulls."""
    cols = ["date_event_pull", "venue_name", "venue_capacity", "event_schedule", "venue_address"]
    return L.venue_versions(snapshots(spark, root, cols))


def _event_performers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id_event, performer): each event's performer set over all its snapshots."""
    apps = L.performer_appearances(snapshots(spark, root, ["id_event", "date_event_pull", "performer_names"]))
    return apps.select("id_event", "performer").distinct()


def performer_coappearance(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of performers billed together, counted by distinct events.

    Pairs are the answer itself, so they are produced by an equi-join of each
    event's performer set with itself (a bill holds a handful of names).
    """
    ep = _event_performers(spark, root)
    a = ep.select("id_event", F.col("performer").alias("performer_a"))
    b = ep.select("id_event", F.col("performer").alias("performer_b"))
    return (a.join(b, "id_event").where(F.col("performer_a") < F.col("performer_b"))
            .groupBy("performer_a", "performer_b").agg(F.count(F.lit(1)).alias("n_events")))


def performer_coappearance_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of the co-appearance graph; each event links its bill to one hub."""
    checkpoint_root(spark)
    ep = _event_performers(spark, root).checkpoint()
    nodes = ep.select(F.col("performer").alias("node")).distinct()
    edges = G.star_edges(ep, "id_event", "performer")
    comps = G.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("performer"), "component", "component_size")


def venue_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Venue name variants linked by a shared address or identical coordinates."""
    checkpoint_root(spark)
    venues = R.silver_venues(line_records(spark, root)).where(F.col("venue_name").isNotNull())
    named = venues.select(
        normalize_name("venue_name").alias("node"),
        F.lower(F.trim("venue_address")).alias("address"),
        F.when(F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull(),
               F.struct("venue_latitude", "venue_longitude")).alias("coords"),
    ).distinct().checkpoint()
    by_address = named.where(F.col("address").isNotNull()).select(
        F.struct(F.lit("a").alias("kind"), F.col("address").alias("v"),
                 F.lit(None).cast("struct<venue_latitude:double,venue_longitude:double>").alias("c"))
        .alias("grp"), "node")
    by_coords = named.where(F.col("coords").isNotNull()).select(
        F.struct(F.lit("c").alias("kind"), F.lit(None).cast("string").alias("v"), F.col("coords").alias("c"))
        .alias("grp"), "node")
    members = by_address.unionByName(by_coords).distinct()
    edges = G.star_edges(members, "grp", "node")
    comps = G.connected_components(named.select("node").distinct(), edges)
    return comps.select(F.col("node").alias("venue"), F.col("component").alias("identity"),
                        F.col("component_size").alias("identity_size"))
