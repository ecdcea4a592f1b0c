"""Silver and gold queries over landing lines: the star schema computed on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.functions import keys as K
from marquee.operators import dimensions as D
from marquee.operators import facts as FX
from marquee.operators import records as R
from marquee.operators import snapshots as S
from marquee.plans import DEFAULT_AS_OF, jobs
from marquee.plans.common import line_records, silver, silver_tables
from marquee.session import run_folder
from marquee.sources.tables import read_input


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``event_information`` rows, one per landing line."""
    return silver(spark, root, "event_information")


def silver_venues(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``venue_details`` rows; an empty section gives a row null except lineage."""
    return silver(spark, root, "venue_details")


def silver_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``ticket_sales`` rows."""
    return silver(spark, root, "ticket_sales")


def silver_performers(spark: SparkSession, root: str) -> DataFrame:
    """First two performers of each record pivoted into ``team1_*`` and ``team2_*``."""
    return silver(spark, root, "artist_performer_details")


def _silver_four(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
    """Tickets, events, performers and venues, in join order, from landing lines that are parsed once."""
    t = tables or silver_tables(spark, root)
    return t["ticket_sales"], t["event_information"], t["artist_performer_details"], t["venue_details"]


def silver_join(spark: SparkSession, root: str) -> DataFrame:
    """Four-way inner join of the silver tables, the input of the fact."""
    return FX.join_silver(*_silver_four(spark, root)).select(*FX.SILVER_JOIN_COLUMNS)


def fact_event_details(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The event fact: seven recomputed keys, dates and measures per joined snapshot."""
    return FX.event_fact(FX.join_silver(*_silver_four(spark, root, tables)), DEFAULT_AS_OF)


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    """Currency dimension: distinct non-null currency texts with their key."""
    return D.dim_currency(silver(spark, root, "ticket_sales"), DEFAULT_AS_OF)


def dim_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Event type dimension: distinct type texts, null included, with their key."""
    return D.dim_event_type(silver(spark, root, "event_information"), DEFAULT_AS_OF)


def dim_event_status(spark: SparkSession, root: str) -> DataFrame:
    """Event status dimension: distinct status codes, null included, with their key."""
    return D.dim_event_status(silver(spark, root, "event_information"), DEFAULT_AS_OF)


def dim_event_genre(spark: SparkSession, root: str) -> DataFrame:
    """Genre dimension: distinct (genre, subgenre) pairs with their key."""
    return D.dim_event_genre(silver(spark, root, "event_information"), DEFAULT_AS_OF)


def dim_venue(spark: SparkSession, root: str) -> DataFrame:
    """Venue dimension: distinct venue tuples keyed on name, capacity and upcoming count."""
    return D.dim_venue(silver(spark, root, "venue_details"), DEFAULT_AS_OF)


def performer_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct performer candidates of both slots."""
    return D.performer_candidates(silver(spark, root, "artist_performer_details"))


def dim_performer(spark: SparkSession, root: str) -> DataFrame:
    """First-run performer dimension: no earlier one exists, and this one is stored in the gold layer."""
    performers = silver(spark, root, "artist_performer_details")
    return jobs.load_performers(spark, run_folder(spark, "dim-performer"), performers, DEFAULT_AS_OF)


def dim_performer_delta(spark: SparkSession, root: str) -> DataFrame:
    """Performer candidates missing from the previous run's dimension."""
    roster = read_input(spark, root, "performer_roster")
    return D.dim_performer_delta(silver(spark, root, "artist_performer_details"), roster, DEFAULT_AS_OF)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The venue dimension numbered 1..n in key, then attribute, order."""
    dim = dim_venue(spark, root).drop("effective_date", "end_date")
    order = ["venue_bk", *D.VENUE_ATTRIBUTES]
    out = D.with_surrogate_key(dim, "venue_sk", order)
    return out.select("venue_sk", "venue_bk", *D.VENUE_ATTRIBUTES)


def business_keys(spark: SparkSession, root: str) -> DataFrame:
    """The seven business keys of every landing line, from its own sections."""
    recs = line_records(spark, root)
    ev = {n: J.get("rec", p, t) for n, p, t in R.EVENT_FIELDS}
    ve = {n: J.get("rec", p, t) for n, p, t in R.VENUE_FIELDS}
    ti = {n: J.get("rec", p, t) for n, p, t in R.TICKET_FIELDS}
    pe = {n: J.get("rec", p, t) for n, p, t in R.PERFORMER_FIELDS}
    return recs.select(
        ev["id_event"].alias("id_event"),
        ev["date_event_pull"].alias("date_event_pull"),
        K.currency_key(ti["price_currency"]).alias("currency_bk"),
        K.genre_key(ev["event_genre"], ev["event_subgenre"]).alias("genre_bk"),
        K.event_status_key(ev["event_status"]).alias("status_bk"),
        K.event_type_key(ev["event_type"]).alias("type_bk"),
        K.performer_key(pe["team1_name"], pe["team1_popularity"],
                        pe["team1_participation_history"]).alias("performer1_bk"),
        K.performer_key(pe["team2_name"], pe["team2_popularity"],
                        pe["team2_participation_history"]).alias("performer2_bk"),
        K.venue_key(ve["venue_name"], ve["venue_capacity"], ve["event_schedule"]).alias("venue_bk"),
    )


def _first_run_dimensions(spark: SparkSession, root: str,
                          tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    t = tables or silver_tables(spark, root)
    events = t["event_information"]
    return {
        "dim_currency": D.dim_currency(t["ticket_sales"], DEFAULT_AS_OF),
        "dim_event_type": D.dim_event_type(events, DEFAULT_AS_OF),
        "dim_event_status": D.dim_event_status(events, DEFAULT_AS_OF),
        "dim_event_genre": D.dim_event_genre(events, DEFAULT_AS_OF),
        "dim_venue": D.dim_venue(t["venue_details"], DEFAULT_AS_OF),
        "dim_performer": D.dim_performer(t["artist_performer_details"], DEFAULT_AS_OF),
    }


DIMENSION_KEYS = {
    "dim_currency": ("currency_bk", ["currency"]),
    "dim_event_type": ("event_bk", ["event_type"]),
    "dim_event_status": ("event_bk", ["event_status"]),
    "dim_event_genre": ("event_bk", ["event_genre", "event_subgenre"]),
    "dim_venue": ("venue_bk", D.VENUE_ATTRIBUTES),
    "dim_performer": ("performer_bk", D.PERFORMER_ATTRIBUTES),
}


def key_collision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by two or more rows of one dimension."""
    out = None
    for name, dim in _first_run_dimensions(spark, root).items():
        key = DIMENSION_KEYS[name][0]
        part = dim.select(F.lit(name).alias("dimension"), F.col(key).alias("bk"))
        out = part if out is None else out.unionByName(part)
    return (out.where(F.col("bk").isNotNull())
            .groupBy("dimension", "bk").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


FACT_TO_DIMENSION = [
    ("dim_currency", "dim_currency"),
    ("dim_event_genre", "dim_event_genre"),
    ("dim_event_status", "dim_event_status"),
    ("dim_event_type", "dim_event_type"),
    ("dim_performer1", "dim_performer"),
    ("dim_performer2", "dim_performer"),
    ("dim_venue", "dim_venue"),
]


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact key values that no row of their dimension carries.

    The fact's key columns are unpivoted and counted once, then anti-joined with
    the union of all dimension keys tagged by fact column.
    """
    tables = silver_tables(spark, root)
    fact = fact_event_details(spark, root, tables)
    dims = _first_run_dimensions(spark, root, tables)
    stacked = fact.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("fact_column"), F.col(c).alias("bk")) for c, _ in FACT_TO_DIMENSION
    ])).alias("k")).select("k.*").where(F.col("bk").isNotNull())
    counts = stacked.groupBy("fact_column", "bk").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    known = None
    for fact_col, dim_name in FACT_TO_DIMENSION:
        key = DIMENSION_KEYS[dim_name][0]
        part = dims[dim_name].select(F.lit(fact_col).alias("fact_column"), F.col(key).alias("bk"))
        known = part if known is None else known.unionByName(part)
    known = known.where(F.col("bk").isNotNull()).distinct()
    return counts.join(known, ["fact_column", "bk"], "left_anti")


def fact_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows resolved to readable attributes through one-row-per-key dimensions."""
    tables = silver_tables(spark, root)
    fact = fact_event_details(spark, root, tables)
    dims = _first_run_dimensions(spark, root, tables)

    def reduced(name: str, rename: dict[str, str] | None = None) -> DataFrame:
        key, attrs = DIMENSION_KEYS[name]
        r = D.one_row_per_key(dims[name], key, attrs)
        for old, new in (rename or {}).items():
            r = r.withColumnRenamed(old, new)
        return r

    out = fact
    lookups = [
        ("dim_currency", reduced("dim_currency", {"currency_bk": "_k1"}), "_k1"),
        ("dim_event_type", reduced("dim_event_type", {"event_bk": "_k2"}), "_k2"),
        ("dim_event_status", reduced("dim_event_status", {"event_bk": "_k3"}), "_k3"),
        ("dim_event_genre", reduced("dim_event_genre", {"event_bk": "_k4"}), "_k4"),
        ("dim_venue", reduced("dim_venue", {"venue_bk": "_k5"}).select("_k5", "venue_name", "venue_address"), "_k5"),
        ("dim_performer1", reduced("dim_performer", {"performer_bk": "_k6", "performer_description": "performer1"})
         .select("_k6", "performer1"), "_k6"),
        ("dim_performer2", reduced("dim_performer", {"performer_bk": "_k7", "performer_description": "performer2"})
         .select("_k7", "performer2"), "_k7"),
    ]
    for fact_col, dim_df, key in lookups:
        out = out.join(dim_df, out[fact_col] == dim_df[key], "left")
    return out.select(
        "currency", "event_type", "event_status", "event_genre", "event_subgenre",
        "venue_name", "venue_address", "performer1", "performer2",
        "dim_event_date", "dim_date_event_pull", "min_price", "max_price",
    )


def event_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One clean snapshot per event and pull, redeliveries and repeats removed."""
    return S.event_snapshots(line_records(spark, root))


def segment_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Price level per pull month and event segment, read through the star schema.

    Fact rows are resolved to their event type through the one-row-per-key type
    dimension (as in :func:`fact_star_view`); the segment is that type trimmed
    and lower-cased, null for unknown keys. One row per (month, segment):
    fact rows, rows with a minimum price, and the average minimum and maximum
    price. A record that was delivered k times has up to k^4 fact rows and weighs
    as much in the averages.
    """
    view = fact_star_view(spark, root)
    return (view.select(F.date_format("dim_date_event_pull", "yyyy-MM").alias("month"),
                        F.lower(F.trim("event_type")).alias("segment"), "min_price", "max_price")
            .groupBy("month", "segment")
            .agg(F.count(F.lit(1)).alias("n_fact_rows"),
                 F.count("min_price").alias("n_priced"),
                 F.avg("min_price").alias("avg_min_price"),
                 F.avg("max_price").alias("avg_max_price")))
