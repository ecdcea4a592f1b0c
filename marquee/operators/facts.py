"""The event fact and its inputs.

The fact joins the four silver tables on ``(id_event, date_event_pull)``. All
four inputs grow together, so no side is broadcast by hint: the joins share one
key, each input is shuffled once on it and the three joins run as consecutive
sort-merge joins over the same partitioning (AQE may still switch a side to a
broadcast after measuring it). Duplicate records are kept: k copies of a pair
in each table give k^4 rows, as the star schema defines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions import keys as K
from marquee.operators import records as R

JOIN_KEYS = ["id_event", "date_event_pull"]


def join_silver(tickets: DataFrame, events: DataFrame, performers: DataFrame,
                venues: DataFrame) -> DataFrame:
    """Inner equi-join of the four silver tables; null keys never match."""
    t = tickets.drop("loaded_at", "source_file")
    e = events.drop("loaded_at", "source_file")
    p = performers.drop("loaded_at", "source_file")
    v = venues.drop("loaded_at", "source_file")
    return t.join(e, JOIN_KEYS, "inner").join(p, JOIN_KEYS, "inner").join(v, JOIN_KEYS, "inner")


SILVER_JOIN_COLUMNS = [
    "id_event", "date_event_pull", "event_name", "event_type", "venue_name", "venue_capacity",
    "min_price", "max_price", "price_currency", "team1_name", "team2_name",
]


def event_fact(joined: DataFrame, as_of: datetime) -> DataFrame:
    """Project the joined silver rows to the fact: seven recomputed keys, dates and measures."""
    return joined.select(
        K.currency_key("price_currency").alias("dim_currency"),
        K.genre_key("event_genre", "event_subgenre").alias("dim_event_genre"),
        K.event_status_key("event_status").alias("dim_event_status"),
        K.event_type_key("event_type").alias("dim_event_type"),
        K.performer_key("team1_name", "team1_popularity", "team1_participation_history").alias("dim_performer1"),
        K.performer_key("team2_name", "team2_popularity", "team2_participation_history").alias("dim_performer2"),
        K.venue_key("venue_name", "venue_capacity", "event_schedule").alias("dim_venue"),
        F.col("event_date").alias("dim_event_date"),
        F.to_date("sale_start_date").alias("dim_sale_start_date"),
        F.col("date_event_pull").alias("dim_date_event_pull"),
        F.lit(as_of.date()).alias("load_date"),
        "event_schedule",
        F.coalesce("venue_capacity", F.lit(0).cast("bigint")).alias("venue_capacity"),
        "event_name",
        "min_price",
        "max_price",
        "ticket_limit",
    )


def fact_schema(spark: SparkSession) -> StructType:
    """Columns of the fact. A stored fact without a single row has no file that would tell them."""
    wide = R.wide_silver(spark.createDataFrame([], "source_file string, loaded_at timestamp_ntz, rec variant"))
    parts = [R.silver_from_wide(wide, s) for s in ("ticket_sales", "event_information", "artist_performer_details", "venue_details")]
    return event_fact(join_silver(*parts), datetime(1970, 1, 1)).schema
