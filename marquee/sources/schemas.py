"""Declared schemas of the input tables and the layer tables.

Inputs are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, VariantType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LANDING_LINES = _s(
    ("source_file", StringType()), ("line_no", LongType()),
    ("loaded_at", TimestampNTZType()), ("raw_record", StringType()),
)
LANDING_ARRAYS = _s(
    ("filename", StringType()), ("raw_data", StringType()), ("loaded_at", TimestampNTZType()),
)
FEED_PAGES = _s(
    ("fetch_id", LongType()), ("crawl_id", LongType()), ("start_param", StringType()),
    ("page_no", IntegerType()), ("http_status", IntegerType()),
    ("fetched_at", TimestampNTZType()), ("body", StringType()),
)
CRAWL_RUNS = _s(
    ("crawl_id", LongType()), ("country_code", StringType()), ("provider_key", StringType()),
    ("page_size", IntegerType()), ("max_records", LongType()), ("per_date_limit", IntegerType()),
    ("first_start_param", StringType()), ("started_at", TimestampNTZType()),
    ("resumed_from", LongType()), ("run_status", StringType()),
)
PERFORMER_ROSTER = _s(
    ("performer_description", StringType()), ("performer_popularity", LongType()),
    ("performer_participation_history", LongType()), ("effective_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
)

INPUT_SCHEMAS = {
    "landing_lines": LANDING_LINES,
    "landing_arrays": LANDING_ARRAYS,
    "feed_pages": FEED_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "performer_roster": PERFORMER_ROSTER,
}

BRONZE = _s(("raw_data", VariantType()), ("filename", StringType()), ("loaded_at", TimestampNTZType()))

EVENT_INFORMATION = _s(
    ("id_event", StringType()), ("date_event_pull", TimestampNTZType()), ("event_name", StringType()),
    ("event_type", StringType()), ("event_date", DateType()), ("event_status", StringType()),
    ("event_genre", StringType()), ("event_subgenre", StringType()),
    ("loaded_at", TimestampNTZType()), ("source_file", StringType()),
)

DIM_PERFORMER = _s(
    ("performer_bk", StringType()), ("performer_description", StringType()),
    ("performer_popularity", LongType()), ("performer_participation_history", LongType()),
    ("effective_date", TimestampNTZType()), ("end_date", TimestampNTZType()),
)

# Landing record layout as written to JSON landing files.
_PERFORMER = _s(
    ("id_event", StringType()), ("date_event_pull", StringType()), ("name", StringType()),
    ("genre", StringType()), ("popularity", LongType()), ("event_participation_history", LongType()),
)
LANDING_RECORD = _s(
    ("event_information", _s(
        ("id_event", StringType()), ("date_event_pull", StringType()), ("name", StringType()),
        ("type", StringType()), ("dates", StringType()), ("status", StringType()),
        ("genre", StringType()), ("subgenre", StringType()),
    )),
    ("venue_details", _s(
        ("id_event", StringType()), ("date_event_pull", StringType()), ("name", StringType()),
        ("location", _s(("latitude", StringType()), ("longitude", StringType()), ("address", StringType()))),
        ("capacity", LongType()), ("event_schedule", LongType()),
    )),
    ("ticket_sales", _s(
        ("id_event", StringType()), ("date_event_pull", StringType()),
        ("price_range", _s(("min", DoubleType()), ("max", DoubleType()), ("currency", StringType()))),
        ("sale_dates", StringType()), ("available_quantities", StringType()),
    )),
    ("artist_performer_details", ArrayType(_PERFORMER)),
)

__all__ = [
    "LANDING_LINES", "LANDING_ARRAYS", "FEED_PAGES", "CRAWL_RUNS", "PERFORMER_ROSTER",
    "INPUT_SCHEMAS", "BRONZE", "EVENT_INFORMATION", "DIM_PERFORMER", "LANDING_RECORD",
]
