"""Landing records: bronze values, flattening, and the typed silver columns.

A landing record is one JSON object with four sections: ``event_information``,
``venue_details``, ``ticket_sales`` (objects, ``{}`` or null when empty) and
``artist_performer_details`` (a list in billing order). Records arrive either one
per line (JSON Lines) or as whole array files. Both are parsed once into a
``VARIANT`` value; every typed column is then read from it with a strict cast,
so a value that does not convert fails the job instead of turning into a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import json as J

EV = "$.event_information"
VE = "$.venue_details"
TI = "$.ticket_sales"
PE = "$.artist_performer_details"

# (output column, JSON path, Spark type) of each silver table, in output order.
EVENT_FIELDS = [
    ("id_event", f"{EV}.id_event", "string"),
    ("date_event_pull", f"{EV}.date_event_pull", "timestamp_ntz"),
    ("event_name", f"{EV}.name", "string"),
    ("event_type", f"{EV}.type", "string"),
    ("event_date", f"{EV}.dates", "date"),
    ("event_status", f"{EV}.status", "string"),
    ("event_genre", f"{EV}.genre", "string"),
    ("event_subgenre", f"{EV}.subgenre", "string"),
]
VENUE_FIELDS = [
    ("id_event", f"{VE}.id_event", "string"),
    ("date_event_pull", f"{VE}.date_event_pull", "timestamp_ntz"),
    ("venue_name", f"{VE}.name", "string"),
    ("venue_latitude", f"{VE}.location.latitude", "double"),
    ("venue_longitude", f"{VE}.location.longitude", "double"),
    ("venue_address", f"{VE}.location.address", "string"),
    ("venue_capacity", f"{VE}.capacity", "bigint"),
    ("event_schedule", f"{VE}.event_schedule", "bigint"),
]
TICKET_FIELDS = [
    ("id_event", f"{TI}.id_event", "string"),
    ("date_event_pull", f"{TI}.date_event_pull", "timestamp_ntz"),
    ("min_price", f"{TI}.price_range.min", "double"),
    ("max_price", f"{TI}.price_range.max", "double"),
    ("price_currency", f"{TI}.price_range.currency", "string"),
    ("sale_start_date", f"{TI}.sale_dates", "timestamp_ntz"),
    ("ticket_limit", f"{TI}.available_quantities", "string"),
]


def _performer_slot(slot: int, prefix: str) -> list[tuple[str, str, str]]:
    base = f"{PE}[{slot}]"
    return [
        (f"{prefix}_name", f"{base}.name", "string"),
        (f"{prefix}_genre", f"{base}.genre", "string"),
        (f"{prefix}_popularity", f"{base}.popularity", "bigint"),
        (f"{prefix}_participation_history", f"{base}.event_participation_history", "bigint"),
    ]


# Keys of the performer table come from the first list element only.
PERFORMER_FIELDS = [
    ("id_event", f"{PE}[0].id_event", "string"),
    ("date_event_pull", f"{PE}[0].date_event_pull", "timestamp_ntz"),
    *_performer_slot(0, "team1"),
    *_performer_slot(1, "team2"),
]

SECTIONS = {
    "event_information": EVENT_FIELDS,
    "venue_details": VENUE_FIELDS,
    "ticket_sales": TICKET_FIELDS,
    "artist_performer_details": PERFORMER_FIELDS,
}

LINEAGE = ["loaded_at", "source_file"]


def typed(rec: str | Column, fields) -> list[Column]:
    """Strictly typed columns for ``fields`` read from the record variant ``rec``."""
    return [J.get(rec, path, type_).alias(name) for name, path, type_ in fields]


# ---------------------------------------------------------------- bronze

def bronze_from_lines(lines: DataFrame) -> DataFrame:
    """One bronze value per landing line: ``(raw_data variant, filename, loaded_at)``.

    ``parse_json`` rejects malformed text, so a bad line fails the load.
    """
    return lines.select(
        F.parse_json("raw_record").alias("raw_data"),
        F.col("source_file").alias("filename"),
        "loaded_at",
    )


def bronze_from_arrays(arrays: DataFrame) -> DataFrame:
    """One bronze value per array file; the outer array is kept (``[]`` included)."""
    return arrays.select(F.parse_json("raw_data").alias("raw_data"), "filename", "loaded_at")


def bronze(lines: DataFrame | None, arrays: DataFrame | None) -> DataFrame:
    """Bronze values of both landing layouts together."""
    parts = [p for p in (
        bronze_from_lines(lines) if lines is not None else None,
        bronze_from_arrays(arrays) if arrays is not None else None,
    ) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_bronze(bronze_df: DataFrame) -> DataFrame:
    """One row per landing record: ``(rec, source_file, loaded_at, position)``.

    An array value yields one row per element with its zero-based position
    (``[]`` yields none); any other value is one record at position 0.
    """
    elements = F.coalesce(J.array_at("raw_data", "$"), F.array(F.col("raw_data")))
    return bronze_df.select(
        F.col("filename").alias("source_file"),
        "loaded_at",
        F.posexplode(elements).alias("position", "rec"),
    )


def line_records(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Landing lines as records: ``(source_file, line_no, loaded_at, rec[, raw_record])``.

    The parse sits in a generator (a one-element ``explode``): the optimizer
    cannot push a filter on a parsed field below a generator, so it never
    copies ``parse_json`` into the filter and each line is parsed exactly once.
    """
    cols = ["source_file", "line_no", "loaded_at"] + (["raw_record"] if keep_raw else [])
    return lines.select(*cols, F.explode(F.array(F.parse_json("raw_record"))).alias("rec"))


# ---------------------------------------------------------------- silver

def silver_table(records: DataFrame, section: str) -> DataFrame:
    """The silver table of one section: one row per record, lineage last."""
    return records.select(*typed("rec", SECTIONS[section]), *LINEAGE)


def silver_events(records: DataFrame) -> DataFrame:
    """The silver ``event_information`` table."""
    return silver_table(records, "event_information")


def silver_venues(records: DataFrame) -> DataFrame:
    """The silver ``venue_details`` table."""
    return silver_table(records, "venue_details")


def silver_tickets(records: DataFrame) -> DataFrame:
    """The silver ``ticket_sales`` table."""
    return silver_table(records, "ticket_sales")


def silver_performers(records: DataFrame) -> DataFrame:
    """The silver ``artist_performer_details`` table."""
    return silver_table(records, "artist_performer_details")


def wide_silver(records: DataFrame) -> DataFrame:
    """All four silver tables side by side, one row per record (columns ``<section>__<name>``)."""
    cols = []
    for section, fields in SECTIONS.items():
        cols += [c.alias(f"{section}__{n}") for c, (n, _, _) in zip(typed("rec", fields), fields)]
    return records.select(*cols, *LINEAGE)


def silver_from_wide(wide: DataFrame, section: str) -> DataFrame:
    """One silver table projected from :func:`wide_silver`."""
    return wide.select(*[F.col(f"{section}__{n}").alias(n) for n, _, _ in SECTIONS[section]], *LINEAGE)


def event_key_text(rec: str = "rec") -> list[Column]:
    """The event section's id and pull date as text, the grouping key of snapshots."""
    return [
        J.get(rec, f"{EV}.id_event", "string").alias("key_id"),
        J.get(rec, f"{EV}.date_event_pull", "string").alias("key_pull"),
    ]


def performer_names(rec: str = "rec") -> Column:
    """Names of all performers in list order; an empty or missing list gives ``[]``."""
    items = J.array_at(rec, PE)
    names = F.transform(items, lambda p: F.variant_get(p, "$.name", "string"))
    return F.coalesce(names, F.array().cast("array<string>"))


def performers(rec: str = "rec") -> Column:
    """Name and genre of all performers in list order; an empty or missing list gives ``[]``."""
    pair = lambda p: F.struct(F.variant_get(p, "$.name", "string").alias("name"),
                              F.variant_get(p, "$.genre", "string").alias("genre"))
    return F.coalesce(F.transform(J.array_at(rec, PE), pair), F.array().cast("array<struct<name:string,genre:string>>"))


def has_section(section: str, rec: str = "rec") -> Column:
    """True when an object section holds at least one key (``{}`` and null are empty)."""
    return J.is_nonempty_object(rec, f"$.{section}")


def n_performers(rec: str = "rec") -> Column:
    """Length of the performer list, 0 when empty or missing."""
    return F.coalesce(F.array_size(J.array_at(rec, PE)), F.lit(0))
