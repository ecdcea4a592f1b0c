"""Event snapshots: one clean row per event and pull.

Landing data repeats itself: files are delivered again under other names and
single lines repeat. A snapshot is the record that wins, per event id and pull
date (compared as text), by latest ``loaded_at``, then greatest ``source_file``,
then greatest ``line_no``. Rows equal on those three are copies, so the choice is
deterministic.

The reduction is a hash aggregation of ``max(struct(order, payload))``: partial
aggregation runs before the shuffle, so repeated keys are combined map-side and
a hot key never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.operators import records as R

SNAPSHOT_COLUMNS = [
    "id_event", "date_event_pull", "pull_date", "event_name", "event_type", "event_date",
    "event_status", "event_genre", "event_subgenre", "venue_name", "venue_address",
    "venue_latitude", "venue_longitude", "venue_capacity", "event_schedule", "has_tickets",
    "min_price", "max_price", "price_currency", "sale_start_date", "ticket_limit",
    "performer_names", "source_file", "line_no", "loaded_at",
]

# Extra per-snapshot facts used by audits and the catalogue; not part of the published snapshot.
EXTRA_COLUMNS = ["has_venue", "has_performers", "n_performers", "performers"]

_ORDER = ["loaded_at", "source_file", "line_no"]
# The grouping key as text (event id, pull date), available on request.
_KEY_TEXT = ["key_id", "key_pull"]


_FIELDS = {name: (path, t) for name, path, t in R.EVENT_FIELDS + R.VENUE_FIELDS[2:] + R.TICKET_FIELDS[2:]}


def _payload_expr(name: str, rec: str = "rec") -> Column:
    """The expression of one snapshot column, read from the record variant."""
    if name in _FIELDS:
        return J.get(rec, *_FIELDS[name])
    if name == "pull_date":
        return F.to_date(J.get(rec, f"{R.EV}.date_event_pull", "timestamp_ntz"))
    if name == "has_tickets":
        return R.has_section("ticket_sales", rec)
    if name == "has_venue":
        return R.has_section("venue_details", rec)
    if name == "performer_names":
        return R.performer_names(rec)
    if name == "performers":
        return R.performers(rec)
    if name == "n_performers":
        return R.n_performers(rec)
    if name == "has_performers":
        return R.n_performers(rec) > 0
    raise ValueError(f"unknown snapshot column {name}")


def snapshot_rows(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reduce records ``(source_file, line_no, loaded_at, rec)`` to one snapshot per key.

    ``columns`` narrows the payload to what the caller needs; the winning row is
    the same whatever the payload. Rows with a null id or pull date are dropped.
    """
    wanted = list(columns or SNAPSHOT_COLUMNS)
    carried = [c for c in wanted if c not in _ORDER and c not in _KEY_TEXT]
    keyed = records.select(
        *R.event_key_text(),
        F.struct(
            *[F.col(c) for c in _ORDER],
            *[_payload_expr(c).alias(c) for c in carried],
        ).alias("s"),
    ).where(F.col("key_id").isNotNull() & F.col("key_pull").isNotNull())
    best = keyed.groupBy("key_id", "key_pull").agg(F.max("s").alias("s"))
    return best.select(*[F.col(c) if c in _KEY_TEXT else F.col(f"s.{c}").alias(c) for c in wanted])


def snapshot_groups(records: DataFrame, columns: list[str]) -> DataFrame:
    """Every (id, pull date) text group, null keys included, with its row count and snapshot.

    ``n_rows`` counts the group's landing rows (repeats included); ``s`` is the
    winning row's payload, null for groups with a null id or pull date. Row
    counts and snapshots come from one pass over the records.
    """
    carried = [c for c in columns if c not in _ORDER and c not in _KEY_TEXT]
    keyed = records.select(
        *R.event_key_text(),
        F.struct(*[F.col(c) for c in _ORDER], *[_payload_expr(c).alias(c) for c in carried]).alias("s"),
    )
    valid = F.col("key_id").isNotNull() & F.col("key_pull").isNotNull()
    return keyed.groupBy("key_id", "key_pull").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.when(valid, F.col("s"))).alias("s"))


def event_snapshots(records: DataFrame) -> DataFrame:
    """All published snapshot columns, one row per event and pull."""
    return snapshot_rows(records, SNAPSHOT_COLUMNS)


def latest_snapshots(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Per event: the snapshot with the greatest pull, with first pull and pull count.

    ``snapshots`` must carry ``id_event`` and ``date_event_pull`` plus ``columns``, and hold one row per event and pull.
    Values come from the latest snapshot only; an earlier value never fills a null.
    """
    carried = [c for c in columns if c not in ("id_event", "date_event_pull")]
    return (
        snapshots.groupBy("id_event")
        .agg(
            F.max(F.struct("date_event_pull", *carried)).alias("s"),
            F.min("date_event_pull").alias("first_pull"),
            F.count("date_event_pull").alias("n_pulls"),
        )
        .select(
            "id_event",
            F.col("s.date_event_pull").alias("last_pull"),
            "first_pull",
            "n_pulls",
            *[F.col(f"s.{c}").alias(c) for c in carried],
        )
    )
