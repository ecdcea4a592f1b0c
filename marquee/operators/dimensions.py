"""Dimension builders of the gold layer.

Every dimension is the set of distinct attribute tuples (compared exactly, nulls
equal) with a SHA-1 business key, a load time ``effective_date`` and a null
``end_date``. Distinctness sees raw text while keys fold case and nulls, so one
key may cover several rows; consumers that need one row per key use
:func:`one_row_per_key`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import keys as K
from marquee.session import checkpoint_root


def as_of_literal(as_of: datetime) -> Column:
    """The run time as a zone-less timestamp, whatever the session or process time zone."""
    return ntz_literal(as_of)


def ntz_literal(value: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal built from text, so no time-zone conversion can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _with_dates(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("effective_date", as_of_literal(as_of)).withColumn(
        "end_date", F.lit(None).cast("timestamp_ntz"))


def dim_currency(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct non-null currency texts (``USD`` and ``usd`` are two rows, one key)."""
    d = (tickets.where(F.col("price_currency").isNotNull())
         .select(F.col("price_currency").alias("currency")).distinct())
    return _with_dates(d.select("currency", K.currency_key("currency").alias("currency_bk")), as_of)


def dim_event_type(events: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct event types (case and spaces matter, null included) with their key."""
    d = events.select("event_type").distinct()
    return _with_dates(d.select("event_type", K.event_type_key("event_type").alias("event_bk")), as_of)


def dim_event_status(events: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct status codes, null included, with their key."""
    d = events.select("event_status").distinct()
    return _with_dates(d.select("event_status", K.event_status_key("event_status").alias("event_bk")), as_of)


def dim_event_genre(events: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct (genre, subgenre) pairs, nulls included, with their key."""
    d = events.select("event_genre", "event_subgenre").distinct()
    return _with_dates(
        d.select("event_genre", "event_subgenre",
                 K.genre_key("event_genre", "event_subgenre").alias("event_bk")), as_of)


VENUE_ATTRIBUTES = ["venue_name", "venue_latitude", "venue_longitude", "venue_address",
                    "venue_capacity", "event_schedule"]


def dim_venue(venues: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct venue tuples, all-null rows of empty sections included.

    Deduplicate first and hash afterwards: the key is a function of the tuple.
    """
    d = venues.select(*VENUE_ATTRIBUTES).distinct()
    return _with_dates(
        d.select(
            "venue_name",
            K.venue_key("venue_name", "venue_capacity", "event_schedule").alias("venue_bk"),
            *VENUE_ATTRIBUTES[1:],
        ), as_of)


PERFORMER_ATTRIBUTES = ["performer_description", "performer_popularity",
                        "performer_participation_history"]


def performer_candidates(performers: DataFrame) -> DataFrame:
    """Distinct (name, popularity, history) over both performer slots.

    Slot 1 counts always (its all-null triple included); slot 2 only when named.
    One scan: both slots are unpacked with ``inline`` and deduplicated once.
    """
    slots = F.array(
        F.struct(F.lit(1).alias("slot"), F.col("team1_name").alias("performer_description"),
                 F.col("team1_popularity").alias("performer_popularity"),
                 F.col("team1_participation_history").alias("performer_participation_history")),
        F.struct(F.lit(2).alias("slot"), F.col("team2_name").alias("performer_description"),
                 F.col("team2_popularity").alias("performer_popularity"),
                 F.col("team2_participation_history").alias("performer_participation_history")),
    )
    return (performers.select(F.inline(slots))
            .where((F.col("slot") == 1) | F.col("performer_description").isNotNull())
            .select(*PERFORMER_ATTRIBUTES).distinct())


def _member_match_keys(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        "*",
        F.lower("performer_description").alias(f"{prefix}_name"),
        F.coalesce("performer_popularity", F.lit(0)).alias(f"{prefix}_pop"),
        F.coalesce("performer_participation_history", F.lit(0)).alias(f"{prefix}_hist"),
    )


def new_performers(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates with no existing member of equal lower-cased name and counts (null as 0).

    A null name never matches, so a null-name candidate always stays.
    """
    c = _member_match_keys(candidates, "c")
    e = _member_match_keys(existing.select(*PERFORMER_ATTRIBUTES), "e").select("e_name", "e_pop", "e_hist")
    cond = (c.c_name == e.e_name) & (c.c_pop == e.e_pop) & (c.c_hist == e.e_hist)
    return c.join(e, cond, "left_anti").select(*PERFORMER_ATTRIBUTES)


def with_performer_key(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Performer rows with their business key first; ``as_of`` adds fresh load dates."""
    out = df.select(
        K.performer_key("performer_description", "performer_popularity",
                        "performer_participation_history").alias("performer_bk"),
        *PERFORMER_ATTRIBUTES,
        *([c for c in ("effective_date", "end_date") if c in df.columns] if as_of is None else []),
    )
    return out if as_of is None else _with_dates(out, as_of)


def dim_performer_delta(performers: DataFrame, existing: DataFrame, as_of: datetime) -> DataFrame:
    """The performer dimension rows a load adds: new candidates with their key."""
    return with_performer_key(new_performers(performer_candidates(performers), existing), as_of)


def dim_performer(performers: DataFrame, as_of: datetime) -> DataFrame:
    """First-run performer dimension: every candidate."""
    return with_performer_key(performer_candidates(performers), as_of)


def members_to_append(delta: DataFrame, stored: DataFrame) -> DataFrame:
    """Delta rows whose name and counts no stored member has, nulls compared as equal.

    The delta has dropped known named members already; this keeps a member without
    a name from being added by every run. Load dates play no part, so a load can be
    repeated at any later time.
    """
    known = stored.select(*[F.col(c).alias(f"s_{c}") for c in PERFORMER_ATTRIBUTES])
    same = [delta[c].eqNullSafe(known[f"s_{c}"]) for c in PERFORMER_ATTRIBUTES]
    return delta.join(known, same, "left_anti")


def with_surrogate_key(dim: DataFrame, name: str, order_by: list[str]) -> DataFrame:
    """Number rows 1..n without gaps in a total order (ascending, nulls first).

    No single-task window: rows are range-partitioned and sorted on the order,
    each partition numbers its rows locally (``monotonically_increasing_id`` holds
    the partition index in its upper bits and the row index in the lower 33), and
    the sizes of earlier partitions are added as offsets. The offsets table has
    one row per partition, so broadcasting it is bounded. The numbered rows are
    checkpointed so that the sizes and the final rows see the very same range
    partitioning (range bounds come from sampling and could differ between two
    evaluations).
    """
    checkpoint_root(dim.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ordered = (dim.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.col("_pid").cast("bigint") * F.lit(1 << 33) + F.lit(1))).checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def one_row_per_key(dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Reduce a dimension to one row per non-null key: the smallest attribute tuple.

    Tuples compare column by column in the given order, nulls first, text in
    binary order (``min`` over a struct).
    """
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(*attributes)).alias("m"))
            .select(key, *[F.col(f"m.{a}").alias(a) for a in attributes]))
