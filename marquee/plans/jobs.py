"""Batch jobs of the nightly refresh: landing to bronze, bronze to silver, silver to gold.

Each job reads the previous layer from storage and fully replaces its own
tables, so a job can be rerun after a failure and gives the same result. The
one exception is the performer dimension, an insert-only table: a load appends
the new members and a rerun of the same load appends nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marquee.functions import json as J
from marquee.operators import calendar as C
from marquee.operators import dimensions as D
from marquee.operators import facts as FX
from marquee.operators import quality as Q
from marquee.operators import records as R
from marquee.session import checkpoint_root, stored_once
from marquee.sources import schemas
from marquee.sources.tables import (
    UNSHREDDED, append_table, read_bucketed, read_dates, read_or_empty, read_table, replace_dates, session_conf,
    table_path, try_read_table, write_table, write_version,
)

BRONZE_TABLE = "landing"
FACT = "fact_event_details"
SILVER_TABLES = ["event_information", "venue_details", "ticket_sales", "artist_performer_details"]
GOLD_TABLES = ["dim_currency", "dim_event_type", "dim_event_status", "dim_event_genre", "dim_venue",
               "dim_performer", "dim_date", "fact_event_details"]

# Independent tables of one layer are written this many at a time; small
# dimension jobs then overlap with the fact instead of waiting behind it.
WRITE_CONCURRENCY = 4


def write_tables(tables: dict[str, DataFrame], warehouse: str, layer: str, *also, write=write_table) -> None:
    """Full-refresh several independent tables of one layer, a few Spark jobs at a time.

    ``also`` holds further independent steps (callables) run in the same pool.
    The first failure is raised after the running writes finish.
    """
    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        futures = [pool.submit(write, df, warehouse, layer, name) for name, df in tables.items()]
        futures += [pool.submit(step) for step in also]
        for f in futures:
            f.result()


# ------------------------------------------------------------------ bronze

def load_bronze(lines: DataFrame | None, arrays: DataFrame | None, warehouse: str) -> DataFrame:
    """Replace the bronze table with every landing value of both layouts.

    Malformed JSON fails the write, and the table stays as it was. Returns the stored table.
    """
    return store_bronze(R.bronze(lines, arrays), warehouse)


def store_bronze(bronze: DataFrame, warehouse: str) -> DataFrame:
    """Replace the bronze table with ``(raw_data, filename, loaded_at)`` rows; returns the stored table."""
    with session_conf(bronze.sparkSession, *UNSHREDDED):
        write_table(bronze, warehouse, "bronze", BRONZE_TABLE)
    return read_table(bronze.sparkSession, warehouse, "bronze", BRONZE_TABLE)


def bronze_report(bronze: DataFrame) -> DataFrame:
    """Per file: first load time, bronze values and landing records it holds."""
    n = F.coalesce(F.array_size(J.array_at("raw_data", "$")), F.lit(1))
    return bronze.groupBy("filename").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_values"),
        F.sum(n).cast("bigint").alias("n_records"),
    )


def load_new_files(lines: DataFrame | None, arrays: DataFrame | None, warehouse: str) -> DataFrame:
    """Append the bronze values of files not yet in bronze; files already loaded are skipped.

    The stored table is its own record of loaded files (its ``filename``
    column), and a load becomes visible as a whole, so one that stops halfway cannot
    make a file look loaded when it is not. Rerunning with no new files adds no rows.
    """
    incoming = R.bronze(lines, arrays)
    spark = incoming.sparkSession
    stored = try_read_table(spark, warehouse, "bronze", BRONZE_TABLE)
    if stored is not None:
        seen = stored.select("filename").distinct()
        incoming = incoming.join(seen, "filename", "left_anti")
    with session_conf(spark, *UNSHREDDED):
        append_table(incoming.select("raw_data", "filename", "loaded_at"), warehouse, "bronze", BRONZE_TABLE)
    return read_table(spark, warehouse, "bronze", BRONZE_TABLE)


# ------------------------------------------------------------------ silver

def write_silver(df: DataFrame, warehouse: str, layer: str, name: str) -> None:
    """Store a silver table in buckets of the keys it is joined on."""
    write_version(df, table_path(warehouse, layer, name), bucket_by=FX.JOIN_KEYS,
                  buckets=int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def build_silver(spark: SparkSession, warehouse: str) -> None:
    """Flatten bronze once and fully refresh the four silver tables.

    The typed records are stored once for the four writes, so bronze is parsed
    and cast once. A value that does not convert fails the job before any
    silver table is replaced by data of this run.
    """
    wide = stored_once(R.wide_silver(R.flatten_bronze(read_table(spark, warehouse, "bronze", BRONZE_TABLE))), "silver")
    write_tables({section: R.silver_from_wide(wide, section) for section in SILVER_TABLES}, warehouse, "silver", write=write_silver)


def refresh_silver(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh the silver tables (:func:`build_silver`) and report their sizes."""
    build_silver(spark, warehouse)
    return silver_report(spark, warehouse)


def silver_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and rows without an id in each stored silver table."""
    parts = []
    for name in SILVER_TABLES:
        t = read_table(spark, warehouse, "silver", name)
        parts.append(t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                           F.count_if(F.col("id_event").isNull()).alias("n_null_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ gold

def load_performers(spark: SparkSession, warehouse: str, performers: DataFrame, as_of: datetime,
                    seed: DataFrame | None = None) -> DataFrame:
    """Insert-only load of the performer dimension.

    The stored dimension is read (an absent table counts as empty, or as
    ``seed`` -- a dimension carried over from an earlier system -- which is
    stored first). New candidates are appended; stored rows are never rewritten.
    """
    columns = schemas.DIM_PERFORMER.fieldNames()
    if seed is not None and try_read_table(spark, warehouse, "gold", "dim_performer") is None:
        write_table(D.with_performer_key(seed).select(*columns), warehouse, "gold", "dim_performer")
    stored = read_or_empty(spark, warehouse, "gold", "dim_performer", schemas.DIM_PERFORMER)
    delta = D.dim_performer_delta(performers, stored, as_of)
    new_rows = D.members_to_append(delta, stored).select(*columns)
    checkpoint_root(spark)
    new_rows = new_rows.checkpoint()
    append_table(new_rows, warehouse, "gold", "dim_performer")
    return read_table(spark, warehouse, "gold", "dim_performer")


def build_gold(spark: SparkSession, warehouse: str, as_of: datetime, performer_seed: DataFrame | None = None) -> None:
    """Build the dimensions, the calendar and the fact from stored silver.

    The three event dimensions share one scan: they are built from the distinct
    combinations of their attributes.
    """
    silver = {n: read_bucketed(spark, warehouse, "silver", n, FX.JOIN_KEYS) for n in SILVER_TABLES}
    events, venues = silver["event_information"], silver["venue_details"]
    tickets, performers = silver["ticket_sales"], silver["artist_performer_details"]
    kinds = stored_once(events.select("event_type", "event_status", "event_genre", "event_subgenre").distinct(), "event-kinds")
    tables = {
        "dim_currency": D.dim_currency(tickets, as_of),
        "dim_event_type": D.dim_event_type(kinds, as_of),
        "dim_event_status": D.dim_event_status(kinds, as_of),
        "dim_event_genre": D.dim_event_genre(kinds, as_of),
        "dim_venue": D.dim_venue(venues, as_of),
        "dim_date": C.dim_date(spark),
    }
    fact = FX.event_fact(FX.join_silver(tickets, events, performers, venues), as_of)
    write_tables(tables, warehouse, "gold", lambda: write_fact(fact, warehouse),
                 lambda: load_performers(spark, warehouse, performers, as_of, performer_seed))


def refresh_gold(spark: SparkSession, warehouse: str, as_of: datetime,
                 performer_seed: DataFrame | None = None) -> DataFrame:
    """Refresh the gold tables (:func:`build_gold`) and report their sizes."""
    build_gold(spark, warehouse, as_of, performer_seed)
    return gold_report(spark, warehouse)


def write_fact(fact: DataFrame, warehouse: str) -> None:
    """Store the fact by pull date, so that reading some days reads their folders only."""
    dated = fact.withColumn("pull_date", F.to_date("dim_date_event_pull")).hint("rebalance", F.col("pull_date"))
    write_table(dated, warehouse, "gold", FACT, ["pull_date"])


def stored_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The fact as the last refresh stored it; filters on its ``pull_date`` choose the folders that are read."""
    schema = StructType([*FX.fact_schema(spark), StructField("pull_date", DateType())])
    return read_table(spark, warehouse, "gold", FACT, schema)


def gold_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows in each stored gold table."""
    parts = [(stored_fact(spark, warehouse) if n == FACT else read_table(spark, warehouse, "gold", n)).agg(
        F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n in GOLD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_silver(spark: SparkSession, warehouse: str) -> DataFrame:
    """Not-null audit of stored silver, written to the audit layer."""
    ev = read_table(spark, warehouse, "silver", "event_information")
    ve = read_table(spark, warehouse, "silver", "venue_details")
    counts = Q.null_counts(ev, ["event_name", "event_date"]).unionByName(Q.null_counts(ve, ["venue_name"]))
    write_table(counts, warehouse, "audit", "not_null")
    return read_table(spark, warehouse, "audit", "not_null")


def nightly_refresh(spark: SparkSession, lines: DataFrame | None, arrays: DataFrame | None,
                    warehouse: str, as_of: datetime, performer_seed: DataFrame | None = None) -> DataFrame:
    """The whole refresh from landing tables; see :func:`refresh_all`."""
    return refresh_all(R.bronze(lines, arrays), warehouse, as_of, performer_seed)


def refresh_all(bronze: DataFrame, warehouse: str, as_of: datetime, performer_seed: DataFrame | None = None) -> DataFrame:
    """Load bronze, refresh silver, refresh gold, audit; returns the stored fact.

    Layers run strictly in order; an exception in one stops the run before the
    next layer is written.
    """
    spark = bronze.sparkSession
    store_bronze(bronze, warehouse)
    build_silver(spark, warehouse)
    build_gold(spark, warehouse, as_of, performer_seed)
    audit_silver(spark, warehouse)
    return stored_fact(spark, warehouse).drop("pull_date")


# ------------------------------------------------------------------ quarantine

def quarantine_landing(lines: DataFrame, warehouse: str) -> DataFrame:
    """Validate landing lines against the not-null rules.

    Failing lines go to ``quarantine.landing_lines`` with their reasons, passing
    lines become the silver tables, and per-rule counts go to
    ``audit.quarantine_rules``. Valid plus quarantined lines are all lines.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    valid, bad = Q.split_valid(R.line_records(lines).checkpoint())
    quarantined = bad.select("source_file", "line_no", *R.event_key_text(), "reasons").select(
        "source_file", "line_no", F.col("key_id").alias("id_event"),
        F.col("key_pull").alias("date_event_pull"), "reasons")
    write_table(quarantined, warehouse, "quarantine", "landing_lines")
    write_tables({section: R.silver_table(valid, section) for section in SILVER_TABLES}, warehouse, "silver")
    stored = read_table(spark, warehouse, "quarantine", "landing_lines")
    rules = spark.createDataFrame([(name,) for name, *_ in Q.NOT_NULL_RULES], "rule string")
    failed = stored.select(F.explode("reasons").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    counts = rules.join(failed, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).alias("n_rows"))
    write_table(counts, warehouse, "audit", "quarantine_rules")
    return stored


# ------------------------------------------------------------------ current snapshots

CURRENT_COLUMNS = ["id_event", "date_event_pull", "event_name", "event_status", "venue_name", "min_price",
                   "source_file", "line_no", "loaded_at"]


def _current_rows(lines: DataFrame) -> DataFrame:
    """A batch reduced to one row per event key, with the key text and partition date."""
    from marquee.operators import snapshots as S

    return S.snapshot_rows(R.line_records(lines), ["key_id", "key_pull", "pull_date", *CURRENT_COLUMNS])


def merge_current(lines: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of landing lines into the current-snapshot table at ``path``; returns the stored table.

    Only the pull dates that the batch touches are read, merged (the row with the greater
    ``(loaded_at, source_file, line_no)`` wins per key) and replaced. The merged dates become
    visible together when all are written, so a merge that stops halfway loses nothing.
    Merging the same batch twice changes nothing.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    batch = _current_rows(lines).checkpoint()
    stored = read_dates(spark, path, batch.schema)
    touched = batch.select("pull_date").distinct()
    merged = batch
    if stored is not None:
        merged = stored.select(*batch.columns).join(touched, "pull_date", "left_semi").unionByName(batch)
    order = ["loaded_at", "source_file", "line_no"]
    payload = [c for c in CURRENT_COLUMNS if c not in order]
    best = (merged.groupBy("key_id", "key_pull")
            .agg(F.max(F.struct(*order, "pull_date", *payload)).alias("s"))
            .select("key_id", "key_pull", "s.*")
            .select("key_id", "key_pull", "pull_date", *CURRENT_COLUMNS))
    replace_dates(best, touched, path)
    return read_dates(spark, path, batch.schema)
