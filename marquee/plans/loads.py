"""Load jobs and landing-data audits as queries.

Jobs that store tables run in a fresh warehouse folder inside the session's
shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import quality as Q
from marquee.operators import records as R
from marquee.plans import DEFAULT_AS_OF
from marquee.plans import jobs
from marquee.plans.common import landing_lines, line_records
from marquee.session import run_folder
from marquee.sources.tables import read_input, read_table, write_table


def _inputs(spark: SparkSession, root: str):
    return landing_lines(spark, root), read_input(spark, root, "landing_arrays")


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Load both landing layouts unchanged into bronze; returns the stored table."""
    lines, arrays = _inputs(spark, root)
    return jobs.load_bronze(lines, arrays, run_folder(spark, "bronze-load"))


def bronze_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per landing record with lineage, from both layouts."""
    lines, arrays = _inputs(spark, root)
    flat = R.flatten_bronze(R.bronze(lines, arrays))
    return flat.select(
        "source_file", "loaded_at", F.col("position").cast("int"),
        *[c.alias(n) for c, n in zip(R.event_key_text(), ["id_event", "date_event_pull"])])


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landing records per file; an empty array file reports 0."""
    lines, arrays = _inputs(spark, root)
    return Q.record_counts(R.bronze(lines, arrays))


def landing_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Load job: replace bronze with both layouts and report each file's contribution."""
    lines, arrays = _inputs(spark, root)
    stored = jobs.load_bronze(lines, arrays, run_folder(spark, "landing-to-bronze"))
    return jobs.bronze_report(stored)


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Transform job: bronze (both layouts) to the four silver tables, with their sizes."""
    lines, arrays = _inputs(spark, root)
    warehouse = run_folder(spark, "refresh-silver")
    jobs.load_bronze(lines, arrays, warehouse)
    return jobs.refresh_silver(spark, warehouse)


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Transform job: silver to dimensions, calendar and fact (first run), with their sizes."""
    lines, arrays = _inputs(spark, root)
    warehouse = run_folder(spark, "refresh-gold")
    jobs.load_bronze(lines, arrays, warehouse)
    jobs.refresh_silver(spark, warehouse)
    return jobs.refresh_gold(spark, warehouse, DEFAULT_AS_OF)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole nightly run; the previous performer dimension is the roster table."""
    lines, arrays = _inputs(spark, root)
    roster = read_input(spark, root, "performer_roster")
    return jobs.nightly_refresh(spark, lines, arrays, run_folder(spark, "nightly"), DEFAULT_AS_OF, roster)


def dim_performer_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly refresh twice on one warehouse; the performer dimension must not change."""
    lines, arrays = _inputs(spark, root)
    roster = read_input(spark, root, "performer_roster")
    warehouse = run_folder(spark, "nightly-rerun")
    jobs.nightly_refresh(spark, lines, arrays, warehouse, DEFAULT_AS_OF, roster)
    jobs.nightly_refresh(spark, lines, arrays, warehouse, DEFAULT_AS_OF, roster)
    return read_table(spark, warehouse, "gold", "dim_performer")


def dim_performer_append(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only performer load over the roster as the stored dimension."""
    roster = read_input(spark, root, "performer_roster")
    performers = R.silver_performers(line_records(spark, root))
    return jobs.load_performers(spark, run_folder(spark, "performer-append"), performers, DEFAULT_AS_OF, roster)


def table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write silver events twice by full refresh and read back one copy."""
    events = R.silver_events(line_records(spark, root))
    warehouse = run_folder(spark, "table-refresh")
    write_table(events, warehouse, "silver", "event_information")
    write_table(events, warehouse, "silver", "event_information")
    return read_table(spark, warehouse, "silver", "event_information")


def landing_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines failing a not-null rule, set aside with their reasons."""
    return jobs.quarantine_landing(landing_lines(spark, root), run_folder(spark, "quarantine"))


def not_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the three declared not-null rules over silver rows, in one pass."""
    recs = line_records(spark, root)
    return Q.not_null_counts(recs.select(*Q.rule_columns()))


def duplicate_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event snapshots delivered more than once, with file counts and whether copies are identical."""
    return Q.duplicate_records(line_records(spark, root, keep_raw=True))


def performer_slot_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines whose performers beyond the second slot are dropped by silver."""
    return Q.slot_overflow(line_records(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pull date: landing rows, rows loaded more than 48 hours late, largest lag."""
    return Q.late_arrivals(line_records(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of landing files holding the same set of records."""
    return Q.redelivered_files(landing_lines(spark, root))


def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Venue and performer names that differ only in case or white space."""
    return Q.name_variants(line_records(spark, root))
