"""What is kept for later: dated versions of the event fact, and the archive of landing files."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import facts as FX
from marquee.operators import records as R
from marquee.operators.dimensions import ntz_literal
from marquee.plans import oracle
from marquee.plans.common import landing_lines, line_records
from marquee.session import run_folder, stored_once
from marquee.sources.tables import expire_versions, named_versions, read_input, table_path, write_version

VERSIONS = "fact_versions"

# ------------------------------------------------------------------ dated versions of the fact

#: Days on which the fact is built, and how many of its versions are kept.
RUN_DAYS = [date(2024 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(8, 15)]
KEPT = 3


def store_fact_version(fact: DataFrame, warehouse: str, day: date, keep: int = KEPT) -> None:
    """Store the fact as it stands on ``day`` and expire all but the newest ``keep`` days.

    Versions expire only when the new one is complete. See :func:`expire_versions` for those that earlier runs wrote.
    """
    path = table_path(warehouse, "gold", VERSIONS)
    write_version(fact, path, name=day.isoformat())
    expire_versions(fact.sparkSession, path, keep)


def fact_as_of(spark: SparkSession, warehouse: str, day: date) -> DataFrame:
    """The fact as it stood on ``day``; a day without a version, or whose version has expired, is an error."""
    folder = named_versions(spark, table_path(warehouse, "gold", VERSIONS)).get(day.isoformat())
    if folder is None:
        raise FileNotFoundError(f"no version of the fact of {day}")
    return spark.read.parquet(folder)


def fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """Seven monthly versions of the fact, of which three remain: rows and mean price per version and pull month.

    Records that arrive late raise a month's rows in later versions only.
    """
    records = stored_once(R.wide_silver(line_records(spark, root)), "silver-records")
    warehouse = run_folder(spark, "fact-versions")
    for day in RUN_DAYS:
        arrived = records.where(F.col("loaded_at") < ntz_literal(datetime(day.year, day.month, day.day)))
        silver = [R.silver_from_wide(arrived, s) for s in ("ticket_sales", "event_information", "artist_performer_details", "venue_details")]
        store_fact_version(FX.event_fact(FX.join_silver(*silver), datetime(day.year, day.month, day.day)), warehouse, day)
    stored = [fact_as_of(spark, warehouse, date.fromisoformat(name)).withColumn("version", F.lit(name).cast("date"))
              for name in named_versions(spark, table_path(warehouse, "gold", VERSIONS))]
    return (reduce(DataFrame.unionByName, stored)
            .groupBy("version", F.date_format("dim_date_event_pull", "yyyy-MM").alias("pull_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("min_price").alias("avg_min_price")))


FACT_VERSIONS_SQL = " UNION ALL ".join(f"""
SELECT DATE '{day}' AS version, strftime(dim_date_event_pull, '%Y-%m') AS pull_month, count(*) AS n_rows, avg(min_price) AS avg_min_price
FROM ({oracle.fact_sql(f"(SELECT * FROM landing_lines WHERE loaded_at < TIMESTAMP '{day} 00:00:00')")}) GROUP BY ALL""" for day in RUN_DAYS[-KEPT:])


# ------------------------------------------------------------------ archive of landing files

#: A whole number with a needless fraction, as numbers written with an exponent come out; texts match first and stay.
WHOLE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(\d)\.0(?=[,}\]])'


def landing_records(lines: DataFrame, arrays: DataFrame) -> DataFrame:
    """``(filename, loaded_at, position, record)`` of every landing record of both layouts.

    ``record`` is JSON text that is the same for equal records: without white space, keys
    in order, numbers by value. Numbers over ten million are an exception if only one of
    two copies writes them with an exponent.
    """
    single = R.line_records(lines).select("source_file", "loaded_at", F.col("line_no").alias("position"), "rec")
    listed = R.flatten_bronze(R.bronze_from_arrays(arrays)).select("source_file", "loaded_at", F.col("position").cast("long"), "rec")
    return single.unionByName(listed).select(
        F.col("source_file").alias("filename"), "loaded_at", "position",
        F.regexp_replace(F.to_json("rec"), WHOLE, "$1$2").alias("record"))


def archive_landing(lines: DataFrame, arrays: DataFrame, path: str) -> DataFrame:
    """Archive every landing record once, in compressed JSON Lines, and report each file's share.

    Of equal records the archive holds the one that was loaded first, then the one of the
    smallest path and place. An archive line has the record with its nulls, its file's whole
    path and its load time. Readers take the newest complete archive at ``path``, so an
    earlier one is replaced only when the new one is whole. Returns ``(filename, n_records, n_archived)``
    with a row for every file, empty ones too.
    """
    spark = lines.sparkSession
    records = stored_once(landing_records(lines, arrays), "landing-records")
    first = (records.groupBy("record").agg(F.min(F.struct("loaded_at", "filename", "position")).alias("first"))
             .select(F.col("first.filename").alias("source_file"), "first.loaded_at", F.parse_json("record").alias("record")))
    folder = write_version(first.hint("rebalance"), path, file_format="json", compression="gzip", ignoreNullFields="false")
    archived = (spark.read.schema("source_file string").json(folder).groupBy(F.col("source_file").alias("filename"))
                .agg(F.count(F.lit(1)).alias("n_archived")))
    files = lines.select(F.col("source_file").alias("filename")).unionByName(arrays.select("filename")).distinct()
    held = records.groupBy("filename").agg(F.count(F.lit(1)).alias("n_records"))
    return files.join(held, "filename", "left").join(archived, "filename", "left").select(
        "filename", F.coalesce("n_records", F.lit(0)).alias("n_records"), F.coalesce("n_archived", F.lit(0)).alias("n_archived"))


def landing_archive(spark: SparkSession, root: str) -> DataFrame:
    """Compact all landing files into one archive without copies; what each file contributed."""
    return archive_landing(landing_lines(spark, root), read_input(spark, root, "landing_arrays"), run_folder(spark, "landing-archive"))
