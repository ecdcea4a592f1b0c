"""Nightly increments of the event fact: only pull dates that new records touch are built again.

Layout below the warehouse folder, all Parquet:

* ``silver_batches/<table>/batch=<name>/version=<n>/pull_date=<day>``: silver rows as
  they were loaded. Loading a batch again adds a version, and the newest one counts.
* ``gold/fact_by_date``: the fact by pull date, where a run replaces the dates it built.

Nothing is overwritten, so a run that stops halfway changes nothing for readers and
can be started again.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import facts as FX
from marquee.operators import records as R
from marquee.session import checkpoint_root, stored_once
from marquee.sources.tables import complete_versions, read_dates, replace_dates, table_path, write_table

FACT = "fact_by_date"


def _batches(spark: SparkSession, warehouse: str, section: str, schema: StructType) -> DataFrame:
    """The silver rows of all batches, each in its newest complete version."""
    path = table_path(warehouse, "silver_batches", section)
    newest = {v.rpartition("/")[0]: v for v in complete_versions(spark, f"{path}/batch=*")}
    return spark.read.schema(schema).option("basePath", path).parquet(*newest.values())


def add_to_fact(lines: DataFrame, warehouse: str, batch: str, as_of: datetime) -> DataFrame:
    """Load a batch of landing lines and rebuild the fact of the pull dates it touches; returns these dates.

    ``batch`` names the load. Running it again under the same name replaces its rows; a date that
    only the replaced rows had is built anew when a load touches it next.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    wide = stored_once(R.wide_silver(R.line_records(lines)), "silver-records")
    new = {s: R.silver_from_wide(wide, s).withColumn("pull_date", F.to_date("date_event_pull")) for s in R.SECTIONS}
    for section, rows in new.items():
        write_table(rows.hint("rebalance", F.col("pull_date")), warehouse, "silver_batches", f"{section}/batch={batch}", ["pull_date"])
    touched = (reduce(DataFrame.unionAll, [rows.select("pull_date") for rows in new.values()])
               .where("pull_date is not null").distinct().checkpoint())
    # One row per calendar day at most, so the dates can travel and prune the scans.
    silver = {s: _batches(spark, warehouse, s, rows.schema).join(F.broadcast(touched), "pull_date", "left_semi").drop("pull_date")
              for s, rows in new.items()}
    fact = FX.event_fact(FX.join_silver(silver["ticket_sales"], silver["event_information"],
                                        silver["artist_performer_details"], silver["venue_details"]), as_of)
    replace_dates(fact.withColumn("pull_date", F.to_date("dim_date_event_pull")), touched, table_path(warehouse, "gold", FACT))
    return touched


def stored_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The fact as all runs so far left it, with its ``pull_date``."""
    fact = read_dates(spark, table_path(warehouse, "gold", FACT), FX.fact_schema(spark))
    if fact is None:
        raise FileNotFoundError(f"no fact in {warehouse}")
    return fact
