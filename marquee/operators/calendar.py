"""The calendar dimension: one row per day from a start date up to, not including, an end date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar range of the gold layer: the first day is included, the last excluded.
CALENDAR_START = date(1900, 1, 1)
CALENDAR_END = date(2100, 12, 31)


def date_spine(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Gap-free ``(day_offset, date)`` rows; ``range`` numbers them, so no window is needed."""
    n_days = (end - start).days
    return spark.range(n_days).select(
        F.col("id").alias("day_offset"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Sixteen day, month, quarter and year columns per calendar day.

    ``date_sk`` is the day offset plus 10 followed by ``yyyyMMdd``; the day of
    week counts from Sunday = 0.
    """
    d = F.col("date")
    quarter_start = F.trunc(d, "quarter")
    return date_spine(spark, start, end).select(
        F.concat((F.col("day_offset") + 10).cast("string"), F.date_format(d, "yyyyMMdd")).alias("date_sk"),
        d,
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_abv"),
        (F.dayofweek(d) - 1).cast("bigint").alias("day_of_week"),
        F.month(d).cast("bigint").alias("month_num"),
        F.date_format(d, "yyyyMM").alias("month_id"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abv"),
        F.trunc(d, "month").alias("first_day_month"),
        F.last_day(d).alias("last_day_month"),
        F.quarter(d).cast("bigint").alias("quarter_num"),
        F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_id"),
        quarter_start.alias("first_day_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_quarter"),
        F.year(d).cast("bigint").alias("year"),
    )
