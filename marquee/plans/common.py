"""Shared inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import records as R
from marquee.operators import snapshots as S
from marquee.session import stored_once
from marquee.sources.tables import read_input


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landing-lines input."""
    return read_input(spark, root, "landing_lines")


def line_records(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """Parsed landing lines: ``(source_file, line_no, loaded_at, rec)``."""
    return R.line_records(landing_lines(spark, root), keep_raw=keep_raw)


def snapshots(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Event snapshots over landing lines, narrowed to ``columns``."""
    return S.snapshot_rows(line_records(spark, root), columns)


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four silver tables over landing lines, parsed once.

    The typed records are stored once in the shared work folder, so queries that join
    or combine several silver tables read the columns they need instead of parsing
    every landing line once per table.
    """
    wide = stored_once(R.wide_silver(line_records(spark, root)), "silver-records")
    return {section: R.silver_from_wide(wide, section) for section in R.SECTIONS}


def silver(spark: SparkSession, root: str, section: str) -> DataFrame:
    """One silver table over landing lines."""
    return R.silver_table(line_records(spark, root), section)
