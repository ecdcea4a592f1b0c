"""Command line: run the nightly refresh or one of its layers against a warehouse folder.

    python -m marquee nightly --input /data/listings --warehouse s3://bucket/warehouse --as-of 2025-01-15
    python -m marquee silver --warehouse s3://bucket/warehouse

``--input`` is a folder holding ``landing_lines.parquet``, ``landing_arrays.parquet``
and, optionally, ``performer_roster.parquet`` (a performer dimension carried over
from an earlier system, used only when the warehouse has none yet). ``--landing``
loads JSON landing files instead:

    python -m marquee nightly --landing /data/landing --warehouse s3://bucket/warehouse
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from marquee.operators import records as R
from marquee.plans import jobs
from marquee.session import build_session
from marquee.sources.landing_files import load_raw
from marquee.sources.tables import read_input, try_read


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen step."""
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("step", choices=["nightly", "bronze", "silver", "gold", "audit"])
    parser.add_argument("--input", help="folder with the landing tables (nightly, bronze)")
    parser.add_argument("--landing", help="landing files to load instead of --input, as the extract job writes them")
    parser.add_argument("--layout", default="lines", choices=["lines", "array"], help="layout of the --landing files")
    parser.add_argument("--warehouse", required=True, help="folder of the bronze, silver and gold layers")
    parser.add_argument("--as-of", default=None, help="run time, e.g. 2025-01-15 in UTC (default: now)")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    as_of = datetime.fromisoformat(args.as_of) if args.as_of else datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    if args.step in ("nightly", "bronze") and not (args.input or args.landing):
        parser.error("--input or --landing is required for this step")
    lines = read_input(spark, args.input, "landing_lines") if args.input else None
    arrays = read_input(spark, args.input, "landing_arrays") if args.input else None
    roster = try_read(spark, f"{args.input}/performer_roster.parquet") if args.input else None

    if args.landing and args.step in ("nightly", "bronze"):
        bronze = load_raw(spark, args.landing, args.layout, as_of)
    elif args.step in ("nightly", "bronze"):
        bronze = R.bronze(lines, arrays)

    if args.step == "nightly":
        jobs.refresh_all(bronze, args.warehouse, as_of, roster)
        jobs.gold_report(spark, args.warehouse).show(truncate=False)
    elif args.step == "bronze":
        jobs.bronze_report(jobs.store_bronze(bronze, args.warehouse)).show(truncate=False)
    elif args.step == "silver":
        jobs.refresh_silver(spark, args.warehouse).show(truncate=False)
    elif args.step == "gold":
        jobs.refresh_gold(spark, args.warehouse, as_of, roster).show(truncate=False)
    else:
        jobs.audit_silver(spark, args.warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
