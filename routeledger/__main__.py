"""Command line.

``python -m routeledger consolidate --source DIR --output DIR`` stores the current
trip table by month (undated rows set aside), with ``--exports DIR`` in place of
``--source`` from a folder of daily export CSV files;
``python -m routeledger run --source DIR --output DIR --month YYYY-MM [--stored-trips]``
runs the monthly plan/fact, completion and damage reports in order. Either exits
with status 1 (after logging the error) if a step fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

log = logging.getLogger("routeledger")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="routeledger")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the monthly reports")
    run.add_argument("--source", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="folder the reports are written to")
    run.add_argument("--month", required=True, help="report month, YYYY-MM or MM_YYYY")
    run.add_argument("--stored-trips", action="store_true",
                     help="read current trips from the stored table under --output instead of the raw exports")
    cons = sub.add_parser("consolidate", help="store the current trip table by month")
    given = cons.add_mutually_exclusive_group(required=True)
    given.add_argument("--source", help="folder holding the input tables")
    given.add_argument("--exports", help="folder of daily export CSV files")
    cons.add_argument("--output", required=True, help="folder the tables are written to")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        from pyspark.sql import SparkSession

        from routeledger.plans import jobs

        spark = SparkSession.builder.appName(f"routeledger-{args.command}").getOrCreate()
        if args.command == "consolidate":
            jobs.consolidate_exports_job(spark, args.source, jobs.Layout(args.output), args.exports)
        else:
            jobs.monthly_reporting_run(spark, args.source, args.output, args.month, args.stored_trips)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished", args.command)
    return 0


if __name__ == "__main__":
    sys.exit(main())
