"""Run the nightly warehouse refresh from the command line.

    spark-submit dimloom/__main__.py refresh --sources /data/hr --database hr_dw --root /warehouse/hr
    python -m dimloom refresh --sources /data/hr --database hr_dw --root /warehouse/hr --run-date 2024-07-05

``--sources`` is a folder of ``<name>.parquet`` sources; omit it to read the
ten sources from the session catalog by name. The audit of rows read and
stored is printed at the end.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from dimloom.jobs.sources import fact_key_filters, source_filters
from dimloom.plans.refresh import refresh_warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimloom")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="read the sources, build and load the warehouse")
    refresh.add_argument("--sources", default=None, help="folder of <name>.parquet sources (default: catalog)")
    refresh.add_argument("--database", required=True, help="target namespace")
    refresh.add_argument("--root", required=True, help="shared folder for the target tables' files")
    refresh.add_argument("--run-date", default=dt.date.today().isoformat(), help="yyyy-MM-dd (trailing filters; default: today)")
    refresh.add_argument("--no-filters", action="store_true", help="read whole sources")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("dimloom-refresh").getOrCreate()
    run_date = dt.date.fromisoformat(args.run_date)
    filters = None if args.no_filters else source_filters(run_date)
    bounds = None if args.no_filters else fact_key_filters(run_date)
    audit = refresh_warehouse(spark, args.sources, args.database, args.root, filters=filters, fact_key_filters=bounds)
    audit.show(50, truncate=False)


if __name__ == "__main__":
    main()
