"""Command line for spark-submit: publish the reports or register the SQL views.

    python -m wardstats publish --tables /data/hosp --public /out/reports --private /out/private
    python -m wardstats views --tables /data/hosp --namespace analytics

``--tables`` is a folder with one ``<table>.parquet`` per raw table, or, with
``--csv``, a folder tree holding the tables as headed CSV files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wardstats.plans.publish import publish_reports
from wardstats.plans.views import parquet_relations, register_analytics_views
from wardstats.sources.csv_io import scan_dataset
from wardstats.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardstats")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build and write the eight report tables")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--csv", action="store_true", help="read the tables from a CSV tree")
    pub.add_argument("--public", required=True)
    pub.add_argument("--private", required=True)
    views = sub.add_parser("views", help="create or replace the nine SQL views")
    views.add_argument("--tables", required=True)
    views.add_argument("--namespace", default="analytics")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wardstats-{args.command}").getOrCreate()
    if args.command == "publish":
        tables = (scan_dataset(spark, args.tables, parse_times=True) if args.csv
                  else Tables(spark, args.tables))
        publish_reports(spark, tables, args.public, args.private).show(truncate=False)
    else:
        register_analytics_views(spark, parquet_relations(args.tables),
                                 args.namespace).show(truncate=False)


if __name__ == "__main__":
    main()
