"""Run one job from the command line.

    spark-submit bazaar/cli.py order_facts /data/bronze --output /data/exports/order_facts
    spark-submit bazaar/cli.py ingest_all /data/landing
    spark-submit bazaar/cli.py ingest_csv /data/exports --table order_items
    spark-submit bazaar/cli.py load_csv_exports '/data/exports/items-*.csv' --table order_items --output /data/typed/order_items

The job name is any public job of :mod:`bazaar.jobs` (warehouse, ingest,
quality, reports, streams). Without ``--output`` the first rows are shown;
with it, the result is written as Parquet to that folder, which must not exist yet.
``load_csv_exports`` writes each load to a new folder inside its output.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from bazaar.jobs import ingest, quality, reports, streams, warehouse
from bazaar.sources.schemas import TABLE_NAMES

JOB_MODULES = (warehouse, ingest, quality, reports, streams)


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    jobs["load_csv_exports"] = ingest.load_csv_exports
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run a marketplace data job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder with bronze_<table>.parquet / landing_lines.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--table", help="table to load, for ingest_table and ingest_csv")
    args = parser.parse_args(argv)
    options = {"table": args.table} if args.table else {}
    if not set(options) <= set(inspect.signature(jobs[args.job]).parameters):
        parser.error(f"{args.job} takes no --table")
    if args.job == "load_csv_exports":
        if not (args.table and args.output):
            parser.error("load_csv_exports needs --table and --output")
        if args.table not in TABLE_NAMES:
            parser.error(f"unknown table {args.table}")
        options["output"] = args.output

    spark = SparkSession.builder.appName(f"bazaar-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **options)
    if args.output and "output" not in options:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
