"""Run one job over a folder of tables and write its result.

    spark-submit -m quotebook daily_top_movers /data/market /data/out/top_movers --format parquet
    python -m quotebook --list

The job names are the functions of ``quotebook.plans.jobs``. The result is
written by Spark's distributed writers (Parquet by default, or JSON records
with a field list), never collected on the driver.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quotebook.plans import jobs
from quotebook.sinks.json_results import write_json_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quotebook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"quotebook-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.format == "json":
        write_json_table(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
