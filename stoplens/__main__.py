"""Run one job from the command line.

    python -m stoplens <job> <tables_dir> [--set NAME=VALUE ...] [--show N] [--output PATH]
    python -m stoplens --list

`--set` gives a job's own options, such as the report to run or the folder to
publish to. The job's result is shown (first N rows) or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    from stoplens import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stoplens", description="Run a traffic-stop analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. yearly_stops_by_country")
    parser.add_argument("tables_dir", nargs="?", help="folder holding stop_ledger.parquet and the other tables, or the CSV log to load")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job, e.g. name=top_drug_vehicles")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    if args.list:
        from stoplens import jobs

        width = max(len(name) for name in _job_names())
        for name in _job_names():
            summary = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {summary[0] if summary else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job name and a tables folder, or --list")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from stoplens import jobs

    options = dict(option.split("=", 1) for option in args.set if "=" in option)
    unknown = set(options) - set(list(inspect.signature(getattr(jobs, args.job)).parameters)[2:])
    if unknown or len(options) < len(args.set):
        parser.error(f"{args.job} doesn't take all of {args.set}")

    spark = SparkSession.builder.appName(f"stoplens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
