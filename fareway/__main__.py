"""Run one job from the command line.

    python -m fareway JOB TABLES_ROOT [--start DATE] [--end DATE] [--out PATH] [--show N]
    python -m fareway --list

``TABLES_ROOT`` is the folder holding the input tables (``taxi_trips.parquet``,
``extract_lines.parquet``, ``community_areas.parquet``, ``company_spellings.parquet``).
``--start`` and ``--end`` (YYYY-MM-DD, end exclusive) set the span of jobs that take one.
With ``--out`` the job's result is written to that new path as Parquet; with ``--show`` its
first rows are printed. Submit it with ``spark-submit -m fareway`` or run it where
``pyspark`` can start a session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fareway.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareway", description="Run one fareway job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. trips_per_month")
    parser.add_argument("tables_root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day of the span, for jobs that take one")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="day after the span's last, for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet (a new path)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:38s} {doc}")
        return 0
    if args.job not in registry or not args.tables_root:
        parser.error(f"unknown job {args.job!r} or missing tables_root; see --list")
    span = {name: day for name, day in (("start", args.start), ("end", args.end)) if day}
    if not span.keys() <= inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no span")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fareway-{args.job}").getOrCreate()
    # Started from here, a job that checks its data ends as failed when a check fails.
    strict = {"raise_on_failure": True} if "raise_on_failure" in inspect.signature(registry[args.job]).parameters else {}
    result = registry[args.job](spark, args.tables_root, **span, **strict)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
