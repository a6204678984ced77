"""Run one job from the command line.

    python -m cardpulse JOB DATA_DIR [OUTPUT_DIR] [--master local[8]]

Without OUTPUT_DIR the first rows are printed; with it the result is written
there as Parquet. With ``--month-table`` analytics read only the months they need from
the table that ``ingest_transactions`` stored. ``python -m cardpulse --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from cardpulse.plans import jobs
from cardpulse.session import build_session

SUFFIX = "_job"


def available_jobs() -> dict:
    return {
        name[: -len(SUFFIX)]: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if name.endswith(SUFFIX) and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--month-table", help="read transactions from this ingested table instead of the raw feed")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(app_name=f"cardpulse-{args.job}", master=args.master)
    if args.month_table:
        spark.conf.set(jobs.MONTH_TABLE, args.month_table)
    result = registry[args.job](spark, args.data_dir)
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
