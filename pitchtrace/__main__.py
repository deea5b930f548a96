"""Run one report from the command line.

    python -m pitchtrace most_intense_5_minutes /data/tables --out /data/reports/most_intense
    python -m pitchtrace --list

Without ``--out`` the first rows are printed. The session is created with
the recommended settings; pass ``--master`` for a local run, or submit with
``spark-submit`` so the cluster's own settings (``spark.checkpoint.dir``
included) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitchtrace.plans import jobs


def reports() -> dict:
    """Report name -> job, for every public job taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pitchtrace", description="Run a pitchtrace report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    available = reports()
    if args.list:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in available or not args.tables_dir:
        parser.error("give a report name from --list and the tables folder")

    from pitchtrace.session import build_session
    spark = build_session(app_name=f"pitchtrace-{args.report}", master=args.master)
    result = available[args.report](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
