"""Command line: run one report or job of the catalog on a data folder.

    python -m rollcall list
    python -m rollcall timesheet /data/school --show 20
    python -m rollcall monthly_recap /data/school --out /reports/recap --format parquet

Reports are evaluated on the cluster; ``--show`` prints the first rows and ``--out`` writes
the whole result with Spark's writer, so nothing large passes through the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    from rollcall.plans import catalog

    names = sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
                   if f.__module__ == catalog.__name__ and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="rollcall", description="Run an attendance report or job.")
    parser.add_argument("report", help="report or job name, or 'list'")
    parser.add_argument("root", nargs="?", help="data folder holding the attendance tables")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the whole result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.report == "list":
        for n in names:
            doc = (getattr(catalog, n).__doc__ or "").strip().splitlines()
            print(f"{n:32s} {doc[0] if doc else ''}")
        return 0
    if args.report not in names or not args.root:
        parser.error("give a report name from 'list' and a data folder")
    spark = SparkSession.builder.appName(f"rollcall-{args.report}").getOrCreate()
    df = getattr(catalog, args.report)(spark, args.root)
    if args.out:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
