"""Command line: run a report job or write any query's result.

    python -m spawnlens annual-report --root /data/survey --year 2024 --out /reports
    python -m spawnlens backfill --root /data/survey --out /reports
    python -m spawnlens query live_summary --root /data/survey --out /reports/live_summary
"""

from __future__ import annotations

import argparse
import inspect

from spawnlens.config import DEFAULT_YEAR
from spawnlens.plans import jobs, runs
from spawnlens.session import build_session
from spawnlens.sources import writers


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(runs, inspect.isfunction) if f.__module__ == runs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spawnlens", description="Spawning survey reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("annual-report", help="back up the layers and write the year's report tables and CSV extract")
    report.add_argument("--root", required=True, help="folder holding the survey tables")
    report.add_argument("--year", type=int, default=DEFAULT_YEAR)
    report.add_argument("--out", required=True, help="output folder")
    report.add_argument("--stamp", default=None, help="run stamp YYYY-MM-DD_HHMM (default: now)")
    report.add_argument("--v1", action="store_true", help="older summing rules, no CSV extract")

    backfill = sub.add_parser("backfill", help="metadata and summaries for every survey year")
    backfill.add_argument("--root", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--stamp", default=None)

    query = sub.add_parser("query", help="write one query's result as Parquet")
    query.add_argument("name", choices=query_names())
    query.add_argument("--root", required=True)
    query.add_argument("--out", required=True)

    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "annual-report":
        stamp = args.stamp or writers.run_stamp()
        if args.v1:
            result = jobs.script_tool_annual_report_v1(spark, args.root, args.year, args.out, stamp)
        else:
            result = jobs.hosted_layer_annual_report(spark, args.root, args.year, args.out, stamp)
        result.show(truncate=False)
    elif args.command == "backfill":
        jobs.all_years_report_backfill(spark, args.root, args.out, args.stamp).orderBy("year", "output").show(100, truncate=False)
    else:
        getattr(runs, args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
