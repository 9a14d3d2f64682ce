"""Command line: list the jobs, or run one over a source folder.

    python -m hearthwatch list
    python -m hearthwatch run fact_telemetry_hourly /data/home-sensors --show 20
    python -m hearthwatch run top_postcodes /data/home-sensors --out /data/reports/top_postcodes
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hearthwatch.catalog import all_jobs, describe


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearthwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over a source folder")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name in jobs:
            print(f"{name:36s} {describe(name)}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = SparkSession.builder.appName(f"hearthwatch-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
