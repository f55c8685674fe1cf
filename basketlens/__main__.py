"""Command line of the shop's warehouse and reports.

    python -m basketlens list                                     every job, one line each
    python -m basketlens run JOB DATA_DIR                         a job over the tables of a folder
    python -m basketlens build EVENTS_DIR ITEMS_CSV --warehouse W the fact table from landed CSV files
    python -m basketlens ingest EVENTS_DIR --warehouse W          add event files that landed since the last call
    python -m basketlens report JOB TABLE --warehouse W           a job over a table of the warehouse
    python -m basketlens sql QUERY --warehouse W                  SQL over the tables of the warehouse
    python -m basketlens stale --warehouse W                      folders of table versions that can be removed

``--show N`` prints the first N result rows (20 unless given); ``--output PATH``
writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import build_session, checkpoint_root


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="basketlens", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    commands = top.add_subparsers(dest="command", required=True)
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    shared.add_argument("--output", help="write the result as Parquet to this folder")
    shared.add_argument("--master", help="Spark master, when not set by spark-submit")
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="folder of the warehouse's tables")
    stored.add_argument("--database", default="shop", help="its name in the catalog")

    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", parents=[shared], help="run one job over a data folder")
    run.add_argument("name")
    run.add_argument("data_dir")
    build = commands.add_parser("build", parents=[shared, stored], help="build the fact table from CSV files")
    build.add_argument("events_dir")
    build.add_argument("items_csv")
    ingest = commands.add_parser("ingest", parents=[shared, stored], help="add newly landed CSV event files")
    ingest.add_argument("events_dir")
    report = commands.add_parser("report", parents=[shared, stored], help="run one job over a stored table")
    report.add_argument("name")
    report.add_argument("table")
    sql = commands.add_parser("sql", parents=[shared, stored], help="run SQL over the stored tables")
    sql.add_argument("query")
    stale = commands.add_parser("stale", parents=[stored], help="list table versions that can be removed")
    stale.add_argument("--hours", type=float, default=24, help="only those replaced this long ago")
    stale.add_argument("--master", help="Spark master, when not set by spark-submit")
    return top


def result(spark: SparkSession, args: argparse.Namespace, jobs: dict) -> DataFrame | None:
    """Run the command; its rows, if it has any to show."""
    if args.command == "run":
        return jobs[args.name](spark, args.data_dir)

    from basketlens.plans.inputs import TABLE_PREFIX
    from basketlens.plans.warehouse import build_warehouse_from_files
    from basketlens.sources.csv_files import read_event_csv_stream
    from basketlens.sources.tables import Warehouse
    from basketlens.streaming.ingest import ingest_event_files

    wh = Warehouse(spark, args.warehouse, args.database)
    if args.command == "build":
        return build_warehouse_from_files(spark, args.events_dir, args.items_csv, wh)
    if args.command == "ingest":
        lines = read_event_csv_stream(spark, args.events_dir)
        return ingest_event_files(lines, wh, f"{checkpoint_root(spark)}/{args.database}/ingest")
    if args.command == "report":
        wh.table(args.table)
        return jobs[args.name](spark, f"{TABLE_PREFIX}{wh.qualified(args.table)}")
    if args.command == "sql":
        wh.attach_all()
        spark.catalog.setCurrentDatabase(wh.database)
        return spark.sql(args.query)
    print(*wh.stale_versions(args.hours), sep="\n")
    return None


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)

    from basketlens.plans.jobs import all_jobs

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if getattr(args, "name", None) not in {None, *jobs}:
        print(f"unknown job {args.name!r}; see 'python -m basketlens list'", file=sys.stderr)
        return 2
    rows = result(build_session(args.master), args, jobs)
    if rows is not None and args.output:
        rows.write.mode("overwrite").parquet(args.output)
    if rows is not None and args.show:
        rows.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
