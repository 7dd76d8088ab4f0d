"""Command line for running one job with spark-submit or ``python -m ridelake``.

    spark-submit --py-files ridelake.zip ridelake/cli.py yearly_refresh --tables s3://bucket/tables --output s3://bucket/out
    python -m ridelake market_share_report --tables /data/tables --result /data/out/share --format csv
    python -m ridelake stream_refresh --landing '/landing/*/*.parquet' --state /data/state --checkpoint /data/ck

Batch jobs read the tables under ``--tables``.  Jobs that publish files write
them under ``--output``; ``--result`` also stores the returned table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridelake.plans import analyses, approximate, ingest, models, movements, quality, rates, refresh, reports, routes, totals, travel, waits

JOB_MODULES = (
    reports, refresh, analyses, rates, movements, totals, travel, waits, routes, approximate, models, ingest, quality,
)


def batch_jobs() -> dict:
    """Public job functions of ``(spark, tables_dir, ...)`` by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "files_dir"]):
                jobs[name] = fn
    return jobs


def _parser(jobs: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs) + ["stream_refresh", "list"])
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs, or the trip files (publish_from_files)")
    parser.add_argument("--output", help="folder for published files")
    parser.add_argument("--year", type=int, help="year for yearly_refresh")
    parser.add_argument("--landed-lake", help="lake to refresh from instead of the tables (yearly_refresh)")
    parser.add_argument("--shards", type=int, help="files of the per-trip export (yearly_refresh)")
    parser.add_argument("--months", help="comma-separated yyyyMM list for trips_for_months")
    parser.add_argument("--result", help="store the returned table here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --result is given")
    parser.add_argument("--landing", help="glob of landed delivery files (stream_refresh)")
    parser.add_argument("--state", help="state folder (stream_refresh)")
    parser.add_argument("--checkpoint", help="checkpoint folder (stream_refresh)")
    parser.add_argument("--max-files-per-trigger", type=int)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run one job and print or store its result."""
    jobs = batch_jobs()
    args = _parser(jobs).parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    if args.job == "stream_refresh":
        from ridelake.streaming.incremental import run_incremental_refresh

        run_incremental_refresh(spark, args.landing, args.state, args.checkpoint, args.max_files_per_trigger)
        return 0
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.output and "output_dir" in params:
        kwargs["output_dir"] = args.output
    if args.output and "lake_dir" in params:
        kwargs["lake_dir"] = f"{args.output}/lake"
    if args.output and "ledger_dir" in params:
        kwargs["ledger_dir"] = f"{args.output}/ledger"
    for name in ("year", "landed_lake", "shards"):
        if getattr(args, name) is not None and name in params:
            kwargs[name] = getattr(args, name)
    if args.months is not None and "months" in params:
        kwargs["months"] = [m for m in args.months.split(",") if m]
    result = fn(spark, args.tables, **kwargs)
    if args.result:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.result)
        else:
            writer.parquet(args.result)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
