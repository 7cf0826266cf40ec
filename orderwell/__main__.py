"""Command line: run the daily gated load once.

    python -m orderwell daily --feed /exports/2026-07-01/ --format csv \\
        --warehouse /data/warehouse --store /warehouse/order_store --history /warehouse/order_history \\
        --ledger /warehouse/pipeline_runs --run-id <uuid> --at 2026-07-01T06:00:00Z

The job's tables are kept in the ``--warehouse`` folder, where the next run finds
them. Existing tables are only read, by the first run; later ones ignore them. The
run's ledger row is printed, and the exit code is 1 unless the run succeeded.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from pyspark.sql import SparkSession

from orderwell.plans import jobs
from orderwell.plans.warehouse import Warehouse
from orderwell.sources.csv import read_feed_csv


def _parse_time(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderwell")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="score, gate and load one batch")
    daily.add_argument("--feed", required=True, help="export files (CSV tree or Parquet)")
    daily.add_argument("--format", choices=("csv", "parquet"), default="csv")
    daily.add_argument("--warehouse", required=True, help="folder that keeps the job's tables between runs")
    daily.add_argument("--store", help="existing current-state table (Parquet)")
    daily.add_argument("--history", help="existing history table (Parquet)")
    daily.add_argument("--ledger", help="existing run ledger (Parquet)")
    daily.add_argument("--run-id", default=None)
    daily.add_argument("--at", default=None, help="load time, ISO 8601 (default: now, UTC)")
    daily.add_argument("--threshold", type=float, default=80.0)
    daily.add_argument("--target-date", default=None, help="day the run is for (a label; never filters)")
    daily.add_argument("--dry-run", action="store_true")
    args = parser.parse_args(argv)

    run_id = args.run_id or str(uuid.uuid4())
    if args.dry_run:
        print({"run_id": run_id, "dry_run": True})
        return 0
    spark = SparkSession.builder.appName("orderwell-daily").getOrCreate()
    wh = Warehouse.open(spark, args.warehouse)
    for table, path in ((jobs.STORE, args.store), (jobs.HISTORY, args.history), (jobs.LEDGER, args.ledger)):
        if path and not wh.exists(table):
            wh.adopt(table, path)
    if not wh.exists(jobs.STORE):
        raise SystemExit("--store is required: the current-state table to upsert into")
    batch = read_feed_csv(spark, args.feed, arrival=True) if args.format == "csv" else spark.read.parquet(args.feed)
    at = _parse_time(args.at) if args.at else dt.datetime.now(dt.timezone.utc)
    row = jobs.daily_gated_load(
        jobs.Sinks(wh),
        batch,
        run_id,
        at,
        threshold=args.threshold,
        raise_errors=False,
        target_date=dt.date.fromisoformat(args.target_date) if args.target_date else None,
    ).first()
    print(row.asDict())
    return 0 if row["success"] else 1


if __name__ == "__main__":
    sys.exit(main())
