"""Named queries that write: loads into warehouse tables, exports, and whole jobs.

Each opens a fresh warehouse (one database under the session's checkpoint
folder), registers the given tables in it without copying them, runs the
job with the fixed run parameters, and returns what the job left behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.exports import export_day, exported_in
from orderwell.operators import ledger, loads, models, quality
from orderwell.operators.history import history_for_days as read_days
from orderwell.plans import jobs, params
from orderwell.plans.backfill import backfill
from orderwell.plans import loads as sinks
from orderwell.plans.batch_queries import batch, feed
from orderwell.plans.history_queries import tagged_clean
from orderwell.plans.warehouse import Warehouse, shared_root
from orderwell.sources import csv
from orderwell.sources.tables import FEED, HISTORY, LEDGER, SNAPSHOT, STORE, read_table, table_path


def open_warehouse(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """A fresh warehouse with the named tables adopted from ``folder`` (read-only, no copy)."""
    wh = Warehouse.create(spark)
    names = {STORE: jobs.STORE, HISTORY: jobs.HISTORY, LEDGER: jobs.LEDGER, SNAPSHOT: jobs.SNAPSHOT, FEED: FEED}
    for t in tables:
        wh.adopt(names[t], table_path(folder, t))
    return wh


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after upserting the tagged clean batch on OrderID."""
    wh = open_warehouse(spark, folder, STORE)
    sinks.keyed_upsert(wh, jobs.STORE, loads.as_store_rows(tagged_clean(spark, folder)))
    return wh.read(jobs.STORE)


def staged_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after the same upsert loaded through a per-run staging table."""
    wh = open_warehouse(spark, folder, STORE)
    sinks.staged_upsert(wh, jobs.STORE, loads.as_store_rows(tagged_clean(spark, folder)), params.RUN_ID)
    return wh.read(jobs.STORE)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after appending the tagged clean batch."""
    wh = open_warehouse(spark, folder, STORE)
    sinks.table_append(wh, jobs.STORE, loads.as_store_rows(tagged_clean(spark, folder)))
    return wh.read(jobs.STORE)


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """History after appending the tagged clean batch by load day, once per run id."""
    wh = open_warehouse(spark, folder, HISTORY)
    sinks.history_append(wh, jobs.HISTORY, tagged_clean(spark, folder))
    return wh.read(jobs.HISTORY)


def history_for_days(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of a range of load days, read from the day-folder layout."""
    wh = Warehouse.create(spark)
    sinks.lay_out_history(wh, jobs.HISTORY, read_table(spark, folder, HISTORY))
    return read_days(wh.read(jobs.HISTORY), params.HISTORY_FIRST_DAY, params.HISTORY_LAST_DAY)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The percentages model table after a full replacement with its comment."""
    wh = Warehouse.create(spark)
    result = models.order_percentages(models.staged_orders(read_table(spark, folder, STORE)))
    sinks.table_overwrite(wh, "order_percentages", result)
    return wh.read("order_percentages")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after recording the gate result of the feed batch as one run."""
    wh = open_warehouse(spark, folder, LEDGER)
    report = quality.quality_report(quality.annotate(batch(spark, folder))).first()
    record = ledger.run_record(
        spark,
        params.RUN_ID,
        jobs.TABLE_NAME,
        report["clean_rows"],
        report["passed"],
        params.RUN_TIME,
        report["quality_score"],
        report["invalid_rows"],
    )
    jobs.record_run(wh, jobs.LEDGER, record)
    return wh.read(jobs.LEDGER)


def quarantine_write(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid batch rows with reasons, as written to the run's quarantine folder."""
    wh = Warehouse.create(spark)
    invalid = quality.invalid_rows(quality.annotate(batch(spark, folder)))
    path = sinks.quarantine_write(wh.path("quarantine"), invalid, params.RUN_ID)
    if path is None:
        return invalid.where(F.lit(False))
    return spark.read.parquet(path)


def batch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch when the earlier audit scores below 80 percent, as written to quarantine."""
    wh = Warehouse.create(spark)
    whole = quality.batch_quarantine(batch(spark, folder))
    path = wh.path("quarantine", f"run_id={params.RUN_ID}")
    if whole.isEmpty():
        return whole
    sinks.write_once(whole, path)
    return spark.read.parquet(path)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The feed serialised as header-less CSV with ``\\N`` for NULL, read back as text."""
    wh = Warehouse.create(spark)
    df = feed(spark, folder)
    path = wh.path("export", "order_feed_csv")
    csv.write_csv_export(df, path)
    return csv.read_csv_export(spark, path, df.columns)


def dedup_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated batch saved as Parquet; the export switches to new files only on success."""
    wh = Warehouse.create(spark)
    sinks.table_overwrite(wh, "dedup_export", batch(spark, folder), comment="deduplicated export batch")
    return wh.read("dedup_export")


def lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Current state rewritten in a layout for date, region, customer and key lookups."""
    wh = open_warehouse(spark, folder, STORE)
    sinks.lookup_layout(wh, jobs.STORE, wh.read(jobs.STORE))
    return wh.read(jobs.STORE)


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless incremental model after several runs, each appending its whole result."""
    wh = Warehouse.create(spark)
    result = models.total_by_status(models.staged_orders(read_table(spark, folder, STORE)))
    for _ in range(params.INCREMENTAL_APPEND_RUNS):
        wh.append("total_by_status", result)
    return wh.read("total_by_status")


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the six model tables after rebuilding them from current state."""
    wh = Warehouse.create(spark)
    return jobs.model_refresh(wh, read_table(spark, folder, STORE))


def daily_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger row of one daily run over the whole feed."""
    wh = open_warehouse(spark, folder, STORE, HISTORY, LEDGER)
    return jobs.daily_gated_load(
        jobs.Sinks(wh), feed(spark, folder), params.RUN_ID, params.RUN_TIME, raise_errors=False
    )


def strict_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger row of one run of the alternate flow over the whole feed."""
    wh = open_warehouse(spark, folder, STORE, HISTORY, LEDGER)
    sinks_ = jobs.Sinks(wh)
    try:
        return jobs.strict_gated_load(sinks_, feed(spark, folder), params.RUN_ID, params.RUN_TIME)
    except jobs.GateFailed:
        return jobs.ledger_row(wh, sinks_.ledger, params.RUN_ID)


def dual_upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """History after the earlier entry point upserted both sinks by key."""
    wh = open_warehouse(spark, folder, STORE, HISTORY)
    jobs.dual_upsert_load(jobs.Sinks(wh), feed(spark, folder), params.RUN_ID, params.RUN_TIME)
    return wh.read(jobs.HISTORY)


def legacy_script_load(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse table after the original script's load of the deduplicated feed."""
    wh = Warehouse.create(spark)
    jobs.legacy_script_load(wh, feed(spark, folder), "orders", wh.path("quarantine", f"run_id={params.RUN_ID}"))
    return wh.read("orders")


def export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after loading every export day in turn, each day its own gated run."""
    wh = open_warehouse(spark, folder, STORE, HISTORY, LEDGER)
    backfill(jobs.Sinks(wh), feed(spark, folder), per_file=False)
    return wh.read(jobs.STORE)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """History rewritten into few large sorted files per load day, every row unchanged."""
    wh = open_warehouse(spark, folder, HISTORY)
    sinks.compact_history(wh, jobs.HISTORY)
    return wh.read(jobs.HISTORY)


def run_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after undoing the latest run in history."""
    wh = open_warehouse(spark, folder, STORE, HISTORY)
    latest = wh.read(jobs.HISTORY).agg(F.max(F.struct("loaded_at", "run_id"))).first()[0]
    if latest is not None:
        jobs.undo_run(jobs.Sinks(wh), latest.run_id)
    return wh.read(jobs.STORE)


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and size of every model, data test and snapshot of a full build."""
    return jobs.full_build(open_warehouse(spark, folder, STORE, SNAPSHOT), params.SNAPSHOT_TIME)


def lasting_warehouse_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the job's tables around each of its monthly runs on one lasting warehouse.

    Each run opens the warehouse by name, as a process of its own would, and
    loads a month of exports on top of what the run before left.
    """
    root, name = f"{shared_root(spark)}/lasting", f"orderwell_{uuid.uuid4().hex[:12]}"
    first = Warehouse.open(spark, root, name)
    tables = {STORE: jobs.STORE, HISTORY: jobs.HISTORY, LEDGER: jobs.LEDGER}
    for given, table in tables.items():
        first.adopt(table, table_path(folder, given))
    rows = feed(spark, folder)
    month_of = F.trunc(export_day("export_id"), "month").alias("month")
    months = rows.select("export_id").distinct().select(month_of).distinct().orderBy("month")
    found = []
    for number, (month,) in enumerate(months.collect()):
        wh = Warehouse.open(spark, root, name)
        before = {table: wh.read(table).count() for table in tables.values()}
        run_id = str(uuid.uuid5(uuid.NAMESPACE_OID, f"{name}:{month}"))
        at = params.FIRST_MONTHLY_RUN + dt.timedelta(days=number)
        jobs.daily_gated_load(jobs.Sinks(wh), rows.where(exported_in("export_id", month)), run_id, at, raise_errors=False)
        found += [(month, given, before[table], wh.read(table).count()) for given, table in tables.items()]
    return spark.createDataFrame(found, "month date, table_name string, rows_before bigint, rows_after bigint")
