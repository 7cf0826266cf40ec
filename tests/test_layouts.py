"""How tables are laid out in files, and the stored status snapshot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwell.operators import snapshot
from orderwell.plans import jobs
from orderwell.plans import loads as sinks
from orderwell.plans.warehouse import Warehouse
from tests.rows import text_rows

FIRST, SECOND = (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (1, 8))


def stored(spark, *overrides):
    tags = {"run_id": "string", "loaded_at": "timestamp"}
    return text_rows(spark, *[{"run_id": "r1", "loaded_at": dt.datetime(2026, 2, 20), **o} for o in overrides], extra=tags)


def files_of(df):
    return df.select(F.input_file_name()).distinct().count()


def test_a_busy_date_spreads_over_files_and_a_date_lookup_reads_few(spark):
    days = ["2026-02-14"] * 300 + [f"2026-01-{1 + i % 28:02d}" for i in range(300)]
    rows = stored(spark, *[{"OrderDate": day, "CustomerName": f"Buyer {i}"} for i, day in enumerate(days)])
    wh = Warehouse.create(spark)
    sinks.lookup_layout(wh, "orders", rows, files=8)
    table = wh.read("orders")
    assert table.exceptAll(rows).isEmpty() and table.count() == 600
    assert files_of(table.where("OrderDate = '2026-02-14'")) >= 3
    assert files_of(table.where("OrderDate = '2026-01-05'")) <= 2
    assert files_of(table) <= 8


def test_history_files_follow_tasks_plus_days(spark):
    days = F.expr("date'2026-01-01' + int(id % 30)").alias("load_date")
    rows = spark.range(0, 3000, 1, 16).select(F.col("id").cast("string").alias("OrderID"), F.lit("r").alias("run_id"), days)
    wh = Warehouse.create(spark)
    for _ in range(2):
        wh.append("history", rows, partition_by=("load_date",), sort_within=sinks.HISTORY_LAYOUT)
    assert wh.read("history").count() == 6000
    assert files_of(wh.read("history")) <= 2 * (30 + 8)


def test_snapshot_refresh_keeps_closes_and_opens_versions(spark):
    wh = Warehouse.create(spark)
    first = [{"OrderID": "a"}, {"OrderID": "b"}, {"OrderID": "c", "Status": None}, {"OrderID": "d"}, {"OrderID": "d"}, {"OrderID": None}]
    wh.replace(jobs.STORE, stored(spark, *first))
    assert {r.OrderID for r in jobs.snapshot_refresh(wh, FIRST).collect()} == {"a", "b", "c"}
    second = [{"OrderID": "b", "Status": "Returned", "Region": "EU"}, {"OrderID": "c", "Status": None, "Region": "EU"}, {"OrderID": "d"}]
    wh.replace(jobs.STORE, stored(spark, *second))
    for _ in range(2):  # a rerun at the same time changes nothing
        found = jobs.snapshot_refresh(wh, SECOND)
        versions = {(r.OrderID, r.Status, r.Region, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()}
        assert versions == {
            ("a", "Shipped", "APAC", 1, None),
            ("b", "Shipped", "APAC", 1, 8),
            ("b", "Returned", "EU", 8, None),
            ("c", None, "APAC", 1, None),
            ("d", "Shipped", "APAC", 8, None),
        }
        assert found.count() == 5 and found.select("scd_id").distinct().count() == 5
    with pytest.raises(snapshot.SnapshotTimeError):
        jobs.snapshot_refresh(wh, FIRST)
