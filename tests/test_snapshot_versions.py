"""Snapshot refreshes of hand-made versions: several open ones for a key, and what is rewritten."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwell.operators import loads, snapshot
from orderwell.plans import jobs
from orderwell.plans.warehouse import Warehouse
from tests.rows import text_rows

UTC = dt.timezone.utc
T = [dt.datetime(2026, 1, day, tzinfo=UTC) for day in range(1, 9)]


def _store(spark, *orders: tuple):
    rows = text_rows(spark, *({"OrderID": key, "Status": status} for key, status in orders))
    return loads.as_store_rows(loads.tag_run(rows, "r", T[0]))


def _versions(spark, *versions: tuple):
    """Versions of (key, status, first day, last day or None)."""
    found = None
    for key, status, start, end in versions:
        one = _store(spark, (key, status)).select(*snapshot.version_columns(F.lit(T[start]).cast("timestamp")))
        one = one.withColumn("valid_to", F.lit(None if end is None else T[end]).cast("timestamp"))
        found = one if found is None else found.unionByName(one)
    return found


def _rows(df) -> list[tuple]:
    def day(t):
        return None if t is None else t.day - 1

    return sorted(((r.OrderID, r.Status, day(r.valid_from), day(r.valid_to)) for r in df.collect()), key=str)


BEFORE = [
    ("one changed", "Shipped", 0, None),
    ("one changed", "Pending", 1, None),
    ("both changed", "Shipped", 0, None),
    ("both changed", "Returned", 1, None),
    ("none changed", "Pending", 0, None),
    ("none changed", "Pending", 1, None),
    ("to null", "Pending", 0, None),
    ("still null", None, 0, None),
    ("gone", "Pending", 0, 1),
    ("gone", "Shipped", 1, None),
    ("reopened", "Pending", 0, 1),
]
NOW = [(key, "Pending") for key in ("one changed", "both changed", "none changed", "reopened", "first seen")]
NOW += [("to null", None), ("still null", None)]
AFTER = [
    ("one changed", "Shipped", 0, 5),
    ("one changed", "Pending", 1, None),
    ("one changed", "Pending", 5, None),
    ("both changed", "Shipped", 0, 5),
    ("both changed", "Returned", 1, 5),
    ("both changed", "Pending", 5, None),
    ("none changed", "Pending", 0, None),
    ("none changed", "Pending", 1, None),
    ("to null", "Pending", 0, 5),
    ("to null", None, 5, None),
    ("still null", None, 0, None),
    ("gone", "Pending", 0, 1),
    ("gone", "Shipped", 1, None),
    ("reopened", "Pending", 0, 1),
    ("reopened", "Pending", 5, None),
    ("first seen", "Pending", 5, None),
]


def test_each_open_version_is_judged_on_its_own(spark):
    before, source = _versions(spark, *BEFORE), _store(spark, *NOW)
    after = snapshot.scd2_refresh(before, source, T[5])
    assert _rows(after) == sorted(AFTER, key=str)
    assert _rows(snapshot.scd2_refresh(after, source, T[5])) == sorted(AFTER, key=str)
    changes = {r.OrderID: r.change for r in snapshot.snapshot_changes(source, before).collect()}
    new, same = {"reopened", "first seen"}, {"none changed", "still null"}
    assert changes == {key: "new" if key in new else "unchanged" if key in same else "changed" for key, _ in NOW}


def test_stored_closed_versions_are_not_rewritten(spark):
    wh = Warehouse.create(spark)
    wh.replace(jobs.SNAPSHOT, _versions(spark, *BEFORE))
    wh.replace(jobs.STORE, _store(spark, *NOW))
    assert _rows(jobs.snapshot_refresh(wh, T[5])) == sorted(AFTER, key=str)
    closed = [part for part in wh.parts(jobs.SNAPSHOT) if part.label == "closed"]
    wh.replace(jobs.STORE, _store(spark, *[(key, "Delivered") for key, _ in NOW[:1]]))
    after = jobs.snapshot_refresh(wh, T[6])
    parts = wh.parts(jobs.SNAPSHOT)
    assert closed[0] in parts and [part.rows for part in parts if part.label == "closed"] == [6, 2]
    assert after.where("OrderID = 'one changed' and valid_to is null").count() == 1
    with pytest.raises(snapshot.SnapshotTimeError):
        jobs.snapshot_refresh(wh, T[5])
    assert wh.parts(jobs.SNAPSHOT) == parts


def test_backlog_counts_days_without_changes(spark):
    versions = _versions(spark, ("a", "Pending", 0, 3), ("a", "Shipped", 3, None), ("b", "Pending", 2, 2), ("c", None, 5, None))
    late = versions.withColumn("valid_from", F.col("valid_from") + F.expr("interval 5 hours"))
    found = {(r.day.day - 1, r.Status, r.orders) for r in snapshot.status_backlog_daily(late).collect()}
    assert found == {(day, "Pending", 1) for day in (0, 1, 2)} | {(day, "Shipped", 1) for day in (3, 4, 5)} | {(5, None, 1)}
    assert snapshot.status_backlog_daily(versions.limit(0)).isEmpty()
