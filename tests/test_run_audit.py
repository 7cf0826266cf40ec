"""Undoing runs, tracing them, and finding orders that never arrived, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderwell.operators import audit, loads, models, snapshot
from orderwell.plans import job_queries, jobs
from orderwell.plans import loads as sinks
from orderwell.plans.warehouse import Warehouse
from orderwell.sources.tables import HISTORY, LEDGER, STORE, read_table
from tests.rows import text_rows

UTC = dt.timezone.utc
T = [dt.datetime(2026, 1, day, 6, tzinfo=UTC) for day in range(1, 9)]


def _tagged(spark, run: int, *orders: dict):
    return loads.tag_run(text_rows(spark, *orders), f"r{run}", T[run])


def _loaded(spark, *runs: tuple[dict, ...]) -> jobs.Sinks:
    """Both tables after these runs."""
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, loads.as_store_rows(_tagged(spark, 0, *runs[0])))
    sinks.history_append(wh, jobs.HISTORY, _tagged(spark, 0, *runs[0]))
    for number, orders in enumerate(runs[1:], 1):
        sinks.keyed_upsert(wh, jobs.STORE, loads.as_store_rows(_tagged(spark, number, *orders)))
        sinks.history_append(wh, jobs.HISTORY, _tagged(spark, number, *orders))
    return jobs.Sinks(wh)


def _state(df) -> set[tuple]:
    return {(r.OrderID, r.Status, r.run_id) for r in df.collect()}


def _export(spark, day: int, *orders: dict, shop: int = 1):
    rows = text_rows(spark, *orders).withColumn("export_id", F.lit(f"shop{shop:03d}/orders_2026010{day}.csv"))
    return rows.withColumn("line_no", F.monotonically_increasing_id() + 2)


def test_a_later_clean_row_takes_an_order_off_the_list(spark):
    good = [{"OrderID": f"g{i}"} for i in range(9)]
    bad = {"Email": "no at sign"}
    days = _export(spark, 1, {"OrderID": "late"}, {"OrderID": "fixed", **bad}, *good)
    days = days.unionByName(_export(spark, 2, {"OrderID": "late", **bad}, {"OrderID": "fixed"}, *good))
    assert [tuple(r) for r in audit.unloaded_orders(days).collect()] == [
        ("late", "shop001/orders_20260102.csv", days.where("OrderID = 'late'").agg(F.max("line_no")).first()[0], "row", "bad_email", "shop001/orders_20260101.csv")
    ]
    failed = days.unionByName(_export(spark, 3, {"OrderID": "late"}, {"OrderID": "own"}, *[dict(bad, OrderID=f"b{i}") for i in range(3)]))
    found = {r.OrderID: (r.cause, r.last_loaded_export) for r in audit.unloaded_orders(failed).collect()}
    assert found == {"late": ("file", "shop001/orders_20260101.csv"), "own": ("file", None)} | {f"b{i}": ("row", None) for i in range(3)}


def test_customer_sums_do_not_depend_on_the_order_of_rows(spark):
    amounts = [{"Email": " A@mail.test" if i % 2 else "a@MAIL.test ", "TotalAmount": f"{i * 7919 % 1000}.{i % 97:02d}", "UnitPrice": f"0.{i}"} for i in range(1, 400)]
    rows = _tagged(spark, 0, *amounts, {"Email": " "}, {"Email": None, "TotalAmount": "9" * 40})
    sums = []
    for parts in (1, 3, 7):
        staged = models.staged_orders(rows.repartition(parts, F.xxhash64("UnitPrice", F.lit(parts))))
        sums.append({r.customer: tuple(r) for r in models.customer_dashboard(staged).collect()})
    assert sums[0] == sums[1] == sums[2]
    assert set(sums[0]) == {"a@mail.test", None}
    assert sums[0][None][2:4] == (2, 1e40 + 94.2)
    assert sums[0]["a@mail.test"][2] == 399


def test_a_failed_test_skips_what_depends_on_it(spark):
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, loads.as_store_rows(_tagged(spark, 0, {"OrderID": "1"}, {"OrderID": "2", "Status": "Cancelled"})))
    first = {r.node: tuple(r)[1:] for r in jobs.full_build(wh, T[1]).collect()}
    assert len(first) == 13 and {status for _, status, _ in first.values()} == {"success", "pass"}
    assert (first["active_status_counts"], first["order_snapshot"]) == (("model", "success", 1), ("snapshot", "success", 2))
    kept = wh.table_location("order_tax")
    sinks.keyed_upsert(wh, jobs.STORE, loads.as_store_rows(_tagged(spark, 1, {"OrderID": None}, {"OrderID": "2"})))
    for _ in range(2):  # a second build at the same time returns the same
        second = {r.node: tuple(r)[1:] for r in jobs.full_build(wh, T[2]).collect()}
        assert {node for node, (_, status, _) in second.items() if status == "skipped"} == {"active_status_counts", "total_by_status", "order_tax", "order_percentages"}
        assert second["not_null_OrderID"] == ("test", "fail", 1)
        assert (second["staged_orders"], second["order_snapshot"], second["order_tax"]) == (("model", "success", 3), ("snapshot", "success", 3), ("model", "skipped", None))
    assert wh.table_location("order_tax") == kept
    assert wh.read(jobs.SNAPSHOT).columns == list(snapshot.SNAPSHOT_COLUMNS)


def test_monthly_runs_continue_from_each_other(spark, sf0001):
    rows = job_queries.lasting_warehouse_runs(spark, sf0001).orderBy("month").collect()
    size = {name: read_table(spark, sf0001, name).count() for name in (STORE, HISTORY, LEDGER)}
    assert len(rows) == 3 * len({r.month for r in rows})
    for row in rows:
        assert row.rows_before == size[row.table_name]
        size[row.table_name] = row.rows_after
        if row.table_name == LEDGER:
            assert row.rows_after == row.rows_before + 1
