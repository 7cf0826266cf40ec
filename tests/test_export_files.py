"""Export files with different headers, and bulk-load files with odd fields. All orders are made up."""

from __future__ import annotations

import datetime as dt

from orderwell.operators.dedup import dedup_by_key
from orderwell.plans import jobs
from orderwell.plans.warehouse import Warehouse
from orderwell.sources.csv import MALFORMED, read_csv_export, read_feed_csv, write_csv_export
from tests.rows import TEXT_COLUMNS, TEXT_VALID, text_rows


def export(folder, name: str, columns: list[str], *orders: dict) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [TEXT_VALID | {"Channel": "web"} | order for order in orders]
    path.write_text("\n".join([",".join(columns), *(",".join(f'"{row[c]}"' for c in columns) for row in rows)]) + "\n")


def test_headers_name_the_columns_of_their_own_file(spark, tmp_path):
    export(tmp_path, "shop1/orders_20260201.csv", TEXT_COLUMNS, {"OrderID": "a"})
    export(tmp_path, "shop1/orders_20260301.csv", [*TEXT_COLUMNS, "Channel"], {"OrderID": "b"})
    export(tmp_path, "shop2/orders_20260301.csv", TEXT_COLUMNS[::-1], {"OrderID": "c", "CustomerName": "two\nlines"})
    found = {r["OrderID"]: r for r in read_feed_csv(spark, str(tmp_path), arrival=True).collect()}
    assert {k: (r["CustomerName"], r["Channel"], r["export_id"]) for k, r in found.items()} == {
        "a": (TEXT_VALID["CustomerName"], None, "shop1/orders_20260201.csv"),
        "b": (TEXT_VALID["CustomerName"], "web", "shop1/orders_20260301.csv"),
        "c": ("two\nlines", None, "shop2/orders_20260301.csv"),
    }


def test_the_first_line_of_a_repeated_key_stays(spark, tmp_path):
    export(tmp_path, "shop1/orders_20260201.csv", TEXT_COLUMNS, {"Status": "Shipped"}, {"Status": "Delivered"})
    assert [r["Status"] for r in dedup_by_key(read_feed_csv(spark, str(tmp_path), arrival=True)).collect()] == ["Shipped"]
    assert dedup_by_key(read_feed_csv(spark, str(tmp_path))).count() == 1


def test_a_plain_export_is_loaded(spark, tmp_path):
    export(tmp_path / "in", "shop1/orders_20260201.csv", TEXT_COLUMNS, {"OrderID": "x1"}, {"OrderID": "x2"})
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, text_rows(spark, {}, extra={"run_id": "string", "loaded_at": "timestamp"}))
    at = dt.datetime(2026, 2, 1, 6, tzinfo=dt.timezone.utc)
    row = jobs.daily_gated_load(jobs.Sinks(wh), read_feed_csv(spark, str(tmp_path / "in")), "r1", at).first()
    assert (row["success"], row["row_count"]) == (True, 2)


def test_a_carriage_return_in_the_first_record_survives(spark, tmp_path):
    rows = [("a\rb", "x"), ("c\r\nd", None), ("", "\n")]
    write_csv_export(spark.createDataFrame(rows, "k string, v string").coalesce(1), str(tmp_path / "out"))
    assert {tuple(r) for r in read_csv_export(spark, str(tmp_path / "out"), ["k", "v"]).collect()} == set(rows)


def test_short_and_long_records_do_not_stop_a_load(spark, tmp_path):
    name = tmp_path / "shop1" / "orders_20260201 [1]{a}*?.csv"
    name.parent.mkdir()
    name.write_text('﻿a,b,,a\n\n1,2,3,4\n"5",6\n7,8,9,10,11,12\n,,,\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    found = read_feed_csv(spark, str(tmp_path), arrival=True, malformed=True)
    assert found.columns == ["a", "b", "_c2", "_c3", MALFORMED, "export_id", "line_no"]
    rows = [tuple(r)[:5] for r in found.orderBy("line_no").collect()]
    assert rows == [
        ("1", "2", "3", "4", None),
        ("5", "6", None, None, '"5",6'),
        ("7", "8", "9", "10", "7,8,9,10,11,12"),
        (None, None, None, None, None),
    ]
    assert {r.export_id for r in found.collect()} == {"shop1/orders_20260201 [1]{a}*?.csv"}


def test_a_short_record_ends_in_quarantine(spark, tmp_path):
    export(tmp_path / "in", "shop1/orders_20260201.csv", TEXT_COLUMNS, *[{"OrderID": f"x{i}"} for i in range(9)])
    with open(tmp_path / "in/shop1/orders_20260201.csv", "a") as file:
        file.write("short,Someone\n")
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, text_rows(spark, {}, extra={"run_id": "string", "loaded_at": "timestamp"}))
    at = dt.datetime(2026, 2, 1, 6, tzinfo=dt.timezone.utc)
    row = jobs.daily_gated_load(jobs.Sinks(wh), read_feed_csv(spark, str(tmp_path / "in")), "r1", at).first()
    assert (row["success"], row["row_count"], row["invalid_rows"]) == (True, 9, 1)
    assert [r.OrderID for r in spark.read.parquet(f"{jobs.Sinks(wh).quarantine()}/run_id=r1").collect()] == ["short"]
