"""The command line keeps its tables between runs, and a dry run touches nothing."""

from __future__ import annotations

import ast

from orderwell.__main__ import main
from orderwell.plans import jobs
from orderwell.plans.warehouse import Warehouse
from tests.rows import text_rows


def run(folder, feed: str, run_id: str, *more: str) -> int:
    times = ["--run-id", run_id, "--at", "2026-07-01T06:00:00Z"]
    return main(["daily", "--warehouse", str(folder / "kept"), "--feed", str(folder / feed), "--format", "parquet", *times, *more])


def test_the_second_run_finds_what_the_first_one_loaded(spark, tmp_path, capsys):
    stored = {"run_id": "string", "loaded_at": "timestamp"}
    text_rows(spark, {"OrderID": "old"}, extra=stored).write.parquet(str(tmp_path / "store"))
    text_rows(spark, {"OrderID": "a"}, {"OrderID": "b"}).write.parquet(str(tmp_path / "day1"))
    text_rows(spark, {"OrderID": "b", "Status": "Delivered"}).write.parquet(str(tmp_path / "day2"))
    try:
        assert run(tmp_path, "day1", "r1", "--store", str(tmp_path / "store")) == 0
        for table in spark.catalog.listTables("orderwell"):
            kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} orderwell.{table.name}")  # as in a new process; the files stay
        assert run(tmp_path, "day2", "r2") == 0
        assert run(tmp_path, "day2", "r2") == 0
        wh = Warehouse.open(spark, str(tmp_path / "kept"))
        assert {(r["OrderID"], r["run_id"]) for r in wh.read(jobs.STORE).collect()} == {("old", None), ("a", "r1"), ("b", "r2")}
        assert sorted(r["run_id"] for r in wh.read(jobs.HISTORY).collect()) == ["r1", "r1", "r2"]
        assert sorted(r["run_id"] for r in wh.read(jobs.LEDGER).collect()) == ["r1", "r2"]
        assert "'run_id': 'r2'" in capsys.readouterr().out
    finally:
        spark.sql("DROP DATABASE IF EXISTS orderwell CASCADE")


def test_a_dry_run_creates_no_file(tmp_path, capsys):
    assert run(tmp_path, "missing", "r1", "--dry-run") == 0
    assert ast.literal_eval(capsys.readouterr().out) == {"run_id": "r1", "dry_run": True}
    assert not list(tmp_path.iterdir())
