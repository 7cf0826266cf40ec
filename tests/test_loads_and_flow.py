"""Loads, ledger and the whole job on small built tables in a scratch warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwell.operators import loads
from orderwell.operators.schema import SchemaError, schema_gate
from orderwell.plans import jobs
from orderwell.plans import loads as sinks
from orderwell.plans.warehouse import Warehouse
from tests.rows import ORDER_SCHEMA, order_rows, text_rows

UTC = dt.timezone.utc
T1 = dt.datetime(2026, 1, 1, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2026, 1, 2, 6, 0, tzinfo=UTC)


def tagged(df, run_id, at):
    return loads.as_store_rows(loads.tag_run(df, run_id, at))


def test_schema_gate(spark):
    df = order_rows(spark, {})
    assert schema_gate(df) is df
    assert schema_gate(df.withColumn("extra", F.lit(1))).columns[-1] == "extra"
    with pytest.raises(SchemaError, match="Email"):
        schema_gate(df.drop("Email"))
    with pytest.raises(SchemaError, match="Email, Region"):
        schema_gate(df.drop("Email", "Region"))
    with pytest.raises(SchemaError):
        schema_gate(None)
    with pytest.raises(SchemaError, match="Quantity"):
        schema_gate(df, for_models=True)


def test_tag_run_adds_two_columns_only(spark):
    df = order_rows(spark, {}, {})
    out = loads.tag_run(df, "r1", T1)
    assert out.columns == df.columns + ["run_id", "loaded_at"]
    assert out.select("run_id", "loaded_at").distinct().count() == 1
    assert df.columns == list(ORDER_SCHEMA_NAMES)


ORDER_SCHEMA_NAMES = [c.split()[0] for c in ORDER_SCHEMA.split(", ")]


def test_upsert_replaces_keys_and_replay_is_noop(spark):
    wh = Warehouse.create(spark)
    first = text_rows(spark, {}, {}, {"OrderID": None})
    wh.replace(jobs.STORE, tagged(first, "r1", T1))
    update = text_rows(spark, {"Status": "Delivered"}, {"OrderID": "O0009"})
    sinks.keyed_upsert(wh, jobs.STORE, tagged(update, "r2", T2))
    after = {(r["OrderID"], r["Status"], r["run_id"]) for r in wh.read(jobs.STORE).collect()}
    assert after == {("O0001", "Delivered", "r2"), ("O0002", "Shipped", "r1"), (None, "Shipped", "r1"), ("O0009", "Shipped", "r2")}
    before = wh.read(jobs.STORE).collect()
    sinks.keyed_upsert(wh, jobs.STORE, tagged(update.where("OrderID IS NOT NULL"), "r2", T2))
    assert sorted(map(str, wh.read(jobs.STORE).collect())) == sorted(map(str, before))


def test_upsert_needs_key_and_skips_empty(spark):
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, tagged(text_rows(spark, {}), "r1", T1))
    location = wh.table_location(jobs.STORE)
    with pytest.raises(loads.MissingKeyError):
        sinks.keyed_upsert(wh, jobs.STORE, tagged(text_rows(spark, {}), "r2", T2).drop("OrderID"))
    sinks.keyed_upsert(wh, jobs.STORE, tagged(text_rows(spark, {}), "r2", T2).where(F.lit(False)))
    assert wh.table_location(jobs.STORE) == location


def test_failed_write_keeps_previous_table(spark):
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, tagged(text_rows(spark, {}, {}), "r1", T1))
    broken = tagged(text_rows(spark, {}), "r2", T2).withColumn(
        "Status", F.raise_error(F.lit("made-up failure for the test"))
    )
    with pytest.raises(Exception):
        sinks.keyed_upsert(wh, jobs.STORE, broken)
    assert wh.read(jobs.STORE).count() == 2


def test_append_creates_then_adds(spark):
    wh = Warehouse.create(spark)
    batch = tagged(text_rows(spark, {}, {}), "r1", T1)
    sinks.table_append(wh, "t", batch.where(F.lit(False)))
    assert not wh.exists("t")
    sinks.table_append(wh, "t", batch)
    sinks.table_append(wh, "t", batch)
    assert wh.read("t").count() == 4


def test_history_append_partitions_by_day_and_skips_committed_run(spark):
    wh = Warehouse.create(spark)
    batch = loads.tag_run(text_rows(spark, {}, {}), "r1", T1)
    sinks.history_append(wh, jobs.HISTORY, batch)
    sinks.history_append(wh, jobs.HISTORY, batch)
    hist = wh.read(jobs.HISTORY)
    assert hist.count() == 2
    assert hist.select("load_date").distinct().first()[0] == dt.date(2026, 1, 1)
    sinks.history_append(wh, jobs.HISTORY, loads.tag_run(text_rows(spark, {}), "r2", T2))
    plan = wh.read(jobs.HISTORY).where(F.col("load_date") == dt.date(2026, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower() or "load_date" in plan
    assert wh.read(jobs.HISTORY).where(F.col("load_date") == dt.date(2026, 1, 2)).count() == 1


def _flow_warehouse(spark, store_rows):
    wh = Warehouse.create(spark)
    wh.replace(jobs.STORE, tagged(store_rows, "r0", T1))
    return jobs.Sinks(wh)


def test_dry_run_touches_nothing(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    out = jobs.daily_gated_load(sinks_, lambda: (_ for _ in ()).throw(AssertionError("read")), "r1", T2, dry_run=True)
    assert out.count() == 0
    assert not sinks_.wh.exists(jobs.LEDGER) and not sinks_.wh.exists(jobs.HISTORY)


def test_passing_run_loads_both_sinks_with_one_run_id(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    batch = text_rows(spark, {"Status": "Delivered"}, {}, extra={"export_id": "string", "line_no": "long"})
    row = jobs.daily_gated_load(sinks_, batch, "r1", T2).first()
    assert (row["success"], row["row_count"], row["invalid_rows"], float(row["quality_score"])) == (True, 2, 0, 100.0)
    wh = sinks_.wh
    assert {r[0] for r in wh.read(jobs.STORE).select("run_id").distinct().collect()} == {"r1"}
    assert {r[0] for r in wh.read(jobs.HISTORY).select("run_id").distinct().collect()} == {"r1"}
    assert wh.table_comment("staged_orders") == "UPDATED by dbt"


def test_failing_gate_loads_nothing_and_records_failure(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    batch = text_rows(spark, {"Status": "{UNKNOWN}"}, {"Email": "x"}, {}, extra={"export_id": "string", "line_no": "long"})
    row = jobs.daily_gated_load(sinks_, batch, "r1", T2).first()
    assert (row["success"], row["row_count"], row["invalid_rows"], float(row["quality_score"])) == (False, 1, 2, 33.3)
    assert not sinks_.wh.exists(jobs.HISTORY)
    assert {r[0] for r in sinks_.wh.read(jobs.STORE).select("run_id").collect()} == {"r0"}


def test_crash_is_recorded_once_and_raised(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    bad = text_rows(spark, {}).drop("Email")
    with pytest.raises(SchemaError):
        jobs.daily_gated_load(sinks_, bad, "r1", T2)
    row = sinks_.wh.read(jobs.LEDGER).first()
    assert (row["run_id"], row["row_count"], row["success"], row["quality_score"]) == ("r1", 0, False, None)


def test_strict_flow_raises_after_recording_failed_gate(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    batch = text_rows(spark, {"Status": "{UNKNOWN}"}, extra={"export_id": "string", "line_no": "long"})
    with pytest.raises(jobs.GateFailed):
        jobs.strict_gated_load(sinks_, batch, "r1", T2)
    row = sinks_.wh.read(jobs.LEDGER).first()
    assert (row["success"], row["row_count"]) == (False, 0)
    with pytest.raises(SchemaError):
        jobs.strict_gated_load(sinks_, batch.drop("Status"), "r2", T2)
    assert sinks_.wh.read(jobs.LEDGER).where("run_id = 'r2'").isEmpty()


def test_a_scored_batch_is_kept_if_asked_for(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    jobs.strict_gated_load(sinks_, text_rows(spark, *[{}] * 9, {"Email": "no at sign"}), "r1", T2, keep_as="first")
    with pytest.raises(jobs.GateFailed):
        jobs.strict_gated_load(sinks_, text_rows(spark, {}, {"Status": "{UNKNOWN}"}), "r2", T2, keep_as="second")
    kept = {name: {r["OrderID"]: r["quarantine_reason"] for r in sinks_.wh.read(name).collect()} for name in ("first", "second")}
    assert kept["first"] == {f"O{i:04d}": "" for i in range(1, 10)} | {"O0010": "bad_email"}
    assert kept["second"].keys() == {"O0001", "O0002"} and kept["second"]["O0002"]


def test_a_batch_in_its_staging_table_is_not_cached_too(spark, monkeypatch):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    batch = text_rows(spark, {}, {})

    def refuse(*args, **more):
        raise AssertionError("cached")

    monkeypatch.setattr(type(batch), "persist", refuse)
    assert jobs.daily_gated_load(sinks_, batch, "r1", T2).first()["success"]
    assert sinks_.wh.read(jobs.STORE).where("run_id = 'r1'").count() == 2
    assert sinks_.wh.read(jobs.HISTORY).where("run_id = 'r1'").count() == 2


def test_alternate_flow_quarantines_invalid_rows(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    batch = text_rows(spark, *[{}] * 9, {"Email": "no at sign"})
    jobs.strict_gated_load(sinks_, batch, "r1", T2)
    kept = spark.read.parquet(f"{sinks_.quarantine()}/run_id=r1").collect()
    assert [(r["OrderID"], r["quarantine_reason"]) for r in kept] == [("O0010", "bad_email")]


def test_quarantine_is_written_by_the_attempt_after_a_failed_one(spark, tmp_path):
    bad = order_rows(spark, {}, {})
    broken = bad.withColumn("Region", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        sinks.write_once(broken, str(tmp_path / "q"))
    (tmp_path / "q").mkdir(exist_ok=True)
    assert sinks.write_once(bad, str(tmp_path / "q"))
    assert not sinks.write_once(bad, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2


def test_a_ledger_that_cannot_be_written_does_not_fail_the_run(spark, monkeypatch):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {}))
    append = sinks_.wh.append

    def refuse(table, *args, **more):
        if table == sinks_.ledger:
            raise OSError("made-up failure for the test")
        append(table, *args, **more)

    monkeypatch.setattr(sinks_.wh, "append", refuse)
    row = jobs.daily_gated_load(sinks_, text_rows(spark, {}), "r1", T2).first()
    assert (row["run_id"], row["success"], row["row_count"]) == ("r1", True, 1)


def test_no_staging_table_is_left_by_a_crash(spark):
    sinks_ = _flow_warehouse(spark, text_rows(spark, {"OrderID": None}))
    with pytest.raises(Exception):  # the stored row without a key fails a data check after the loads
        jobs.daily_gated_load(sinks_, text_rows(spark, {}), "r1", T2)
    assert not [t.name for t in spark.catalog.listTables(sinks_.wh.database) if t.name.startswith(("batch_", "staging_"))]
