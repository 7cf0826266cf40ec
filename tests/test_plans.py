"""Plan shape: filters and columns reach the scan, day filters prune folders, no Python runs."""

from __future__ import annotations

from orderwell.plans import batch_queries as bq
from orderwell.plans import history_queries as hq
from orderwell.plans import job_queries as jq
from orderwell.plans import model_queries as mq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_date_filter_reaches_parquet_scan(spark, sf001):
    text = plan(mq.orders_on_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(OrderDate), EqualTo(OrderDate,2025-11-28)]" in text


def test_unused_columns_are_not_read(spark, sf001):
    text = plan(mq.check_not_null(spark, sf001))
    assert "ReadSchema: struct<OrderID:string,CustomerName:string,Status:string>" in text


def test_history_days_prune_partitions(spark, sf001):
    text = plan(jq.history_for_days(spark, sf001))
    assert "PartitionFilters: [isnotnull(load_date" in text
    assert "load_date" in text and "2025-11-01" in text


def test_as_of_filter_reaches_scan(spark, sf001):
    text = plan(hq.history_as_of(spark, sf001))
    assert "LessThanOrEqual(loaded_at" in text


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, sf001):
    text = plan(bq.dedup_by_key(spark, sf001))
    assert text.index("Exchange hashpartitioning(OrderID") < text.rindex("WindowGroupLimit")
    assert "Partial" in text


def test_no_python_evaluation(spark, sf001):
    for df in (
        bq.quality_score(spark, sf001),
        bq.quality_by_export(spark, sf001),
        bq.profile_columns(spark, sf001),
        mq.check_suite(spark, sf001),
        hq.store_history_drift(spark, sf001),
        hq.snapshot_backfill(spark, sf001),
    ):
        text = optimized(df) + plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_watermark_is_a_literal_filter_on_the_scan(spark, sf001):
    text = plan(hq.above_watermark(spark, sf001))
    assert "GreaterThan(OrderID,ORD" in text


def test_table_scan_slices_keep_every_row_once(spark, sf001):
    from orderwell.sources.tables import STORE, table_path, table_scan

    plain = table_scan(spark, table_path(sf001, STORE))
    assert "Exchange" not in plan(plain)
    sliced = table_scan(spark, table_path(sf001, STORE), slice_column="loaded_at", slices=5)
    assert sliced.rdd.getNumPartitions() <= 5
    assert plain.exceptAll(sliced).isEmpty() and sliced.exceptAll(plain).isEmpty()
