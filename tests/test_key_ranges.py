"""Current state in key ranges: loads rewrite only the ranges that they touch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwell.operators import loads
from tests.rows import text_rows

T = dt.datetime(2026, 1, 1, 6, 0, tzinfo=dt.timezone.utc)


def _orders(spark, keys, run: str):
    return loads.as_store_rows(loads.tag_run(text_rows(spark, *({"OrderID": key} for key in keys)), run, T))


def _number(i: int) -> str:
    return f"O{i:04d}"


def _runs(wh) -> dict[str, list]:
    found: dict[str, list] = {}
    for key, run in wh.read("orders").select("OrderID", "run_id").collect():
        found.setdefault(run, []).append(key)
    return {run: sorted(keys, key=str) for run, keys in found.items()}


def test_only_keys_that_an_upsert_would_change_are_unsettled(spark):
    stored = _orders(spark, ["same", "twice", "twice", "other", None], "r1").withColumn("Email", F.when(F.col("OrderID") != "other", F.col("Email")))
    batch = _orders(spark, ["same", "twice", "other", "new", None], "r1").withColumn("Email", F.when(F.col("OrderID") != "other", F.col("Email")))
    batch = batch.withColumn("Status", F.when(F.col("OrderID") == "other", F.lit("Delivered")).otherwise(F.col("Status")))
    stored = stored.withColumn("Status", F.when(F.col("OrderID") == "other", F.lit("Pending")).otherwise(F.col("Status")))
    assert {row[0] for row in loads.unsettled_keys(batch, stored).collect()} == {"twice", "other", "new"}
