"""The one-pass snapshot backfill against a brute-force replay of daily refreshes in pandas."""

from __future__ import annotations

import pandas as pd

from orderwell.plans import history_queries as h
from orderwell.sources.tables import HISTORY, read_table

STORE_COLUMNS = [
    "OrderID", "CustomerName", "Email", "ProductName", "Quantity", "UnitPrice", "TotalAmount",
    "OrderDate", "Region", "Status", "Discount", "run_id", "loaded_at",
]


def _same(a, b) -> bool:
    return (pd.isna(a) and pd.isna(b)) or a == b


def replay(history: pd.DataFrame) -> dict[str, list[tuple]]:
    """Daily refreshes one after another: versions per key as (valid_from, valid_to, status, run_id)."""
    versions: dict[str, list[list]] = {}
    for day in sorted(history["load_date"].unique()):
        t = history.loc[history["load_date"] == day, "loaded_at"].max()
        seen = history[(history["loaded_at"] <= t) & history["OrderID"].notna()]
        seen = seen.sort_values(
            ["loaded_at", "run_id"] + [c for c in STORE_COLUMNS if c not in ("loaded_at", "run_id", "OrderID")],
            ascending=[False, False] + [True] * 10,
            na_position="last",
        )
        current = seen.drop_duplicates("OrderID", keep="first")
        for row in current.itertuples(index=False):
            own = versions.setdefault(row.OrderID, [])
            if own and _same(own[-1][2], row.Status):
                continue
            if own:
                own[-1][1] = t
            own.append([t, None, row.Status, row.run_id])
    return {k: [tuple(v) for v in vs] for k, vs in versions.items()}


def test_backfill_matches_daily_replay(spark, sf0001, odd):
    for folder in (sf0001, odd):
        history = read_table(spark, folder, HISTORY).toPandas()
        expected = replay(history)
        got = h.snapshot_backfill(spark, folder).select("OrderID", "valid_from", "valid_to", "Status", "run_id").toPandas()
        actual: dict[str, list[tuple]] = {}
        for row in got.sort_values(["OrderID", "valid_from"]).itertuples(index=False):
            to = None if pd.isna(row.valid_to) else row.valid_to
            actual.setdefault(row.OrderID, []).append((row.valid_from, to, row.Status, row.run_id))
        assert actual.keys() == expected.keys()
        for key in expected:
            assert len(actual[key]) == len(expected[key]), key
            for x, y in zip(actual[key], expected[key]):
                assert pd.Timestamp(x[0]) == pd.Timestamp(y[0]), key
                assert (x[1] is None and y[1] is None) or pd.Timestamp(x[1]) == pd.Timestamp(y[1]), key
                assert _same(x[2], y[2]) and x[3] == y[3], key


def test_backfill_laws(spark, sf0001):
    snap = h.snapshot_backfill(spark, sf0001)
    from pyspark.sql import functions as F

    open_per_key = snap.groupBy("OrderID").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert open_per_key.where("n != 1").isEmpty()
    assert snap.groupBy("OrderID", "valid_from").count().where("count > 1").isEmpty()
    assert snap.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).isEmpty()
