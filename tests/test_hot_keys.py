"""A key holding a third of the rows: results against pandas, and rows cut before the shuffle."""

from __future__ import annotations

import pandas as pd

from orderwell.operators import dedup

N = 3000


def feed_with_hot_key(spark):
    rows = []
    for i in range(N):
        key = "ORD00000000000" if i % 3 == 0 else (None if i % 97 == 0 else f"ORD{i % 700:011d}")
        export = f"shop{i % 4:03d}/orders_202601{1 + i % 28:02d}.csv"
        rows.append((key, f"name {i % 13}", export, int(i % 50)))
    return spark.createDataFrame(rows, "OrderID string, CustomerName string, export_id string, line_no long")


def expected_first(pdf: pd.DataFrame, keep_null_rows: bool) -> pd.DataFrame:
    ordered = pdf.sort_values(["export_id", "line_no", "CustomerName"], na_position="last")
    keyed = ordered[ordered["OrderID"].notna()].drop_duplicates("OrderID", keep="first")
    nulls = ordered[ordered["OrderID"].isna()]
    nulls = nulls if keep_null_rows else nulls.head(1)
    return pd.concat([keyed, nulls])


def as_set(pdf: pd.DataFrame) -> list:
    return sorted(str(tuple(r)) for r in pdf[["OrderID", "CustomerName", "export_id", "line_no"]].itertuples(index=False))


def test_dedup_with_hot_key_matches_pandas(spark):
    df = feed_with_hot_key(spark)
    pdf = df.toPandas()
    assert as_set(dedup.dedup_by_key(df).toPandas()) == as_set(expected_first(pdf, keep_null_rows=False))
    assert as_set(dedup.keep_first_per_key(df).toPandas()) == as_set(expected_first(pdf, keep_null_rows=True))


def test_hot_key_is_cut_to_one_row_per_task_before_the_shuffle(spark):
    df = feed_with_hot_key(spark).repartition(8)
    text = dedup.dedup_by_key(df)._jdf.queryExecution().executedPlan().toString()
    partial = text.rindex("WindowGroupLimit")
    assert "Partial" in text[partial:partial + 400]
    assert text.index("Exchange hashpartitioning(OrderID") < partial
