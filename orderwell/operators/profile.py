"""Column profiles and raw-value reports for a batch."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.arithmetic import percent_1dp
from orderwell.functions.text import to_number

# Columns whose text must parse as numbers.
NUMERIC_COLUMNS = ("UnitPrice", "TotalAmount", "Discount")

CANCELLED = "Cancelled"


def _null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: percent NULL (one decimal, halves up) and exact distinct non-null count.

    Exact distinct counts of many columns in one aggregate would make Spark
    ``Expand`` every row once per column. Instead each row is unpivoted into
    ``(column, value)`` pairs and deduplicated by one shuffle on the pair, with
    partial distinct before it; counting per column is then a small
    aggregate. NaN is not special here: every column is text.
    """
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_pct double, distinct_count bigint")
    nulls = _null_counts(df, columns)
    null_rows = nulls.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("rows") > 0)
    pairs = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        )
    ).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return null_rows.join(distinct, "column_name", "left").select(
        "column_name",
        percent_1dp(F.col("nulls"), F.col("rows")).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
    )


def profile_columns_approx(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """As ``profile_columns`` with a HyperLogLog++ distinct estimate, one pass, no shuffle of values."""
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_pct double, approx_distinct double")
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
        *[F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(f"_d{i}") for i, c in enumerate(columns)],
    )
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_d{i}").alias("approx"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("rows") > 0)
    return rows.select(
        "column_name",
        percent_1dp(F.col("nulls"), F.col("rows")).alias("null_pct"),
        F.col("approx").cast("double").alias("approx_distinct"),
    )


def numeric_coercion_report(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column, non-null values that do not parse as finite numbers. Changes nothing."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, bad_values bigint")
    agg = df.agg(
        *[F.count_if(F.col(c).isNotNull() & to_number(c).isNull()).alias(f"_b{i}") for i, c in enumerate(columns)]
    )
    return agg.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("bad_values")) for i, c in enumerate(columns)]
            )
        )
    )


def raw_status_counts(df: DataFrame) -> DataFrame:
    """Rows per raw status text, without NULL and exactly ``Cancelled``.

    Skipped (no rows) when no column is named ``status`` in any case; the
    filter runs before the aggregate so it reaches the scan.
    """
    status = next((c for c in df.columns if c.lower() == "status"), None)
    if status is None:
        return df.sparkSession.createDataFrame([], "Status string, count bigint")
    kept = df.where(F.col(status).isNotNull() & (F.col(status) != F.lit(CANCELLED)))
    return kept.groupBy(F.col(status).alias("Status")).agg(F.count(F.lit(1)).alias("count"))
