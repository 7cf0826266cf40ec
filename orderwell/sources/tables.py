"""Named order tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "order_feed"
STORE = "order_store"
HISTORY = "order_history"
SNAPSHOT = "order_snapshot"
LEDGER = "pipeline_runs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(
    spark: SparkSession,
    path: str,
    slice_column: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Reads a stored table whole, in parallel slices.

    The Parquet reader already cuts files into parallel splits, so a plain
    read costs no shuffle. With ``slice_column`` the rows are additionally
    range-partitioned into ``slices`` ranges of that column (every row
    exactly once), which costs one shuffle and suits a later range filter or
    merge on the column.
    """
    df = spark.read.parquet(path)
    if slice_column and slices:
        df = df.repartitionByRange(slices, slice_column)
    return df
