"""Removing repeated keys from a batch.

Both survivors are chosen by a total order (``export_id`` then ``line_no`` by
default, then every other column), so every recomputation of the batch keeps the same rows: the gate,
the quarantine and the loads all see one batch even if a task is retried.

``row_number() = 1`` over a key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key; a key that holds a third of the batch costs no more shuffle than
any other.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.ordering import total_order

ORDER_KEY = "OrderID"
ARRIVAL_ORDER = ("export_id", "line_no")


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    order = [c for c in order if c in df.columns]
    ordering = total_order(df.columns, [F.col(c).asc_nulls_last() for c in order], [*keys, *order])
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def dedup_by_key(
    df: DataFrame,
    key: str = ORDER_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per key value, all NULL keys together counting as one key.

    The survivor is the first row in those columns of ``order`` that the batch has; ``within`` adds grouping
    columns, so that for example each export file is deduplicated on its own.
    """
    return _first_per_key(df, [*within, key], order)


def keep_first_per_key(
    df: DataFrame,
    key: str = ORDER_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """The first-arrived row of each non-null key, plus every NULL-key row.

    NULL-key rows bypass the shuffle entirely instead of piling into the one
    partition that hashing NULL would send them to.
    """
    keyed = _first_per_key(df.where(F.col(key).isNotNull()), [key], order)
    return keyed.unionByName(df.where(F.col(key).isNull()))


def incoming_keys(df: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """The distinct non-null keys of a batch (partial aggregation before the shuffle)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def row_counts(df: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Rows as read, and rows left after ``dedup_by_key`` (distinct keys, NULL as one)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("rows_after_dedup"),
    ).select(F.coalesce("rows_read", F.lit(0).cast("long")).alias("rows_read"), "rows_after_dedup")
