"""Current state derived from the append-only history, and reconciliation of the sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.ordering import total_order
from orderwell.operators.loads import STORE_COLUMNS
from orderwell.operators.models import ORDER_COLUMNS


def latest_per_key(history: DataFrame, key: str = "OrderID") -> DataFrame:
    """The newest row of each non-null key: latest ``loaded_at``, then greatest ``run_id``.

    Rows tied on both are identical copies; one is returned (remaining ties
    are broken on the other columns, so the choice is repeatable). ``row_number() =
    1`` keeps at most one row per key per task before the shuffle.
    """
    ordering = total_order(history.columns, [F.col("loaded_at").desc(), F.col("run_id").desc()], [key, "loaded_at", "run_id"])
    window = Window.partitionBy(key).orderBy(*ordering)
    ranked = history.where(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).select(*STORE_COLUMNS)


def history_as_of(history: DataFrame, at: dt.datetime, key: str = "OrderID") -> DataFrame:
    """Current state as it stood at ``at``; the time filter reaches the Parquet scan."""
    return latest_per_key(history.where(F.col("loaded_at") <= F.lit(at)), key)


def history_for_days(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """History rows loaded from ``first`` through ``last``; on a day-partitioned table only those folders are read."""
    return history.where(F.col("load_date").between(F.lit(first), F.lit(last)))


def store_history_drift(store: DataFrame, history: DataFrame, key: str = "OrderID") -> DataFrame:
    """Keys where current state and the newest history row disagree, with the kind of drift.

    Both sides are first reduced to one row per key by aggregation (partial
    before the shuffle), so the full outer join sees at most one row per key
    on each side however often a key repeats.
    """
    compared = [c for c in ORDER_COLUMNS if c != key] + ["run_id"]
    stored = (
        store.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*compared)).alias("_s"))
    )
    latest = latest_per_key(history, key).select(key, F.struct(*compared).alias("_h"))
    joined = stored.join(latest, key, "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"_s.{c}").eqNullSafe(F.col(f"_h.{c}"))
    drift = (
        F.when(F.col("_n") > 1, "repeated_in_store")
        .when(F.col("_n").isNull(), "missing_in_store")
        .when(F.col("_h").isNull(), "missing_in_history")
        .when(differs, "different")
    )
    return joined.select(key, drift.alias("drift")).where(F.col("drift").isNotNull())
