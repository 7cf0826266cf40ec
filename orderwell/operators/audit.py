"""Following loads afterwards: what each run left in the tables, which orders never arrived, and undoing a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.exports import export_day
from orderwell.operators import dedup, quality
from orderwell.operators.models import ORDER_COLUMNS
from orderwell.operators.rules import REASON_COLUMN

ROW_COUNTS = ("store_rows", "history_rows", "repeated_rows")


def without_run(table: DataFrame, run_id: str) -> DataFrame:
    """The rows that another run loaded, or none."""
    return table.where(~F.col("run_id").eqNullSafe(F.lit(run_id)))


def run_rollback(store: DataFrame, history: DataFrame, run_id: str, key: str = "OrderID") -> DataFrame:
    """Current state with a run undone: its rows go, and each order that only it held gets its newest earlier row back.

    Rows without a key, and orders without an earlier row, are gone afterwards.
    "Newest" is by load time, then run, then the order columns, so a repeated
    history row changes nothing. History rows are cut to the orders concerned,
    and to one each per task, before they are shuffled.
    """
    left = without_run(store, run_id)
    ours = store.where((F.col("run_id") == run_id) & F.col(key).isNotNull()).select(key).distinct()
    missing = ours.join(left.select(key), key, "left_anti")
    newest = [F.col(column).desc_nulls_last() for column in ("loaded_at", "run_id", *ORDER_COLUMNS)]
    earlier = without_run(history, run_id).join(missing, key, "left_semi")
    ranked = earlier.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*newest)))
    return left.unionByName(ranked.where("_rank = 1").select(*left.columns))


def run_row_audit(ledger: DataFrame, store: DataFrame, history: DataFrame) -> DataFrame:
    """For every run in the ledger or either table: its record, its rows there, and rows that history holds twice.

    Equal history rows are found by a digest of all their columns. The three
    tables meet as counts per run, so no join is needed.
    """
    whole = F.struct(*ORDER_COLUMNS, "run_id", F.unix_micros("loaded_at").alias("loaded_at"), "load_date")
    distinct = history.groupBy("run_id", F.sha2(F.to_json(whole), 256).alias("digest")).agg(F.count("*").alias("history_rows"))
    none = F.lit(0).cast("long")
    counts = [
        store.groupBy("run_id").agg(F.count("*").alias("store_rows")),
        distinct.groupBy("run_id").agg(F.sum("history_rows").alias("history_rows"), F.sum(F.col("history_rows") - 1).alias("repeated_rows")),
        ledger.select("run_id", "success", "row_count"),
    ]
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), counts)
    return rows.groupBy("run_id").agg(
        F.max("success").alias("success"),
        F.max("row_count").alias("row_count"),
        *[F.coalesce(F.sum(name), none).alias(name) for name in ROW_COUNTS],
    )


def unloaded_orders(feed: DataFrame, threshold: float = quality.DEFAULT_THRESHOLD, key: str = "OrderID") -> DataFrame:
    """Orders whose newest exported row never arrived, because it was quarantined or its file failed the gate.

    Every export file is a run of its own. ``cause`` is ``row`` for a flagged
    row and ``file`` for a clean one in a failed file; ``last_loaded_export`` is the
    file of the order's newest row that was loaded. Both rows come out of one
    aggregate, which holds two small rows per order and task, however often an
    order was exported.
    """
    rows = quality.annotate(dedup.dedup_by_key(feed, key, within=("export_id",)))
    passed = quality.quality_by_group(rows, "export_id", threshold).select("export_id", "passed")
    loaded = F.col("passed") & ~quality.is_invalid()
    place = [export_day("export_id").alias("day"), F.col("export_id")]
    exported = rows.select(key, "export_id", "line_no", REASON_COLUMN).where(F.col(key).isNotNull()).join(passed, "export_id")
    newest = exported.groupBy(key).agg(
        F.max(F.struct(*place, "line_no", REASON_COLUMN, loaded.alias("loaded"))).alias("newest"),
        F.max(F.when(loaded, F.struct(*place))).alias("arrived"),
    )
    reason = F.nullif(F.col(f"newest.{REASON_COLUMN}"), F.lit(""))
    return newest.where("not newest.loaded").select(
        key,
        "newest.export_id",
        "newest.line_no",
        F.when(reason.isNull(), "file").otherwise("row").alias("cause"),
        reason.alias(REASON_COLUMN),
        F.col("arrived.export_id").alias("last_loaded_export"),
    )
