"""Named queries that combine a batch with stored tables, history and snapshots (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import audit, history, ledger, loads, models, snapshot, watermark
from orderwell.plans import params
from orderwell.plans.batch_queries import clean_split
from orderwell.sources.tables import HISTORY, LEDGER, SNAPSHOT, STORE, read_table


def tagged_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean batch tagged with the fixed run id and load time."""
    return loads.tag_run(clean_split(spark, folder), params.RUN_ID, params.RUN_TIME)


def tag_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean batch rows stamped with one run id and one load time."""
    return tagged_clean(spark, folder)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows plus the tagged clean batch, matched by column name."""
    return loads.union_batches(read_table(spark, folder, STORE), tagged_clean(spark, folder))


def surviving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that loading the clean batch would leave alone."""
    return loads.surviving_rows(read_table(spark, folder, STORE), clean_split(spark, folder))


def replaced_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored rows loading the clean batch would replace."""
    return loads.replaced_rows(read_table(spark, folder, STORE), clean_split(spark, folder))


def above_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Clean batch rows whose key is above the largest stored key."""
    return watermark.above_watermark(clean_split(spark, folder), read_table(spark, folder, STORE))


def missed_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Clean batch keys a key watermark would skip, as updates or late orders."""
    return watermark.missed_by_watermark(clean_split(spark, folder), read_table(spark, folder, STORE))


def incremental_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The staged model grown from clean batch rows above its key watermark."""
    target = models.staged_orders(read_table(spark, folder, STORE))
    source = models.staged_orders(clean_split(spark, folder))
    return watermark.incremental_by_key(target, source)


def _staged_with_load_time(df: DataFrame) -> DataFrame:
    return models.staged_orders(df, keep=("loaded_at",))


def incremental_by_loaded_at(spark: SparkSession, folder: str) -> DataFrame:
    """The staged model as of the cutoff day, grown from history loaded after its newest load time."""
    hist = read_table(spark, folder, HISTORY)
    earlier = hist.where(F.col("load_date") <= F.lit(params.INCREMENTAL_CUTOFF_DAY))
    target = _staged_with_load_time(watermark.newest_per_key(earlier, "loaded_at"))
    later = hist.where(F.col("load_date") > F.lit(params.INCREMENTAL_CUTOFF_DAY))
    return watermark.incremental_by_column(target, later, "loaded_at", _staged_with_load_time)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Current state derived from history: the newest row of each key."""
    return history.latest_per_key(read_table(spark, folder, HISTORY))


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Current state as it stood at a past time, from history."""
    return history.history_as_of(read_table(spark, folder, HISTORY), params.HISTORY_AS_OF)


def store_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where current state and the newest history row disagree."""
    return history.store_history_drift(read_table(spark, folder, STORE), read_table(spark, folder, HISTORY))


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot version of each order valid at a given time."""
    return snapshot.snapshot_as_of(read_table(spark, folder, SNAPSHOT), params.SNAPSHOT_AS_OF)


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each snapshot version lasted, and the status that followed."""
    return snapshot.time_in_status(read_table(spark, folder, SNAPSHOT))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status-to-status steps across snapshot versions."""
    return snapshot.status_transitions(read_table(spark, folder, SNAPSHOT))


def run_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's ledger entry, and its rows in current state and history."""
    return audit.run_row_audit(*(read_table(spark, folder, name) for name in (LEDGER, STORE, HISTORY)))


def status_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders standing in each status at the end of every day of the snapshot."""
    return snapshot.status_backlog_daily(read_table(spark, folder, SNAPSHOT))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state keys labelled new, changed or unchanged against open snapshot versions."""
    source = snapshot.unique_source(read_table(spark, folder, STORE))
    return snapshot.snapshot_changes(source, read_table(spark, folder, SNAPSHOT))


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after a status refresh from current state."""
    source = snapshot.unique_source(read_table(spark, folder, STORE))
    return snapshot.scd2_refresh(read_table(spark, folder, SNAPSHOT), source, params.SNAPSHOT_TIME)


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The status snapshot rebuilt from history, one refresh per load day."""
    return snapshot.snapshot_backfill(read_table(spark, folder, HISTORY))


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, successes, failures, clean rows and lowest score per ledger day."""
    return ledger.run_health_daily(read_table(spark, folder, LEDGER))
