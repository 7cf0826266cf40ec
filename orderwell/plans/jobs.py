"""The whole load jobs: score a batch, gate it, load both sinks, rebuild models, record the run.

Every step is safe to repeat for one run id, because the two sinks share no
transaction: the current-state upsert replaces by key, the history append
skips a run id it already holds, quarantine output is written once per run
id, and the ledger keeps the first record of a run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators import audit, checks, dedup, loads, models, quality, rules, snapshot
from orderwell.operators.schema import schema_gate
from orderwell.operators.ledger import LEDGER_SCHEMA, RESULT_COLUMNS, new_records, run_record
from orderwell.operators.profile import profile_columns
from orderwell.plans import key_ranges
from orderwell.plans import loads as sinks
from orderwell.plans.warehouse import PART, Warehouse

log = logging.getLogger(__name__)

STORE = "orders"
HISTORY = "order_history"
LEDGER = "pipeline_runs"
SNAPSHOT = "order_snapshot"
TABLE_NAME = "orders"

# Model tables written at the same time.
MODEL_THREADS = 4

# The six model tables rebuilt after a load, in build order.
MODEL_TABLES = (
    "staged_orders",
    "active_status_counts",
    "total_by_status",
    "order_tax",
    "order_percentages",
    "date_spine",
)


class GateFailed(RuntimeError):
    """The batch scored below the quality threshold."""


@dataclass
class Sinks:
    """Where a job reads and writes: warehouse tables and the quarantine folder."""

    wh: Warehouse
    store: str = STORE
    history: str = HISTORY
    ledger: str = LEDGER
    quarantine_root: str | None = None

    def quarantine(self) -> str:
        return self.quarantine_root or self.wh.path("quarantine")


@dataclass
class Scored:
    """A batch fixed in a staging table of its own, with its flags and its gate report."""

    rows: DataFrame
    report: dict
    staging: str

    @property
    def passed(self) -> bool:
        return bool(self.report["passed"])


def score_batch(
    sinks_: Sinks, batch: DataFrame, run_id: str, threshold: float = quality.DEFAULT_THRESHOLD, table: str | None = None
) -> Scored:
    """Dedups and flags ``batch`` and writes it once to a run staging table.

    Writing cuts the lineage: the gate, the quarantine and the loads read the
    same stored rows, and a lost executor costs a re-read, not a recompute of
    the dedup. ``table`` names the staging table; by default it gets a new name.
    """
    annotated = quality.annotate(dedup.dedup_by_key(batch))
    # A new name for each attempt: files that a killed one left are in nobody's way.
    staging = table or f"batch_{run_id.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    sinks_.wh.save_managed(staging, annotated)
    rows = sinks_.wh.read(staging)
    report = quality.report_with_breakdown(rows, threshold).first().asDict()
    log.info("run %s scored %s", run_id, report)
    return Scored(rows, report, staging)


def release(sinks_: Sinks, scored: Scored | None) -> None:
    if scored is not None:
        sinks_.wh.drop(scored.staging)


def quarantine(sinks_: Sinks, scored: Scored, run_id: str) -> None:
    """Writes the invalid rows with reasons to the run's quarantine folder, pass or fail."""
    if scored.report["invalid_rows"]:
        sinks.quarantine_write(sinks_.quarantine(), quality.invalid_rows(scored.rows), run_id)


def store_rows_for_run(sinks_: Sinks, clean: DataFrame, run_id: str, at: dt.datetime) -> DataFrame:
    """The tagged clean rows to upsert; a replay leaves out those that current state already holds from its run."""
    tagged = loads.as_store_rows(loads.tag_run(clean, run_id, at))
    stored = sinks_.wh.read(sinks_.store)
    ours = stored.where(F.col("run_id") == F.lit(run_id))
    if ours.isEmpty():
        return tagged
    unsettled = loads.unsettled_keys(tagged, stored)
    if unsettled.isEmpty():
        rows = tagged.where(F.lit(False))
    else:
        rows = tagged.join(unsettled, "OrderID", "left_semi").select(*tagged.columns)
    if ours.where(F.col("OrderID").isNull()).isEmpty():
        rows = rows.unionByName(tagged.where(F.col("OrderID").isNull()))
    return rows


def load_sinks(sinks_: Sinks, clean: DataFrame, run_id: str, at: dt.datetime, history_upsert: bool = False) -> None:
    """Upserts the clean rows, read from their staging table, into current state and adds them to history."""
    first_load = sinks_.wh.read(sinks_.store).where(F.col("run_id") == F.lit(run_id)).isEmpty()
    tagged = loads.tag_run(clean, run_id, at)
    rows = loads.as_store_rows(tagged) if first_load else store_rows_for_run(sinks_, clean, run_id, at)
    sinks.keyed_upsert(sinks_.wh, sinks_.store, rows, stored=first_load)
    if history_upsert:
        rows = loads.as_history_rows(tagged)
        sinks.staged_upsert(
            sinks_.wh, sinks_.history, rows, run_id, partition_by=("load_date",), sort_within=sinks.HISTORY_LAYOUT
        )
    else:
        sinks.history_append(sinks_.wh, sinks_.history, tagged, run_id)


def _build(wh: Warehouse, models_: dict[str, DataFrame], threads: int = MODEL_THREADS) -> None:
    """Writes models, each replacing its table, ``threads`` Spark jobs at a time, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        pending = [pool.submit(wh.replace, name, df, comment=sinks.MODEL_COMMENT) for name, df in models_.items()]
        for job in pending:
            job.result()


def _on_staged(staged: DataFrame) -> dict[str, DataFrame]:
    """The models that are built on the staged one."""
    return {
        "active_status_counts": models.active_status_counts(staged),
        "total_by_status": models.total_by_status(staged),
        "order_tax": models.order_tax(staged),
        "order_percentages": models.order_percentages(staged),
    }


def _sizes(wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    """``model`` and ``rows`` of each table, from one job."""
    each = [wh.read(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("model"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, each)


def model_refresh(wh: Warehouse, store: DataFrame, threads: int = MODEL_THREADS) -> DataFrame:
    """Rebuilds the six models from current state, each replacing its table, and returns their sizes.

    The staged model is written first, then the five others at the same time.
    """
    wh.replace("staged_orders", models.staged_orders(store), comment=sinks.MODEL_COMMENT)
    _build(wh, _on_staged(wh.read("staged_orders")) | {"date_spine": models.date_spine(wh.spark)}, threads)
    return _sizes(wh, MODEL_TABLES)


def full_build(wh: Warehouse, at: dt.datetime, store: str = STORE) -> DataFrame:
    """Builds models, data tests and the status snapshot in the order in which they depend on each other.

    If a test of the staged model fails, the models built on it are skipped and
    keep their earlier tables. Returns ``node``, ``kind``, ``status`` and ``rows`` (a
    test's failures, else the table's size) for each of the thirteen nodes.
    """
    wh.replace("staged_orders", models.staged_orders(wh.read(store)), comment=sinks.MODEL_COMMENT)
    staged = wh.read("staged_orders")
    tests = [(r.check, "test", "pass" if r.passed else "fail", r.failures) for r in checks.check_suite(staged).collect()]
    dependent = _on_staged(staged)
    skipped = list(dependent) if any(status == "fail" for _, _, status, _ in tests) else []
    _build(wh, {name: df for name, df in dependent.items() if name not in skipped} | {"date_spine": models.date_spine(wh.spark)})
    snapshot_refresh(wh, at, store=store)
    built = [name for name in (*MODEL_TABLES, SNAPSHOT) if name not in skipped]
    kinds = {SNAPSHOT: "snapshot"}
    nodes = [(r.model, kinds.get(r.model, "model"), "success", r.rows) for r in _sizes(wh, built).collect()]
    nodes += [(name, "model", "skipped", None) for name in skipped]
    return wh.spark.createDataFrame([*nodes, *tests], "node string, kind string, status string, rows bigint")


def undo_run(sinks_: Sinks, run_id: str, key: str = "OrderID") -> DataFrame:
    """Takes a run out of both tables, and returns the keys of orders that are gone as they had no earlier row.

    Current state changes only in the key ranges that hold rows of the run.
    Undoing a run again changes nothing, so a stopped call is repeated whole.
    """
    wh = sinks_.wh
    store, history = wh.read(sinks_.store), wh.read(sinks_.history)
    loaded = store.where((F.col("run_id") == run_id) & F.col(key).isNotNull()).select(key).distinct()
    ours = F.col("run_id") == run_id
    if not store.where(ours).isEmpty():
        key_ranges.rewrite(wh, sinks_.store, key, ours, lambda rows: audit.run_rollback(rows, history, run_id, key))
    if not history.where(ours).isEmpty():
        sinks.lay_out_history(wh, sinks_.history, audit.without_run(history, run_id))
    # The version of current state that the run was in is still kept.
    return loaded.join(wh.read(sinks_.store).select(key), key, "left_anti")


def record_run(wh: Warehouse, ledger: str, record: DataFrame) -> None:
    """Adds a run record unless the ledger holds its run id; a ledger error is logged, never raised."""
    try:
        if wh.exists(ledger):
            record = new_records(record, wh.read(ledger))
        if not record.isEmpty():
            wh.append(ledger, record)
    except Exception:
        log.exception("could not record run in ledger %s", ledger)


def ledger_row(wh: Warehouse, ledger: str, run_id: str, record: DataFrame | None = None) -> DataFrame:
    """The ledger row of ``run_id`` in the job result columns; ``record``, if given, where the ledger has none."""
    if record is None:
        return wh.read(ledger).where(F.col("run_id") == F.lit(run_id)).select(*RESULT_COLUMNS)
    try:
        stored = wh.read(ledger).where(F.col("run_id") == F.lit(run_id)).select(*RESULT_COLUMNS)
        if not stored.isEmpty():
            return stored
    except Exception:
        log.exception("could not read ledger %s", ledger)
    return record.select(*RESULT_COLUMNS)


def _record(wh: Warehouse, ledger: str, run_id: str, at: dt.datetime, report: dict | None, success: bool,
            row_count: int | None = None) -> DataFrame:
    """Records the run and returns its ledger row."""
    spark = wh.spark
    if report is None:
        rec = run_record(spark, run_id, TABLE_NAME, 0, False, at)
    else:
        rec = run_record(
            spark,
            run_id,
            TABLE_NAME,
            report["clean_rows"] if row_count is None else row_count,
            success,
            at,
            report["quality_score"],
            report["invalid_rows"],
        )
    record_run(wh, ledger, rec)
    return ledger_row(wh, ledger, run_id, rec)


def _no_rows(wh: Warehouse) -> DataFrame:
    return wh.spark.createDataFrame([], LEDGER_SCHEMA).select(*RESULT_COLUMNS)


def daily_gated_load(
    sinks_: Sinks,
    batch: DataFrame | Callable[[], DataFrame],
    run_id: str,
    at: dt.datetime,
    threshold: float = quality.DEFAULT_THRESHOLD,
    dry_run: bool = False,
    raise_errors: bool = True,
    target_date: dt.date | None = None,
) -> DataFrame:
    """The deployed daily job; returns the run's ledger row.

    ``target_date`` labels the run in the log only; it never filters the batch.

    Dedup, score and quarantine the batch; a failed gate loads nothing and
    records the score. A passed gate upserts current state, appends
    history, rebuilds the models and runs the data checks. Any error after
    the gate (failing checks included; loads stay committed) records a crash
    row: no rows, not successful, no score. A dry run reads and writes
    nothing.
    """
    wh = sinks_.wh
    log.info("run %s for %s", run_id, target_date or at.date())
    if dry_run:
        log.info("dry run %s: nothing read or written", run_id)
        return _no_rows(wh)
    scored = None
    try:
        frame = batch() if callable(batch) else batch
        schema_gate(frame, for_models=True)
        scored = score_batch(sinks_, frame, run_id, threshold)
        quarantine(sinks_, scored, run_id)
        if not scored.passed:
            return _record(wh, sinks_.ledger, run_id, at, scored.report, success=False)
        load_sinks(sinks_, quality.clean_rows(scored.rows), run_id, at)
        model_refresh(wh, wh.read(sinks_.store))
        checks.assert_suite_passes(checks.check_suite(wh.read("staged_orders")))
        return _record(wh, sinks_.ledger, run_id, at, scored.report, success=True)
    except Exception:
        log.exception("run %s crashed", run_id)
        row = _record(wh, sinks_.ledger, run_id, at, None, success=False)
        if raise_errors:
            raise
        return row
    finally:
        release(sinks_, scored)


def strict_gated_load(
    sinks_: Sinks,
    batch: DataFrame | None,
    run_id: str,
    at: dt.datetime,
    threshold: float = quality.DEFAULT_THRESHOLD,
    keep_as: str | None = None,
) -> DataFrame:
    """The alternate flow: schema gate, dedup, profile, score, load both sinks and record.

    A missing column fails before any write. A failed gate is recorded and
    then raised as ``GateFailed``; a crash records nothing. No models run.
    ``keep_as`` names a new table in which the scored batch, with the reasons
    of its flagged rows, is kept whether or not the gate passes.
    """
    wh = sinks_.wh
    schema_gate(batch)
    scored = score_batch(sinks_, batch, run_id, threshold, keep_as)
    try:
        # One row per batch column reaches the driver, for the run log.
        for row in profile_columns(scored.rows.drop(rules.REASON_COLUMN)).collect():
            log.info("profile %s", row.asDict())
        quarantine(sinks_, scored, run_id)
        if not scored.passed:
            _record(wh, sinks_.ledger, run_id, at, scored.report, success=False)
            raise GateFailed(f"run {run_id} scored {scored.report['quality_score']}, below {threshold}")
        load_sinks(sinks_, quality.clean_rows(scored.rows), run_id, at)
        return _record(wh, sinks_.ledger, run_id, at, scored.report, success=True)
    finally:
        if keep_as is None:
            release(sinks_, scored)


def dual_upsert_load(
    sinks_: Sinks,
    batch: DataFrame,
    run_id: str,
    at: dt.datetime,
    threshold: float = quality.DEFAULT_THRESHOLD,
) -> bool:
    """The earlier entry point: on a passed gate, upsert both current state and history by key."""
    scored = score_batch(sinks_, batch, run_id, threshold)
    try:
        quarantine(sinks_, scored, run_id)
        if scored.passed:
            load_sinks(sinks_, quality.clean_rows(scored.rows), run_id, at, history_upsert=True)
    finally:
        release(sinks_, scored)
    return scored.passed


def snapshot_refresh(wh: Warehouse, at: dt.datetime, table: str = SNAPSHOT, store: str = STORE) -> DataFrame:
    """Stores the status snapshot as refreshed from current state at ``at``, and returns it.

    The first refresh opens one version per order. Keys that current state
    holds more than once are left alone until it holds them once. Closed
    versions are stored apart and never rewritten: a refresh reads and writes
    the open versions and adds those that it closed. A rerun at the same time
    changes no row.
    """
    source = snapshot.unique_source(wh.read(store))
    parts = wh.parts(table)
    if wh.exists(table):
        snapshot.check_time(wh.read(table), at)
        before = wh.read_parts(table, [part for part in parts if part.label == "open"]) if parts else wh.read(table)
    else:
        before = source.select(*snapshot.version_columns(F.lit(at).cast("timestamp"))).limit(0)
    closed = before.where(F.col("valid_to").isNotNull()).select(*snapshot.SNAPSHOT_COLUMNS)
    after = closed.unionByName(snapshot.merge_versions(before.where(F.col("valid_to").isNull()), source, at))
    number = 1 + max((part.number for part in parts), default=-1)
    numbered = after.withColumn(PART, F.when(F.col("valid_to").isNull(), number).otherwise(number + 1))
    kept = [part for part in parts if part.label == "closed"]
    wh.replace_parts(table, numbered, {number: "open", number + 1: "closed"}, kept)
    return wh.read(table)


def legacy_script_load(
    wh: Warehouse,
    batch: DataFrame,
    table: str,
    quarantine_path: str,
    threshold: float = quality.DEFAULT_THRESHOLD,
) -> None:
    """The original script: dedup, audit, quarantine the whole batch below the threshold, replace the table."""
    deduped = dedup.dedup_by_key(batch)
    whole = quality.batch_quarantine(deduped, threshold)
    if not whole.isEmpty():
        sinks.write_once(whole, quarantine_path)
    wh.replace(table, deduped)
