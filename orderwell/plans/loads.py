"""Writing batches into warehouse tables: upserts, appends, overwrites and layouts.

Each function computes the new rows with the operators and hands them to the
``Warehouse``; a replaced table switches to its new files only after they are
fully written, so a failed load leaves the previous table readable.
"""

from __future__ import annotations

import logging
import uuid
from typing import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import loads
from orderwell.plans import key_ranges
from orderwell.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# Comment stamped on every rebuilt model table.
MODEL_COMMENT = "UPDATED by dbt"

# Sort order of the current-state layout for lookups.
LOOKUP_LAYOUT = ("OrderDate", "Region", "CustomerName", "OrderID", "Status")

# Sort order inside each history day.
HISTORY_LAYOUT = ("run_id", "OrderID")


def _empty(df: DataFrame) -> bool:
    return df.isEmpty()


class _Held:
    """Keeps a batch cached while a load checks it and writes it, so it is computed once.

    Cached blocks lost with an executor are recomputed from the batch's plan,
    which is deterministic, so the load still sees the same rows. A batch that is
    already stored in files is read again instead, as far as each step needs it.
    """

    def __init__(self, df: DataFrame, stored: bool = False):
        self.stored = stored
        self.df = df if stored else df.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        if not self.stored:
            self.df.unpersist()


def keyed_upsert(wh: Warehouse, table: str, batch: DataFrame, key: str = "OrderID", stored: bool = False) -> None:
    """Replaces stored rows whose key is in ``batch``, then adds the batch rows.

    An empty batch changes nothing; a batch without the key column raises
    before anything is read. The table is kept in ranges of its key, so this
    reads and rewrites only the ranges that the batch has keys in. ``stored`` tells
    that the batch is read from files and need not be cached.
    """
    if key not in batch.columns:
        raise loads.MissingKeyError(f"batch has no key column {key!r}")
    with _Held(batch, stored) as held:
        if not _empty(held):
            key_ranges.upsert(wh, table, held, key)


def staged_upsert(wh: Warehouse, table: str, batch: DataFrame, run_id: str, key: str = "OrderID",
                  partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> None:
    """``keyed_upsert`` through a staging table named by run id, dropped on success or failure.

    Staging fixes the batch once, so the delete side and the insert side of
    the upsert read the same rows even if the batch's source is recomputed.
    With ``partition_by`` the whole table is rewritten, in folders by these columns.
    """
    if key not in batch.columns:
        raise loads.MissingKeyError(f"batch has no key column {key!r}")
    staging = f"staging_{run_id.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    wh.save_managed(staging, batch)
    try:
        staged = wh.read(staging)
        if _empty(staged):
            return
        if partition_by:
            stored = wh.read(table)
            wh.replace(table, loads.keyed_upsert(stored, staged.select(*stored.columns), key), partition_by, sort_within)
        else:
            key_ranges.upsert(wh, table, staged, key)
    finally:
        wh.drop(staging)


def table_append(wh: Warehouse, table: str, batch: DataFrame) -> None:
    """Adds every batch row; creates the table from the batch's columns when absent; empty adds nothing."""
    with _Held(batch) as held:
        if _empty(held):
            return
        wh.append(table, held)


def history_append(wh: Warehouse, table: str, tagged: DataFrame, run_id: str | None = None) -> None:
    """Appends a tagged batch by load day, unless its run id is already in the table.

    New tables are laid out in folders by ``load_date`` and sorted by run and
    key inside each day, so day filters prune folders and key lookups skip
    row groups. ``run_id`` is given for a batch of one run that is read from files:
    the run is then looked up once, and the batch need not be cached.
    """
    rows = loads.as_history_rows(tagged)
    if wh.exists(table):
        if run_id is None:
            rows = loads.skip_committed_run(rows, wh.read(table))
        elif not wh.read(table).where(F.col("run_id") == F.lit(run_id)).isEmpty():
            return
    with _Held(rows, stored=run_id is not None) as held:
        if _empty(held):
            return
        if not wh.exists(table) or not wh.owns(table):
            current = wh.read(table).unionByName(held) if wh.exists(table) else held
            lay_out_history(wh, table, current)
            return
        wh.append(table, held, partition_by=("load_date",), sort_within=HISTORY_LAYOUT)


def lay_out_history(wh: Warehouse, table: str, history: DataFrame, rows_per_file: int = 1_000_000) -> None:
    """Stores a history table in the warehouse in the day-folder layout.

    Rows are range-partitioned on day, run and key before the write, so each
    task writes a contiguous, sorted slice: a few balanced files per day
    instead of one small file per day from every task. The files go to a new
    folder and the table switches once.
    """
    wh.replace(table, history, ("load_date",), HISTORY_LAYOUT, maxRecordsPerFile=str(rows_per_file))


def compact_history(wh: Warehouse, table: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrites a history table into few, large, sorted files per load day; no row changes.

    Readers never see a mix of compacted and uncompacted days: the table
    switches to the rewritten folder in one step.
    """
    lay_out_history(wh, table, wh.read(table), rows_per_file)


def table_overwrite(wh: Warehouse, table: str, df: DataFrame, comment: str = MODEL_COMMENT) -> None:
    """Replaces the whole table with ``df`` in one catalog switch and stamps its comment."""
    wh.replace(table, df, comment=comment)


def lookup_layout(wh: Warehouse, table: str, df: DataFrame, files: int | None = None) -> None:
    """Rewrites a current-state table for lookups by order date, region, customer, or key and status.

    Rows are range-partitioned and sorted by all of these, so a busy date
    spreads over several files and Parquet min/max statistics skip files and
    row groups for date and region filters; bloom filters on ``CustomerName``
    and ``OrderID`` let equality lookups skip the rest. The number of files
    follows the size of the data, unless ``files`` gives it.
    """
    ranges = (files, *LOOKUP_LAYOUT) if files else LOOKUP_LAYOUT
    laid = df.repartitionByRange(*ranges).sortWithinPartitions(*LOOKUP_LAYOUT)
    filters = {f"parquet.bloom.filter.enabled#{column}": "true" for column in ("CustomerName", "OrderID")}
    wh.replace(table, laid, **filters)


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Writes ``df`` to ``path`` unless a previous attempt already did; returns whether it wrote.

    Never overwrites: a retried run finds its own earlier output and keeps
    it. An attempt that failed left no ``_SUCCESS`` file; its rows are then
    written next to what it left, unless that holds rows already. Any other
    write error propagates and fails the job.
    """
    try:
        df.write.mode("errorifexists").format(fmt).save(path)
        return True
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            if _complete(df.sparkSession, path):
                log.info("output %s already written by an earlier attempt", path)
                return False
            if _holds_rows(df.sparkSession, path, fmt):
                raise RuntimeError(f"{path} holds part of an unfinished write; move it away and run again") from err
            df.write.mode("append").format(fmt).save(path)
            return True
        raise


def _complete(spark: SparkSession, path: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _holds_rows(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        return not spark.read.format(fmt).load(path).isEmpty()
    except AnalysisException:
        return False


def quarantine_write(quarantine_root: str, invalid: DataFrame, run_id: str) -> str | None:
    """Writes a run's invalid rows with their reasons to ``<root>/run_id=<R>``; nothing when there are none."""
    if _empty(invalid):
        return None
    path = f"{quarantine_root.rstrip('/')}/run_id={run_id}"
    write_once(invalid, path)
    return path


def evolve_append(wh: Warehouse, table: str, batch: DataFrame) -> None:
    """Appends a batch whose columns may be new: the table gains them, older rows read NULL."""
    if not wh.exists(table):
        wh.replace(table, batch)
        return
    current = wh.read(table).columns
    added = [f for f in batch.schema.fields if f.name not in current]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        wh.add_columns(table, columns)
    full = wh.read(table).columns
    aligned = batch.select(*[F.col(f"`{c}`") if c in batch.columns else F.lit(None).alias(c) for c in full])
    wh.append(table, aligned.select(*[F.col(f"`{c}`").cast(wh.read(table).schema[c].dataType) for c in full]))
