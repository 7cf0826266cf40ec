"""Batch-to-table operators: tagging, unions and keyed replacement.

These compute the rows of a load; writing them is the warehouse's job, so
each result can be checked before any table changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.time import utc_date
from orderwell.operators.dedup import incoming_keys
from orderwell.operators.models import ORDER_COLUMNS

# Columns of the current-state table: the order columns and the run tags.
STORE_COLUMNS = (*ORDER_COLUMNS, "run_id", "loaded_at")

# Columns of the history table: current state plus the load day.
HISTORY_COLUMNS = (*STORE_COLUMNS, "load_date")


class MissingKeyError(ValueError):
    """A batch to be upserted lacks its key column."""


def tag_run(df: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Adds one ``run_id`` and one ``loaded_at`` to every row; nothing else changes."""
    return df.withColumns(
        {"run_id": F.lit(run_id).cast("string"), "loaded_at": F.lit(loaded_at).cast("timestamp")}
    )


def as_store_rows(tagged: DataFrame) -> DataFrame:
    """A tagged batch in the current-state columns (export bookkeeping dropped)."""
    return tagged.select(*STORE_COLUMNS)


def as_history_rows(tagged: DataFrame) -> DataFrame:
    """A tagged batch in the history columns, ``load_date`` being the UTC day of ``loaded_at``."""
    return tagged.select(*STORE_COLUMNS, utc_date("loaded_at").alias("load_date"))


def union_batches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of stored rows and a batch, columns matched by name in the stored order."""
    return stored.unionByName(batch.select(*stored.columns))


def _require_key(df: DataFrame, key: str) -> None:
    if key not in df.columns:
        raise MissingKeyError(f"batch has no key column {key!r}")


def surviving_rows(stored: DataFrame, batch: DataFrame, key: str = "OrderID") -> DataFrame:
    """Stored rows a load leaves alone: NULL keys, and keys the batch does not hold.

    NULL-key rows never join anything, so they skip the shuffle instead of
    all hashing to one partition; the rest is a left anti join that adaptive
    execution turns into a broadcast when the batch keys prove small.
    """
    _require_key(batch, key)
    keyed = stored.where(F.col(key).isNotNull()).join(incoming_keys(batch, key), key, "left_anti")
    return keyed.select(*stored.columns).unionByName(stored.where(F.col(key).isNull()))


def replaced_rows(stored: DataFrame, batch: DataFrame, key: str = "OrderID") -> DataFrame:
    """One row: how many stored rows a load would replace (repeats each count)."""
    _require_key(batch, key)
    hit = stored.where(F.col(key).isNotNull()).join(incoming_keys(batch, key), key, "left_semi")
    return hit.agg(F.count(F.lit(1)).alias("replaced_rows"))


def keyed_upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str = "OrderID",
    deal: Callable[[DataFrame], DataFrame] | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """The table after replacing stored rows whose key is in the batch, then adding the batch.

    Repeated and NULL batch keys are all added; stored NULL-key rows stay.
    ``deal`` may deal the rows of both to the tasks that write them, by columns
    ``dealt_by`` that follow from the key. Keys are then looked up where the rows
    already are, so that each row is shuffled once.
    """
    _require_key(batch, key)
    if deal is None:
        return surviving_rows(stored, batch, key).unionByName(batch.select(*stored.columns))
    both = stored.withColumn("_new", F.lit(False)).unionByName(batch.select(*stored.columns, F.lit(True).alias("_new")))
    # Rows without a key are never compared; their hash keeps them from being one large group.
    alone = F.when(F.col(key).isNull(), F.xxhash64(*stored.columns))
    replaced = F.max("_new").over(Window.partitionBy(*dealt_by, key, alone))
    rows = deal(both).withColumn("_replaced", replaced)
    return rows.where(F.col(key).isNull() | F.col("_new") | ~F.col("_replaced")).drop("_new", "_replaced")


def unsettled_keys(batch: DataFrame, stored: DataFrame, key: str = "OrderID") -> DataFrame:
    """The non-null batch keys for which an upsert would change ``stored``.

    Left out are keys that both hold once, in equal rows. Only keys and row hashes are shuffled.
    """
    columns = stored.columns
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("row")
    both = stored.select(key, row, F.lit(False).alias("new")).unionByName(batch.select(key, row, F.lit(True).alias("new")))
    by_key = both.where(F.col(key).isNotNull()).groupBy(key)
    counts = by_key.agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("old"), F.min("row").alias("low"), F.max("row").alias("high"))
    return counts.where((F.col("new") > 0) & ~((F.col("new") == 1) & (F.col("old") == 1) & (F.col("low") == F.col("high")))).select(key)


def skip_committed_run(batch: DataFrame, target: DataFrame, run_column: str = "run_id") -> DataFrame:
    """The batch rows whose run id the target does not hold yet (a retried append adds nothing)."""
    runs = target.select(run_column).where(F.col(run_column).isNotNull()).distinct()
    return batch.join(runs, run_column, "left_anti").select(*batch.columns)

