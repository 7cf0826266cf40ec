"""Slowly changing dimension (type 2) snapshots of order status.

A version opens when a key is first seen or its ``Status`` changes
(NULL-safe, exact text); other changes keep the open version. ``valid_to`` is
exclusive and NULL while a version is open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.ordering import total_order
from orderwell.functions.text import to_order_date
from orderwell.functions.time import utc_date, whole_seconds_between
from orderwell.operators.loads import STORE_COLUMNS

TRACKED = "Status"

# Columns of a snapshot table, in order.
SNAPSHOT_COLUMNS = (*STORE_COLUMNS, "order_date", "scd_id", "updated_at", "valid_from", "valid_to")


class SnapshotTimeError(ValueError):
    """A refresh time earlier than the last snapshot time."""


def scd_id(key: Column | str, valid_from: Column | str) -> Column:
    """A version id unique per key and version start: MD5 of both, the time as epoch microseconds."""
    key = F.col(key) if isinstance(key, str) else key
    valid_from = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat_ws("|", key, F.unix_micros(valid_from).cast("string")))


def unique_source(store: DataFrame, key: str = "OrderID") -> DataFrame:
    """Source rows whose key is non-null and held by exactly one row.

    A count per key (partial aggregation, so a hot key costs one row per
    task) is joined back; keys held twice are dropped.
    """
    keyed = store.where(F.col(key).isNotNull())
    singles = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select(key)
    return keyed.join(singles, key, "left_semi").select(*store.columns)


def snapshot_changes(source: DataFrame, snapshot: DataFrame, key: str = "OrderID") -> DataFrame:
    """Each source key labelled ``new``, ``changed`` or ``unchanged`` against its open versions.

    A key with several open versions has changed if any of them has another
    status. One aggregate per key over both tables finds the labels.
    """
    status = F.struct(F.col(TRACKED))
    opens = snapshot.where(F.col("valid_to").isNull()).select(key, status.alias("_open"), F.lit(None).alias("_now"))
    both = source.select(key, F.lit(None).alias("_open"), status.alias("_now")).unionByName(opens)
    found = both.groupBy(key).agg(F.max("_now").alias("_now"), F.min("_open").alias("_low"), F.max("_open").alias("_high"))
    same = F.col("_low").eqNullSafe(F.col("_now")) & F.col("_high").eqNullSafe(F.col("_now"))
    change = F.when(F.col("_low").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return found.where(F.col("_now").isNotNull()).select(key, change.alias("change"))


def version_columns(at: Column, key: str = "OrderID") -> list[Column | str]:
    """A source row as a snapshot version opening at ``at``."""
    return [
        *STORE_COLUMNS,
        to_order_date("OrderDate").alias("order_date"),
        scd_id(key, at).alias("scd_id"),
        at.alias("updated_at"),
        at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    ]


def check_time(snapshot: DataFrame, at: dt.datetime) -> None:
    """Raises ``SnapshotTimeError`` when ``at`` is earlier than the latest ``updated_at``."""
    last = snapshot.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    at_utc = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    if last is not None and round(at_utc.timestamp() * 1_000_000) < last:
        raise SnapshotTimeError(f"snapshot time {at} is earlier than the last snapshot")


def merge_versions(opens: DataFrame, source: DataFrame, at: dt.datetime, key: str = "OrderID") -> DataFrame:
    """Open versions after a refresh at ``at``, and those that it opens.

    ``source`` has unique, non-null keys. Each open version is judged on its own:
    it closes if the source has its key with another status. A key gets one new
    version if any of its versions closed or it had none. Both tables meet in
    one shuffle by key; a key has a row for each open version, normally one.
    """
    when = F.lit(at).cast("timestamp")
    both = opens.select(*SNAPSHOT_COLUMNS, F.lit(False).alias("_new")).unionByName(
        source.select(*version_columns(when, key), F.lit(True).alias("_new"))
    )
    per_key = Window.partitionBy(key)
    now = F.max(F.when(F.col("_new"), F.struct(TRACKED))).over(per_key)
    closes = ~F.col("_new") & F.col("_now").isNotNull() & ~F.col(TRACKED).eqNullSafe(F.col(f"_now.{TRACKED}"))
    judged = both.withColumn("_now", now).withColumn("_closes", closes)
    had_none = F.count_if(~F.col("_new")).over(per_key) == 0
    stays = ~F.col("_new") | had_none | (F.count_if("_closes").over(per_key) > 0)
    after = judged.withColumn("_stays", stays).where("_stays")
    return after.withColumn("valid_to", F.when(F.col("_closes"), when)).select(*SNAPSHOT_COLUMNS)


def scd2_refresh(snapshot: DataFrame, source: DataFrame, at: dt.datetime, key: str = "OrderID") -> DataFrame:
    """The whole snapshot after a refresh at ``at`` from a source with unique, non-null keys.

    Raises ``SnapshotTimeError`` when ``at`` is earlier than the latest
    ``updated_at``; a rerun at the same time changes nothing.
    """
    check_time(snapshot, at)
    closed = snapshot.where(F.col("valid_to").isNotNull()).select(*SNAPSHOT_COLUMNS)
    return closed.unionByName(merge_versions(snapshot.where(F.col("valid_to").isNull()), source, at, key))


def status_backlog_daily(snapshot: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every UTC day, from the first version's day to the last's.

    Starts and ends of versions are summed per status and day, then running sums
    are stretched to the next day with a change. So the rows that are shuffled
    and the rows that are built follow the number of statuses and days, not of versions.
    """
    last = snapshot.agg(F.max("valid_from").alias("last")).select(utc_date("last")).first()
    if last[0] is None:
        return snapshot.select(F.lit(None).cast("date").alias("day"), TRACKED, F.lit(0).cast("long").alias("orders")).limit(0)
    steps = F.array(
        F.struct(utc_date("valid_from").alias("day"), F.lit(1).alias("step")),
        F.struct(utc_date("valid_to").alias("day"), F.lit(-1).alias("step")),
    )
    changes = snapshot.select(TRACKED, F.inline(steps)).where(F.col("day") <= F.lit(last[0]))
    changes = changes.groupBy(TRACKED, "day").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy(TRACKED).orderBy("day")
    standing = changes.select(
        TRACKED,
        "day",
        F.sum("step").over(in_order).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last[0])).alias("until"),
    ).where("orders > 0")
    return standing.select(F.explode(F.sequence("day", "until")).alias("day"), TRACKED, "orders")


def snapshot_as_of(snapshot: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each key that was valid at ``at`` (``valid_to`` exclusive)."""
    t = F.lit(at).cast("timestamp")
    return snapshot.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def time_in_status(snapshot: DataFrame, key: str = "OrderID") -> DataFrame:
    """Per version: whole seconds it lasted (NULL while open) and the status that followed.

    "Next" is by ``valid_from`` within the key, so this is a window per key;
    a key holds one row per status version, which the refresh schedule bounds
    (one version per refresh at most), however many rows the table has.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    return snapshot.select(
        key,
        TRACKED,
        "valid_from",
        "valid_to",
        whole_seconds_between("valid_from", "valid_to").alias("seconds_in_status"),
        F.lead(TRACKED).over(window).alias("next_status"),
    )


def status_transitions(snapshot: DataFrame, key: str = "OrderID") -> DataFrame:
    """How often a key's consecutive versions moved from one status to the next."""
    window = Window.partitionBy(key).orderBy("valid_from")
    steps = snapshot.select(
        F.lag(F.struct(F.col(TRACKED))).over(window).alias("_prev"),
        F.col(TRACKED).alias("to_status"),
    ).where(F.col("_prev").isNotNull())
    return steps.groupBy(F.col(f"_prev.{TRACKED}").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def snapshot_backfill(history: DataFrame, key: str = "OrderID") -> DataFrame:
    """The snapshot that daily refreshes from history would build, computed in one pass.

    Replaying one refresh per load day ``d`` at ``T_d`` (the day's latest
    load time) from ``history_as_of(T_d)`` is equivalent to: take each key's
    newest row of every day it was loaded, and open a version on the first
    such day and on every day whose status differs from the key's previous
    loaded day. So instead of a loop of refresh jobs this is one reduction to
    a row per key and day, a join with the (calendar-bounded) day table and
    two window passes per key over at most one row per day.
    """
    days = history.groupBy("load_date").agg(F.max("loaded_at").alias("_t"))
    ordering = total_order(history.columns, [F.col("loaded_at").desc(), F.col("run_id").desc()], [key, "load_date", "loaded_at", "run_id"])
    daily = Window.partitionBy(key, "load_date").orderBy(*ordering)
    day_end = (
        history.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(daily))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    with_t = day_end.join(F.broadcast(days), "load_date")
    by_day = Window.partitionBy(key).orderBy("load_date")
    opened = with_t.withColumn("_prev", F.lag(F.struct(F.col(TRACKED))).over(by_day)).where(
        F.col("_prev").isNull() | ~F.col(TRACKED).eqNullSafe(F.col(f"_prev.{TRACKED}"))
    )
    versions = opened.select(*version_columns(F.col("_t"), key))
    by_start = Window.partitionBy(key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_start)).select(*SNAPSHOT_COLUMNS)
