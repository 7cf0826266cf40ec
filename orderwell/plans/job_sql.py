"""Reference SQL (DuckDB dialect) for the write-path queries: what each table holds afterwards."""

from orderwell.plans.batch_sql import FEED_COLUMNS, REASON_SQL, tie_break
from orderwell.plans.history_sql import CLEAN_CTE, ORDER_COLUMNS, RUN_ID_SQL, RUN_TIME_SQL, _staged
from orderwell.plans.model_sql import STAGED_CTE, STORE_COLUMNS, _ID_NOT_POSITIVE

HISTORY_COLUMNS = STORE_COLUMNS + ", load_date"

# UTC day of the fixed load time.
RUN_DAY_SQL = "DATE '2026-07-01'"

KEYED_UPSERT_SQL = f"""WITH {CLEAN_CTE}
SELECT {STORE_COLUMNS} FROM order_store WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM batch_keys)
UNION ALL
SELECT {ORDER_COLUMNS}, {RUN_ID_SQL}, {RUN_TIME_SQL} FROM clean"""

HISTORY_APPEND_SQL = f"""WITH {CLEAN_CTE}
SELECT {HISTORY_COLUMNS} FROM order_history
UNION ALL
SELECT {ORDER_COLUMNS}, {RUN_ID_SQL}, {RUN_TIME_SQL}, {RUN_DAY_SQL} FROM clean
WHERE NOT EXISTS (SELECT 1 FROM order_history WHERE run_id = {RUN_ID_SQL})"""

HISTORY_FOR_DAYS_SQL = f"""SELECT {HISTORY_COLUMNS} FROM order_history
WHERE load_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-07'"""

_REPORT = """report AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE quarantine_reason <> '') AS invalid FROM annotated),
scored AS (
  SELECT total, invalid, total - invalid AS clean,
    CASE WHEN total = 0 THEN 0.0 ELSE ((2000 * (total - invalid) + total) // (2 * total)) / 10.0 END AS score,
    (total > 0 AND (total - invalid) * 100.0 >= 80.0 * total) AS passed
  FROM report)"""

RUN_LEDGER_SQL = f"""WITH {CLEAN_CTE}, {_REPORT}
SELECT run_id, table_name, row_count, success, recorded_at, quality_score, invalid_rows FROM pipeline_runs
UNION ALL
SELECT {RUN_ID_SQL}, 'orders', clean::BIGINT, passed, {RUN_TIME_SQL}, score::DECIMAL(5,1), invalid::BIGINT
FROM scored WHERE {RUN_ID_SQL} NOT IN (SELECT run_id FROM pipeline_runs)"""

INCREMENTAL_APPEND_SQL = f"""WITH {STAGED_CTE}, once AS (SELECT Status, count(*)::BIGINT AS total_status FROM staged GROUP BY Status)
SELECT * FROM once UNION ALL SELECT * FROM once UNION ALL SELECT * FROM once"""

MODEL_REFRESH_SQL = f"""WITH {STAGED_CTE}
SELECT 'staged_orders' AS model, count(*)::BIGINT AS rows FROM staged
UNION ALL SELECT 'active_status_counts', count(*) FROM (SELECT DISTINCT Status FROM staged WHERE Status IS NOT NULL AND Status <> 'Cancelled')
UNION ALL SELECT 'total_by_status', count(*) FROM (SELECT DISTINCT Status FROM staged)
UNION ALL SELECT 'order_tax', count(*) FROM staged
UNION ALL SELECT 'order_percentages', count(*) FROM staged
UNION ALL SELECT 'date_spine', (DATE '2030-12-31' - DATE '2026-01-01')::BIGINT"""

_NEW_STORE = f"""new_store AS (
  SELECT {ORDER_COLUMNS} FROM order_store WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM batch_keys)
  UNION ALL SELECT {ORDER_COLUMNS} FROM clean),
new_staged AS ({_staged('new_store')}),
suite AS (
  SELECT count(*) FILTER (WHERE OrderID IS NULL OR CustomerName IS NULL OR Status IS NULL
                          OR {_ID_NOT_POSITIVE} OR TotalAmount <= 0) AS bad FROM new_staged)"""

DAILY_GATED_LOAD_SQL = f"""WITH {CLEAN_CTE}, {_REPORT}, {_NEW_STORE}
SELECT {RUN_ID_SQL} AS run_id, 'orders' AS table_name,
  (CASE WHEN passed AND bad > 0 THEN 0 ELSE clean END)::BIGINT AS row_count,
  (passed AND bad = 0) AS success,
  (CASE WHEN passed AND bad > 0 THEN NULL ELSE score END)::DECIMAL(5,1) AS quality_score,
  (CASE WHEN passed AND bad > 0 THEN NULL ELSE invalid END)::BIGINT AS invalid_rows
FROM scored, suite"""

STRICT_GATED_LOAD_SQL = f"""WITH {CLEAN_CTE}, {_REPORT}
SELECT {RUN_ID_SQL} AS run_id, 'orders' AS table_name, clean::BIGINT AS row_count, passed AS success,
  score::DECIMAL(5,1) AS quality_score, invalid::BIGINT AS invalid_rows
FROM scored"""

DUAL_UPSERT_LOAD_SQL = f"""WITH {CLEAN_CTE}, {_REPORT}
SELECT {HISTORY_COLUMNS} FROM order_history
WHERE NOT (SELECT passed FROM scored) OR OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM batch_keys)
UNION ALL
SELECT {ORDER_COLUMNS}, {RUN_ID_SQL}, {RUN_TIME_SQL}, {RUN_DAY_SQL} FROM clean WHERE (SELECT passed FROM scored)"""


def _backfill_sql(per_file: bool) -> str:
    """Current state after one gated run per export day (or file), in run order."""
    day = ("coalesce(try_strptime(regexp_extract(export_id, 'orders_([0-9]{8})', 1), '%Y%m%d')::DATE, "
           "DATE '1970-01-01')")
    if per_file:
        label = "export_id"
        offset = "coalesce(try_cast(nullif(regexp_extract(export_id, '^shop([0-9]+)/', 1), '') AS BIGINT), 0)"
    else:
        label = f"strftime({day}, '%Y-%m-%d')"
        offset = "0"
    order = "export_id ASC NULLS LAST, line_no ASC NULLS LAST, " + tie_break(FEED_COLUMNS, ("OrderID", "export_id", "line_no"))
    return f"""WITH runs AS (
  SELECT *, {label} AS _run,
    md5('orders:' || {label}) AS _h,
    make_timestamptz(epoch_us(({day})::TIMESTAMP) + ({offset} + 6 * 3600)::BIGINT * 1000000) AS loaded_at
  FROM order_feed),
tagged AS (
  SELECT * EXCLUDE (_h), substr(_h, 1, 8) || '-' || substr(_h, 9, 4) || '-' || substr(_h, 13, 4) || '-' ||
         substr(_h, 17, 4) || '-' || substr(_h, 21, 12) AS run_id
  FROM runs),
per_run AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY _run, OrderID ORDER BY {order}) AS _rank FROM tagged)
  WHERE _rank = 1),
annotated AS (SELECT *, {REASON_SQL} AS quarantine_reason FROM per_run),
scores AS (
  SELECT _run, count(*) AS total, count(*) FILTER (WHERE quarantine_reason <> '') AS invalid
  FROM annotated GROUP BY _run),
clean AS (
  SELECT a.* FROM annotated a JOIN scores s USING (_run)
  WHERE a.quarantine_reason = '' AND (s.total - s.invalid) * 100.0 >= 80.0 * s.total),
latest AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY epoch(loaded_at) // 86400 DESC, _run DESC) AS _rank
    FROM clean WHERE OrderID IS NOT NULL) WHERE _rank = 1)
SELECT {STORE_COLUMNS} FROM order_store
WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM latest)
UNION ALL SELECT {STORE_COLUMNS} FROM latest
UNION ALL SELECT {STORE_COLUMNS} FROM clean WHERE OrderID IS NULL"""


EXPORT_BACKFILL_SQL = _backfill_sql(per_file=False)

# Streaming ingestion ends in the same state as a backfill with one run per file.
FEED_STREAM_INGEST_SQL = _backfill_sql(per_file=True)

# Compaction changes files, never rows.
HISTORY_COMPACTION_SQL = f"SELECT {HISTORY_COLUMNS} FROM order_history"

_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("loaded_at", "run_id", *ORDER_COLUMNS.split(", ")))

RUN_ROLLBACK_SQL = f"""WITH latest AS (SELECT run_id FROM order_history ORDER BY loaded_at DESC, run_id DESC LIMIT 1),
others AS (SELECT {STORE_COLUMNS} FROM order_store WHERE run_id NOT IN (FROM latest)),
earlier AS (
  SELECT {STORE_COLUMNS}, row_number() OVER (PARTITION BY OrderID ORDER BY {_NEWEST_FIRST}) AS n
  FROM order_history WHERE run_id NOT IN (FROM latest)
    AND OrderID IN (SELECT OrderID FROM order_store WHERE run_id IN (FROM latest))
    AND OrderID NOT IN (SELECT OrderID FROM others WHERE OrderID IS NOT NULL))
SELECT {STORE_COLUMNS} FROM others UNION ALL SELECT {STORE_COLUMNS} FROM earlier WHERE n = 1"""
