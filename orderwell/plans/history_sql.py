"""Reference SQL (DuckDB dialect) for the batch-with-table, history and snapshot queries."""

from orderwell.plans.batch_sql import ANNOTATED_CTE, FEED_COLUMNS, tie_break
from orderwell.plans.model_sql import STAGED_COLUMNS, STORE_COLUMNS, _unsigned
from orderwell.functions.keys import NULL_FIELD

# Fixed run id and load time of the single-batch loads (see orderwell.plans.params).
RUN_ID_SQL = "'6f1c2a9e-4b7d-4e15-9a3c-2d8e5f7b1a04'"
RUN_TIME_SQL = "TIMESTAMPTZ '2026-07-01 06:00:00+00'"

ORDER_COLUMNS = (
    "OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice, TotalAmount, OrderDate, Region, Status, Discount"
)

CLEAN_CTE = ANNOTATED_CTE + f""",
clean AS (SELECT {FEED_COLUMNS} FROM annotated WHERE quarantine_reason = ''),
batch_keys AS (SELECT DISTINCT OrderID FROM clean WHERE OrderID IS NOT NULL)"""

TAG_RUN_SQL = f"WITH {CLEAN_CTE} SELECT {FEED_COLUMNS}, {RUN_ID_SQL} AS run_id, {RUN_TIME_SQL} AS loaded_at FROM clean"

UNION_BATCHES_SQL = f"""WITH {CLEAN_CTE}
SELECT {STORE_COLUMNS} FROM order_store
UNION ALL
SELECT {ORDER_COLUMNS}, {RUN_ID_SQL}, {RUN_TIME_SQL} FROM clean"""

SURVIVING_ROWS_SQL = f"""WITH {CLEAN_CTE}
SELECT {STORE_COLUMNS} FROM order_store
WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM batch_keys)"""

REPLACED_ROWS_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*)::BIGINT AS replaced_rows FROM order_store WHERE OrderID IN (SELECT OrderID FROM batch_keys)"""

_MARK = "(SELECT max(OrderID) FROM order_store)"

ABOVE_WATERMARK_SQL = f"""WITH {CLEAN_CTE}
SELECT {FEED_COLUMNS} FROM clean WHERE OrderID IS NOT NULL AND ({_MARK} IS NULL OR OrderID > {_MARK})"""

MISSED_BY_WATERMARK_SQL = f"""WITH {CLEAN_CTE}
SELECT OrderID, CASE WHEN OrderID IN (SELECT OrderID FROM order_store WHERE OrderID IS NOT NULL)
                     THEN 'update' ELSE 'late' END AS kind
FROM batch_keys WHERE OrderID <= {_MARK}"""


def _staged(source: str, extra: str = "") -> str:
    return f"""SELECT md5(coalesce(OrderID, '{NULL_FIELD}') || '-' || coalesce(CustomerName, '{NULL_FIELD}')) AS order_sk,
         OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice,
         CASE WHEN {_unsigned('TotalAmount')} THEN try_cast(TotalAmount AS DOUBLE) END AS TotalAmount,
         OrderDate, Region, Status, Discount{extra}
  FROM {source}"""


INCREMENTAL_BY_KEY_SQL = f"""WITH {CLEAN_CTE},
target AS ({_staged('order_store')}),
source AS ({_staged('clean')}),
fresh AS (SELECT * FROM source WHERE OrderID IS NOT NULL
          AND ((SELECT max(OrderID) FROM target) IS NULL OR OrderID > (SELECT max(OrderID) FROM target)))
SELECT {STAGED_COLUMNS} FROM target
WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM fresh)
UNION ALL
SELECT {STAGED_COLUMNS} FROM fresh"""

HISTORY_COLUMNS = STORE_COLUMNS + ", load_date"
_LATEST_ORDER = "loaded_at DESC, run_id DESC, " + tie_break(HISTORY_COLUMNS, ("OrderID", "loaded_at", "run_id"))

_NEWEST = """SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY """ + _LATEST_ORDER + """) AS _rank
    FROM {src} WHERE OrderID IS NOT NULL) WHERE _rank = 1
  UNION ALL SELECT * FROM {src} WHERE OrderID IS NULL"""

INCREMENTAL_BY_LOADED_AT_SQL = f"""WITH
earlier AS (SELECT * FROM order_history WHERE load_date <= DATE '2025-11-30'),
target_rows AS ({_NEWEST.format(src='earlier')}),
target AS ({_staged('target_rows', ', loaded_at')}),
later AS (SELECT * FROM order_history WHERE load_date > DATE '2025-11-30'
          AND loaded_at > (SELECT max(loaded_at) FROM target)),
source_rows AS ({_NEWEST.format(src='later')}),
source AS ({_staged('source_rows', ', loaded_at')})
SELECT {STAGED_COLUMNS}, loaded_at FROM target
WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM source WHERE OrderID IS NOT NULL)
UNION ALL
SELECT {STAGED_COLUMNS}, loaded_at FROM source"""

_LATEST = """SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY """ + _LATEST_ORDER + """) AS _rank
  FROM order_history WHERE OrderID IS NOT NULL{cond}) WHERE _rank = 1"""

LATEST_PER_KEY_SQL = _LATEST.format(cols=STORE_COLUMNS, cond="")

HISTORY_AS_OF_SQL = _LATEST.format(cols=STORE_COLUMNS, cond=" AND loaded_at <= TIMESTAMPTZ '2025-11-15 12:00:00+00'")

_COMPARED = ("CustomerName", "Email", "ProductName", "Quantity", "UnitPrice", "TotalAmount", "OrderDate", "Region", "Status", "Discount", "run_id")

STORE_HISTORY_DRIFT_SQL = f"""WITH
latest AS ({_LATEST.format(cols=STORE_COLUMNS, cond='')}),
counts AS (SELECT OrderID, count(*) AS n FROM order_store WHERE OrderID IS NOT NULL GROUP BY OrderID),
single AS (SELECT s.* FROM order_store s JOIN counts c USING (OrderID) WHERE c.n = 1),
keys AS (SELECT OrderID FROM counts UNION SELECT OrderID FROM latest)
SELECT k.OrderID,
  CASE WHEN c.n > 1 THEN 'repeated_in_store'
       WHEN c.n IS NULL THEN 'missing_in_store'
       WHEN h.OrderID IS NULL THEN 'missing_in_history'
       WHEN {' OR '.join(f's.{c} IS DISTINCT FROM h.{c}' for c in _COMPARED)} THEN 'different' END AS drift
FROM keys k
LEFT JOIN counts c ON c.OrderID = k.OrderID
LEFT JOIN single s ON s.OrderID = k.OrderID
LEFT JOIN latest h ON h.OrderID = k.OrderID
WHERE drift IS NOT NULL"""

SNAPSHOT_COLUMNS = STORE_COLUMNS + ", order_date, scd_id, updated_at, valid_from, valid_to"

SNAPSHOT_AS_OF_SQL = f"""SELECT {SNAPSHOT_COLUMNS} FROM order_snapshot
WHERE valid_from <= TIMESTAMPTZ '2025-11-20 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-11-20 00:00:00+00')"""

TIME_IN_STATUS_SQL = """SELECT OrderID, Status, valid_from, valid_to,
  ((epoch_us(valid_to) - epoch_us(valid_from)) // 1000000)::BIGINT AS seconds_in_status,
  lead(Status) OVER (PARTITION BY OrderID ORDER BY valid_from) AS next_status
FROM order_snapshot"""

STATUS_TRANSITIONS_SQL = """SELECT from_status, to_status, count(*)::BIGINT AS transitions FROM (
  SELECT lag(Status) OVER w AS from_status, Status AS to_status, row_number() OVER w AS n
  FROM order_snapshot WINDOW w AS (PARTITION BY OrderID ORDER BY valid_from))
WHERE n > 1 GROUP BY from_status, to_status"""

_UNIQUE_SOURCE = """SELECT s.* FROM order_store s
  JOIN (SELECT OrderID FROM order_store WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING count(*) = 1) u USING (OrderID)"""

SNAPSHOT_CHANGES_SQL = f"""WITH source AS ({_UNIQUE_SOURCE}),
opens AS (SELECT OrderID, Status FROM order_snapshot WHERE valid_to IS NULL)
SELECT s.OrderID,
  CASE WHEN count(o.OrderID) = 0 THEN 'new'
       WHEN bool_or(s.Status IS DISTINCT FROM o.Status) THEN 'changed' ELSE 'unchanged' END AS change
FROM source s LEFT JOIN opens o ON s.OrderID = o.OrderID GROUP BY s.OrderID"""

RUN_ROW_AUDIT_SQL = """WITH s AS (SELECT run_id, count(*) AS n FROM order_store GROUP BY run_id),
h AS (SELECT run_id, count(*) AS n FROM order_history GROUP BY run_id),
once AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_history) GROUP BY run_id),
runs AS (SELECT run_id FROM s UNION SELECT run_id FROM h UNION SELECT run_id FROM pipeline_runs)
SELECT run_id, success, row_count, coalesce(s.n, 0)::BIGINT AS store_rows, coalesce(h.n, 0)::BIGINT AS history_rows,
  coalesce(h.n - once.n, 0)::BIGINT AS repeated_rows
FROM runs LEFT JOIN pipeline_runs USING (run_id) LEFT JOIN s USING (run_id) LEFT JOIN h USING (run_id) LEFT JOIN once USING (run_id)"""

STATUS_BACKLOG_DAILY_SQL = """WITH days AS (
  SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS day FROM order_snapshot)
SELECT day, Status, count(*)::BIGINT AS orders
FROM days JOIN order_snapshot ON valid_from < day + 1 AND (valid_to IS NULL OR valid_to >= day + 1)
GROUP BY day, Status"""

RUN_HEALTH_DAILY_SQL = """SELECT CAST(recorded_at AS DATE) AS run_date, count(*)::BIGINT AS runs,
  count(*) FILTER (WHERE success)::BIGINT AS succeeded, count(*) FILTER (WHERE NOT success)::BIGINT AS failed,
  coalesce(sum(row_count) FILTER (WHERE success), 0)::BIGINT AS clean_rows,
  min(quality_score) AS min_quality_score
FROM pipeline_runs GROUP BY 1"""

_SNAPSHOT_TIME = "TIMESTAMPTZ '2026-01-04 00:00:00+00'"

_ORDER_DATE = (
    "CASE WHEN regexp_matches(OrderDate, '\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z') "
    "THEN try_strptime(OrderDate, '%Y-%m-%d')::DATE END"
)

SCD2_SNAPSHOT_SQL = f"""WITH source AS ({_UNIQUE_SOURCE}),
judged AS (
  SELECT o.*, s.OrderID IS NOT NULL AND s.Status IS DISTINCT FROM o.Status AS closes
  FROM order_snapshot o LEFT JOIN source s ON s.OrderID = o.OrderID WHERE o.valid_to IS NULL)
SELECT {SNAPSHOT_COLUMNS} FROM order_snapshot WHERE valid_to IS NOT NULL
UNION ALL
SELECT {STORE_COLUMNS}, order_date, scd_id, updated_at, valid_from, CASE WHEN closes THEN {_SNAPSHOT_TIME} END AS valid_to
FROM judged
UNION ALL
SELECT {STORE_COLUMNS}, {_ORDER_DATE} AS order_date,
  md5(OrderID || '|' || epoch_us({_SNAPSHOT_TIME})::VARCHAR) AS scd_id,
  {_SNAPSHOT_TIME} AS updated_at, {_SNAPSHOT_TIME} AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM source WHERE OrderID IN (SELECT OrderID FROM judged WHERE closes) OR OrderID NOT IN (SELECT OrderID FROM judged)"""
