"""Reference SQL (DuckDB dialect) for the model and check queries over current state."""

from orderwell.functions.keys import NULL_FIELD
from orderwell.functions.text import SIGNED_DECIMAL_PATTERN, UNSIGNED_PATTERN, WHITE_SPACE


def _unsigned(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{UNSIGNED_PATTERN}'), false)"


STAGED_CTE = f"""staged AS (
  SELECT md5(coalesce(OrderID, '{NULL_FIELD}') || '-' || coalesce(CustomerName, '{NULL_FIELD}')) AS order_sk,
         OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice,
         CASE WHEN {_unsigned('TotalAmount')} THEN try_cast(TotalAmount AS DOUBLE) END AS TotalAmount,
         OrderDate, Region, Status, Discount
  FROM order_store
)"""

STAGED_COLUMNS = (
    "order_sk, OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice, TotalAmount, "
    "OrderDate, Region, Status, Discount"
)

STORE_COLUMNS = (
    "OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice, TotalAmount, "
    "OrderDate, Region, Status, Discount, run_id, loaded_at"
)

STAGED_ORDERS_SQL = f"WITH {STAGED_CTE} SELECT {STAGED_COLUMNS} FROM staged"

EXCLUDE_CANCELLED_SQL = (
    f"WITH {STAGED_CTE} SELECT {STAGED_COLUMNS} FROM staged WHERE Status IS NOT NULL AND Status <> 'Cancelled'"
)

ACTIVE_STATUS_COUNTS_SQL = f"""WITH {STAGED_CTE}
SELECT Status, count(*)::BIGINT AS count FROM staged
WHERE Status IS NOT NULL AND Status <> 'Cancelled' GROUP BY Status"""

TOTAL_BY_STATUS_SQL = f"WITH {STAGED_CTE} SELECT Status, count(*)::BIGINT AS total_status FROM staged GROUP BY Status"

ORDER_TAX_SQL = f"""WITH {STAGED_CTE}
SELECT OrderID, TotalAmount,
  CASE WHEN {_unsigned('UnitPrice')} AND {_unsigned('Quantity')}
       THEN try_cast(UnitPrice AS DOUBLE) * try_cast(Quantity AS DOUBLE) * 10.0 / 100.0 END AS tax_amount
FROM staged"""

CUSTOMER_DASHBOARD_SQL = f"""WITH {STAGED_CTE}
SELECT nullif(regexp_replace(regexp_replace(translate(Email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '\\A[{WHITE_SPACE}]+', ''), '[{WHITE_SPACE}]+\\z', ''), '') AS customer,
  Status, count(*)::BIGINT AS orders, sum(TotalAmount) AS total_amount,
  sum(CASE WHEN {_unsigned('UnitPrice')} AND {_unsigned('Quantity')}
      THEN try_cast(UnitPrice AS DOUBLE) * try_cast(Quantity AS DOUBLE) * 10.0 / 100.0 END) AS tax_amount,
  max(CASE WHEN regexp_matches(OrderDate, '\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z')
      THEN try_strptime(OrderDate, '%Y-%m-%d')::DATE END) AS last_order_date
FROM staged GROUP BY 1, 2"""

ORDER_PERCENTAGES_SQL = f"""WITH {STAGED_CTE}
SELECT OrderID,
  CASE WHEN {_unsigned('Discount')} AND TotalAmount IS NOT NULL AND TotalAmount <> 0
       THEN (try_cast(Discount AS DOUBLE) / TotalAmount) * 100.0 END AS Discount_Percentage,
  CASE WHEN {_unsigned('UnitPrice')} AND {_unsigned('Quantity')} AND try_cast(Quantity AS DOUBLE) <> 0
       THEN (try_cast(UnitPrice AS DOUBLE) / try_cast(Quantity AS DOUBLE)) * 100.0 END AS Unitprice_Percentage
FROM staged"""

ORDERS_ON_DATE_SQL = f"SELECT {STORE_COLUMNS} FROM order_store WHERE OrderDate = '2025-11-28'"

PREVIEW_SQL = f"""SELECT {STORE_COLUMNS} FROM order_store
ORDER BY OrderID ASC NULLS LAST, CustomerName ASC NULLS LAST, Email ASC NULLS LAST, ProductName ASC NULLS LAST,
  Quantity ASC NULLS LAST, UnitPrice ASC NULLS LAST, TotalAmount ASC NULLS LAST, OrderDate ASC NULLS LAST,
  Region ASC NULLS LAST, Status ASC NULLS LAST, Discount ASC NULLS LAST, run_id ASC NULLS LAST, loaded_at ASC NULLS LAST
LIMIT 10"""

CHECK_NOT_NULL_SQL = f"""WITH {STAGED_CTE}
SELECT 'OrderID' AS column_name, count(*) FILTER (WHERE OrderID IS NULL)::BIGINT AS null_rows FROM staged
UNION ALL SELECT 'CustomerName', count(*) FILTER (WHERE CustomerName IS NULL)::BIGINT FROM staged
UNION ALL SELECT 'Status', count(*) FILTER (WHERE Status IS NULL)::BIGINT FROM staged"""

_ID_NOT_POSITIVE = (
    f"coalesce(regexp_matches(OrderID, '{SIGNED_DECIMAL_PATTERN}') AND try_cast(OrderID AS DOUBLE) <= 0, false)"
)

CHECK_IS_POSITIVE_SQL = f"""WITH {STAGED_CTE}
SELECT 'OrderID' AS column_name, count(*) FILTER (WHERE {_ID_NOT_POSITIVE})::BIGINT AS failures FROM staged
UNION ALL SELECT 'TotalAmount', count(*) FILTER (WHERE TotalAmount <= 0)::BIGINT FROM staged"""

CHECK_ROWS_SQL = f"WITH {STAGED_CTE} SELECT {STAGED_COLUMNS} FROM staged WHERE OrderID IS NULL"

CHECK_UNIQUE_SQL = """
SELECT 'OrderID' AS column_name, OrderID AS value, count(*)::BIGINT AS rows
FROM order_store WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING count(*) > 1
UNION ALL
SELECT 'OrderDate', OrderDate, count(*)::BIGINT FROM order_store WHERE OrderDate IS NOT NULL GROUP BY OrderDate HAVING count(*) > 1"""

CHECK_SUITE_SQL = f"""WITH {STAGED_CTE}, counts AS (
  SELECT 'not_null_OrderID' AS "check", count(*) FILTER (WHERE OrderID IS NULL)::BIGINT AS failures FROM staged
  UNION ALL SELECT 'not_null_CustomerName', count(*) FILTER (WHERE CustomerName IS NULL) FROM staged
  UNION ALL SELECT 'not_null_Status', count(*) FILTER (WHERE Status IS NULL) FROM staged
  UNION ALL SELECT 'is_positive_OrderID', count(*) FILTER (WHERE {_ID_NOT_POSITIVE}) FROM staged
  UNION ALL SELECT 'is_positive_TotalAmount', count(*) FILTER (WHERE TotalAmount <= 0) FROM staged
  UNION ALL SELECT 'ID_null_check', count(*) FILTER (WHERE OrderID IS NULL) FROM staged)
SELECT "check", failures, failures = 0 AS passed FROM counts"""

TABLE_SCAN_SQL = f"SELECT {STORE_COLUMNS} FROM order_store"
