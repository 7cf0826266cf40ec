"""Reference SQL (DuckDB dialect) for the batch queries, over tables registered as views.

Each constant states, independently of the DataFrame code, what one query
returns; the tests compare both. The patterns are the ones of
``orderwell.functions.text``; RE2 reads them the same way as Java.
"""

from orderwell.functions.text import (
    BLANK_PATTERN,
    NUMBER_PATTERN,
    PLACEHOLDER_PATTERN,
    WHITE_SPACE,
)

_EDGE = rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z"


def _placeholder(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{PLACEHOLDER_PATTERN}'), false)"


def _blank(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{BLANK_PATTERN}'), true)"


def _number(c: str) -> str:
    parsed = f"try_cast(regexp_replace({c}, '{_EDGE}', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, '{NUMBER_PATTERN}') AND isfinite({parsed}) THEN {parsed} END)"


_ALLOWED = "('Pending', 'Shipped', 'Delivered', 'Cancelled', 'Processing', 'Returned')"

# (label, predicate) for every order rule, in label order.
RULES_SQL = (
    [
        (f"placeholder:{c}", _placeholder(c))
        for c in ("CustomerName", "Email", "ProductName", "UnitPrice", "TotalAmount", "OrderDate", "Region", "Status", "Discount")
    ]
    + [
        ("Unknown Status", "coalesce(Status = '{UNKNOWN}', false)"),
        ("invalid_status", f"(Status IS NULL OR (Status NOT IN {_ALLOWED} AND NOT {_placeholder('Status')}))"),
    ]
    + [(f"null_or_empty:{c}", _blank(c)) for c in ("CustomerName", "Email", "ProductName", "OrderDate", "Region")]
    + [("bad_email", f"(NOT {_blank('Email')} AND NOT contains(Email, '@'))")]
    + [(f"bad_numeric:{c}", f"coalesce({_number(c)} < 0, true)") for c in ("UnitPrice", "TotalAmount")]
    + [("bad_discount", f"coalesce(NOT ({_number('Discount')} BETWEEN 0 AND 100), true)")]
)

REASON_SQL = "concat_ws('; ', " + ", ".join(f"CASE WHEN {p} THEN '{label}' END" for label, p in RULES_SQL) + ")"

def tie_break(columns: str, skip: tuple[str, ...]) -> str:
    """The remaining columns ascending with NULL last: the repeatable tie-break of every survivor."""
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in columns.split(",") if c.strip() not in skip)


FEED_COLUMNS = (
    "OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice, TotalAmount, "
    "OrderDate, Region, Status, Discount, export_id, line_no, Channel"
)

FEED_ORDER = "export_id ASC NULLS LAST, line_no ASC NULLS LAST, " + tie_break(FEED_COLUMNS, ("OrderID", "export_id", "line_no"))

BATCH_CTE = f"""batch AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY {FEED_ORDER}) AS _rank
    FROM order_feed) WHERE _rank = 1
)"""

ANNOTATED_CTE = BATCH_CTE + f""",
annotated AS (SELECT *, {REASON_SQL} AS quarantine_reason FROM batch)"""

DEDUP_BY_KEY_SQL = f"WITH {BATCH_CTE} SELECT {FEED_COLUMNS} FROM batch"

KEEP_FIRST_PER_KEY_SQL = f"""
SELECT {FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY {FEED_ORDER}) AS _rank
  FROM order_feed WHERE OrderID IS NOT NULL) WHERE _rank = 1
UNION ALL
SELECT {FEED_COLUMNS} FROM order_feed WHERE OrderID IS NULL
"""

INCOMING_KEYS_SQL = "SELECT DISTINCT OrderID FROM order_feed WHERE OrderID IS NOT NULL"

ROW_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT OrderID FROM order_feed))::BIGINT AS rows_after_dedup
FROM order_feed
"""


def _rule_sql(labels: tuple[str, ...]) -> str:
    parts = [
        f"SELECT export_id, line_no, '{label}' AS label FROM order_feed WHERE {p}"
        for label, p in RULES_SQL
        if label in labels
    ]
    return "\nUNION ALL\n".join(parts)


RULE_PLACEHOLDER_SQL = _rule_sql(tuple(label for label, _ in RULES_SQL if label.startswith("placeholder:")))
RULE_UNKNOWN_STATUS_SQL = _rule_sql(("Unknown Status",))
RULE_ALLOWED_STATUS_SQL = _rule_sql(("invalid_status",))
RULE_NOT_BLANK_SQL = _rule_sql(tuple(label for label, _ in RULES_SQL if label.startswith("null_or_empty:")))
RULE_EMAIL_SQL = _rule_sql(("bad_email",))
RULE_NON_NEGATIVE_SQL = _rule_sql(("bad_numeric:UnitPrice", "bad_numeric:TotalAmount"))
RULE_DISCOUNT_RANGE_SQL = _rule_sql(("bad_discount",))

QUARANTINE_REASONS_SQL = f"""
SELECT export_id, line_no, OrderID, quarantine_reason
FROM (SELECT *, {REASON_SQL} AS quarantine_reason FROM order_feed)
WHERE quarantine_reason <> ''
"""

CLEAN_SPLIT_SQL = f"WITH {ANNOTATED_CTE} SELECT {FEED_COLUMNS} FROM annotated WHERE quarantine_reason = ''"

QUARANTINED_ROWS_SQL = (
    f"WITH {ANNOTATED_CTE} SELECT {FEED_COLUMNS}, quarantine_reason FROM annotated WHERE quarantine_reason <> ''"
)

QUALITY_BREAKDOWN_SQL = f"""
WITH {BATCH_CTE}
SELECT rule, failed_rows FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{label}' AS rule, count(*) FILTER (WHERE {p})::BIGINT AS failed_rows FROM batch" for label, p in RULES_SQL
) + "\n) WHERE failed_rows > 0"

_SCORE_COLUMNS = """total_rows, invalid_rows, total_rows - invalid_rows AS clean_rows,
  CASE WHEN total_rows = 0 THEN 0.0
       ELSE floor((2000 * (total_rows - invalid_rows) + total_rows) / (2 * total_rows)) / 10.0 END::DOUBLE AS quality_score,
  (total_rows > 0 AND (total_rows - invalid_rows) * 100.0 >= 80.0 * total_rows) AS passed"""

QUALITY_SCORE_SQL = f"""
WITH {ANNOTATED_CTE}
SELECT {_SCORE_COLUMNS} FROM (
  SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE quarantine_reason <> '')::BIGINT AS invalid_rows
  FROM annotated)
"""

QUALITY_BY_EXPORT_SQL = f"""
WITH per_file AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, OrderID
      ORDER BY line_no ASC NULLS LAST, {tie_break(FEED_COLUMNS, ("OrderID", "export_id", "line_no"))}) AS _rank
    FROM order_feed) WHERE _rank = 1
), annotated AS (SELECT *, {REASON_SQL} AS quarantine_reason FROM per_file)
SELECT export_id, {_SCORE_COLUMNS} FROM (
  SELECT export_id, count(*)::BIGINT AS total_rows,
         count(*) FILTER (WHERE quarantine_reason <> '')::BIGINT AS invalid_rows
  FROM annotated GROUP BY export_id)
"""

_AUDIT = [(c, _placeholder(c)) for c in ("CustomerName", "Email", "ProductName", "UnitPrice", "TotalAmount", "OrderDate", "Region", "Status", "Discount")] + [
    ("Unknown Status", "coalesce(Status = '{UNKNOWN}', false)")
]

PLACEHOLDER_AUDIT_SQL = f"""
WITH {BATCH_CTE}
SELECT rule, failed_rows FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{label}' AS rule, count(*) FILTER (WHERE {p})::BIGINT AS failed_rows FROM batch" for label, p in _AUDIT
) + "\n) WHERE failed_rows > 0"

_AUDIT_HIT = " OR ".join(p for _, p in _AUDIT)

BATCH_QUARANTINE_SQL = f"""
WITH {BATCH_CTE},
score AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT ({_AUDIT_HIT})) AS clean_rows FROM batch)
SELECT {FEED_COLUMNS} FROM batch, score WHERE score.clean_rows * 100.0 < 80.0 * score.total_rows
"""

LEGACY_SCRIPT_LOAD_SQL = DEDUP_BY_KEY_SQL

_ALL_FEED = [c.strip() for c in FEED_COLUMNS.split(",")]

PROFILE_COLUMNS_SQL = f"""
WITH {BATCH_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  floor((2000 * count(*) FILTER (WHERE {c} IS NULL) + count(*)) / (2 * count(*))) / 10.0 AS null_pct,
  count(DISTINCT CAST({c} AS VARCHAR))::BIGINT AS distinct_count
FROM batch HAVING count(*) > 0"""
    for c in _ALL_FEED
)

NUMERIC_COERCION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {_number(c)} IS NULL)::BIGINT AS bad_values FROM order_feed"
    for c in ("UnitPrice", "TotalAmount", "Discount")
)

RAW_STATUS_COUNTS_SQL = f"""
WITH {BATCH_CTE}
SELECT Status, count(*)::BIGINT AS count FROM batch
WHERE Status IS NOT NULL AND Status <> 'Cancelled' GROUP BY Status
"""

SCHEMA_GATE_SQL = f"SELECT {FEED_COLUMNS} FROM order_feed"

# The feed as bulk-load text: every column as it is, line numbers as text.
CSV_EXPORT_SQL = (
    "SELECT OrderID, CustomerName, Email, ProductName, Quantity, UnitPrice, TotalAmount, OrderDate, Region, "
    "Status, Discount, export_id, CAST(line_no AS VARCHAR) AS line_no, Channel FROM order_feed"
)

# Export files read back as text: empty texts become NULL.
FEED_CSV_READ_SQL = (
    "SELECT " + ", ".join(f"nullif(CAST({c} AS VARCHAR), '') AS {c}" for c in _ALL_FEED) + " FROM order_feed"
)

# Rows written before the Channel column existed read NULL there.
EVOLVE_APPEND_SQL = (
    "SELECT " + ", ".join(c for c in _ALL_FEED if c != "Channel")
    + ", CASE WHEN coalesce(try_strptime(regexp_extract(export_id, 'orders_([0-9]{8})', 1), '%Y%m%d')::DATE, "
    "DATE '1970-01-01') >= DATE '2026-03-01' THEN Channel END AS Channel FROM order_feed"
)

_PER_FILE_CTE = f"""per_file AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, OrderID
      ORDER BY line_no ASC NULLS LAST, {tie_break(FEED_COLUMNS, ("OrderID", "export_id", "line_no"))}) AS _rank
    FROM order_feed) WHERE _rank = 1
)"""

RULE_FAILURES_BY_EXPORT_SQL = f"""
WITH {_PER_FILE_CTE}
SELECT export_id, rule, failed_rows FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT export_id, '{label}' AS rule, count(*) FILTER (WHERE {p})::BIGINT AS failed_rows FROM per_file GROUP BY export_id"
    for label, p in RULES_SQL
) + "\n) WHERE failed_rows > 0"

_EXPORT_DAY = (
    "coalesce(try_strptime(regexp_extract(export_id, 'orders_([0-9]{8})', 1), '%Y%m%d')::DATE, DATE '1970-01-01')"
)

STOREFRONT_QUALITY_DRIFT_SQL = f"""
WITH {_PER_FILE_CTE},
annotated AS (SELECT *, {REASON_SQL} AS quarantine_reason FROM per_file),
files AS (
  SELECT regexp_extract(export_id, '^([^/]*)/', 1) AS storefront, {_EXPORT_DAY} AS export_day,
         count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE quarantine_reason = '')::BIGINT AS clean_rows
  FROM annotated GROUP BY export_id),
scored AS (
  SELECT *, clean_rows * 100.0 / total_rows AS score,
    sum(clean_rows) OVER w * 100.0 / sum(total_rows) OVER w AS trailing_score
  FROM files WINDOW w AS (PARTITION BY storefront ORDER BY export_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT storefront, export_day, total_rows, clean_rows, score::DOUBLE AS score, trailing_score::DOUBLE AS trailing_score,
  coalesce(score < trailing_score - 10.0, false) AS dropped
FROM scored"""

_EXPORT_DAY = "try_strptime(regexp_extract(export_id, 'orders_([0-9]{8})', 1), '%Y%m%d')"

UNLOADED_ORDERS_SQL = f"""
WITH per_file AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, OrderID
      ORDER BY line_no ASC NULLS LAST, {tie_break(FEED_COLUMNS, ("OrderID", "export_id", "line_no"))}) AS _rank
    FROM order_feed) WHERE _rank = 1
), annotated AS (SELECT *, {REASON_SQL} AS quarantine_reason FROM per_file),
files AS (
  SELECT export_id, count(*) FILTER (WHERE quarantine_reason = '') * 100.0 >= 80.0 * count(*) AS passed
  FROM annotated GROUP BY export_id),
ranked AS (
  SELECT *, passed AND quarantine_reason = '' AS loaded, {_EXPORT_DAY} AS day,
    row_number() OVER (PARTITION BY OrderID ORDER BY {_EXPORT_DAY} DESC, export_id DESC) AS n
  FROM annotated JOIN files USING (export_id) WHERE OrderID IS NOT NULL),
arrived AS (SELECT OrderID, arg_max(export_id, (day, export_id)) AS last_loaded_export FROM ranked WHERE loaded GROUP BY OrderID)
SELECT OrderID, export_id, line_no, CASE WHEN quarantine_reason = '' THEN 'file' ELSE 'row' END AS cause,
  nullif(quarantine_reason, '') AS quarantine_reason, last_loaded_export
FROM ranked LEFT JOIN arrived USING (OrderID) WHERE n = 1 AND NOT loaded
"""
