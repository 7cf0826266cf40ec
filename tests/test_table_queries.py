"""Model, check, history and snapshot queries against their reference SQL."""

from __future__ import annotations

import pytest

from orderwell.plans import history_queries as h
from orderwell.plans import history_sql as hs
from orderwell.plans import model_queries as m
from orderwell.plans import model_sql as ms
from tests.compare import assert_same, duck

CASES = [
    (m.staged_orders, ms.STAGED_ORDERS_SQL),
    (m.exclude_cancelled, ms.EXCLUDE_CANCELLED_SQL),
    (m.active_status_counts, ms.ACTIVE_STATUS_COUNTS_SQL),
    (m.total_by_status, ms.TOTAL_BY_STATUS_SQL),
    (m.order_tax, ms.ORDER_TAX_SQL),
    (m.order_percentages, ms.ORDER_PERCENTAGES_SQL),
    (m.orders_on_date, ms.ORDERS_ON_DATE_SQL),
    (m.preview, ms.PREVIEW_SQL),
    (m.check_not_null, ms.CHECK_NOT_NULL_SQL),
    (m.check_is_positive, ms.CHECK_IS_POSITIVE_SQL),
    (m.check_rows, ms.CHECK_ROWS_SQL),
    (m.check_unique, ms.CHECK_UNIQUE_SQL),
    (m.check_suite, ms.CHECK_SUITE_SQL),
    (m.table_scan_query, ms.TABLE_SCAN_SQL),
    (h.tag_run, hs.TAG_RUN_SQL),
    (h.union_batches, hs.UNION_BATCHES_SQL),
    (h.surviving_rows, hs.SURVIVING_ROWS_SQL),
    (h.replaced_rows, hs.REPLACED_ROWS_SQL),
    (h.above_watermark, hs.ABOVE_WATERMARK_SQL),
    (h.missed_by_watermark, hs.MISSED_BY_WATERMARK_SQL),
    (h.incremental_by_key, hs.INCREMENTAL_BY_KEY_SQL),
    (h.incremental_by_loaded_at, hs.INCREMENTAL_BY_LOADED_AT_SQL),
    (h.latest_per_key, hs.LATEST_PER_KEY_SQL),
    (h.history_as_of, hs.HISTORY_AS_OF_SQL),
    (h.store_history_drift, hs.STORE_HISTORY_DRIFT_SQL),
    (h.snapshot_as_of, hs.SNAPSHOT_AS_OF_SQL),
    (h.time_in_status, hs.TIME_IN_STATUS_SQL),
    (h.status_transitions, hs.STATUS_TRANSITIONS_SQL),
    (m.customer_dashboard, ms.CUSTOMER_DASHBOARD_SQL),
    (h.run_row_audit, hs.RUN_ROW_AUDIT_SQL),
    (h.status_backlog_daily, hs.STATUS_BACKLOG_DAILY_SQL),
    (h.snapshot_changes, hs.SNAPSHOT_CHANGES_SQL),
    (h.run_health_daily, hs.RUN_HEALTH_DAILY_SQL),
    (h.scd2_snapshot, hs.SCD2_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, query, reference):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), duck(folder), reference)
