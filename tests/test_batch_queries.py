"""Batch queries against their reference SQL, on a scale factor and on the odd tables."""

from __future__ import annotations

import pytest

from orderwell.plans import batch_queries as q
from orderwell.plans import batch_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (q.dedup_by_key, sql.DEDUP_BY_KEY_SQL),
    (q.keep_first_per_key, sql.KEEP_FIRST_PER_KEY_SQL),
    (q.incoming_keys, sql.INCOMING_KEYS_SQL),
    (q.row_counts, sql.ROW_COUNTS_SQL),
    (q.rule_placeholder, sql.RULE_PLACEHOLDER_SQL),
    (q.rule_unknown_status, sql.RULE_UNKNOWN_STATUS_SQL),
    (q.rule_allowed_status, sql.RULE_ALLOWED_STATUS_SQL),
    (q.rule_not_blank, sql.RULE_NOT_BLANK_SQL),
    (q.rule_email, sql.RULE_EMAIL_SQL),
    (q.rule_non_negative, sql.RULE_NON_NEGATIVE_SQL),
    (q.rule_discount_range, sql.RULE_DISCOUNT_RANGE_SQL),
    (q.quarantine_reasons, sql.QUARANTINE_REASONS_SQL),
    (q.clean_split, sql.CLEAN_SPLIT_SQL),
    (q.quality_breakdown, sql.QUALITY_BREAKDOWN_SQL),
    (q.quality_score, sql.QUALITY_SCORE_SQL),
    (q.quality_by_export, sql.QUALITY_BY_EXPORT_SQL),
    (q.placeholder_audit, sql.PLACEHOLDER_AUDIT_SQL),
    (q.profile_columns, sql.PROFILE_COLUMNS_SQL),
    (q.numeric_coercion_report, sql.NUMERIC_COERCION_REPORT_SQL),
    (q.raw_status_counts, sql.RAW_STATUS_COUNTS_SQL),
    (q.schema_gate_query, sql.SCHEMA_GATE_SQL),
    (q.rule_failures_by_export, sql.RULE_FAILURES_BY_EXPORT_SQL),
    (q.unloaded_orders, sql.UNLOADED_ORDERS_SQL),
    (q.storefront_quality_drift, sql.STOREFRONT_QUALITY_DRIFT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, query, reference):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), duck(folder), reference)


def test_approximate_profile_is_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {r["column_name"]: (r["null_pct"], r["distinct_count"]) for r in q.profile_columns(spark, folder).collect()}
        approx = {r["column_name"]: (r["null_pct"], r["approx_distinct"]) for r in q.profile_columns_approx(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        for name, (pct, count) in exact.items():
            assert approx[name][0] == pct
            assert abs(approx[name][1] - count) <= 0.05 * max(count, 1), name
