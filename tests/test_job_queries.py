"""Write-path queries: loads, exports and whole jobs, checked against reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderwell.plans import batch_sql as bs
from orderwell.plans import history_sql as hs
from orderwell.plans import job_queries as j
from orderwell.plans import job_sql as js
from orderwell.plans import model_sql as ms
from tests.compare import assert_same, duck

CASES = [
    (j.keyed_upsert, js.KEYED_UPSERT_SQL),
    (j.staged_upsert, js.KEYED_UPSERT_SQL),
    (j.table_append, hs.UNION_BATCHES_SQL),
    (j.history_append, js.HISTORY_APPEND_SQL),
    (j.history_for_days, js.HISTORY_FOR_DAYS_SQL),
    (j.table_overwrite, ms.ORDER_PERCENTAGES_SQL),
    (j.run_ledger, js.RUN_LEDGER_SQL),
    (j.quarantine_write, bs.QUARANTINED_ROWS_SQL),
    (j.batch_quarantine, bs.BATCH_QUARANTINE_SQL),
    (j.dedup_parquet_export, bs.DEDUP_BY_KEY_SQL),
    (j.lookup_layout, ms.TABLE_SCAN_SQL),
    (j.incremental_append, js.INCREMENTAL_APPEND_SQL),
    (j.model_refresh, js.MODEL_REFRESH_SQL),
    (j.daily_gated_load, js.DAILY_GATED_LOAD_SQL),
    (j.strict_gated_load, js.STRICT_GATED_LOAD_SQL),
    (j.dual_upsert_load, js.DUAL_UPSERT_LOAD_SQL),
    (j.legacy_script_load, bs.DEDUP_BY_KEY_SQL),
    (j.export_backfill, js.EXPORT_BACKFILL_SQL),
    (j.run_rollback, js.RUN_ROLLBACK_SQL),
    (j.history_compaction, js.HISTORY_COMPACTION_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, query, reference):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), duck(folder), reference)


def test_csv_export_round_trip(spark, sf001, odd):
    for folder in (sf001, odd):
        back = j.csv_export(spark, folder)
        original = j.feed(spark, folder).withColumn("line_no", F.col("line_no").cast("string"))
        assert back.columns == original.columns
        assert back.count() == original.count()
        assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()
