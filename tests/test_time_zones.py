"""Day and time results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from orderwell.plans import history_queries as h
from orderwell.plans import history_sql as hs
from orderwell.plans import job_queries as j
from orderwell.plans import job_sql as js
from tests.compare import assert_same, duck


@pytest.fixture
def new_york(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "query,reference",
    [
        (h.history_as_of, hs.HISTORY_AS_OF_SQL),
        (h.run_health_daily, hs.RUN_HEALTH_DAILY_SQL),
        (h.snapshot_as_of, hs.SNAPSHOT_AS_OF_SQL),
        (j.history_append, js.HISTORY_APPEND_SQL),
        (j.export_backfill, js.EXPORT_BACKFILL_SQL),
    ],
    ids=["history_as_of", "run_health_daily", "snapshot_as_of", "history_append", "export_backfill"],
)
def test_same_result_in_another_session_zone(new_york, sf001, query, reference):
    assert_same(query(new_york, sf001), duck(sf001), reference)
