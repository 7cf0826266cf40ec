"""Edge cases of text parsing, rounding and model arithmetic on small frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderwell.functions import arithmetic, keys, text
from orderwell.operators import models, quality
from tests.rows import text_rows


def _values(spark, column, values, fn):
    df = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return [r[0] for r in df.select(fn(F.col(column))).collect()]


def test_lenient_numbers(spark):
    good = [" 12.50", "1e3", "-5.00", "+.5", "7.", "0", "-0", "12.5\xa0", "\xa012.5", "12\u3000", "\x1c3"]
    bad = ["NaN", "inf", "Infinity", "$12.00", "1,299.00", "10%", "", "abc", "1d", "0x1p3", "12\n3", "1e999", None]
    assert all(v is not None for v in _values(spark, "x", good, text.to_number))
    assert all(v is None for v in _values(spark, "x", bad, text.to_number))


def test_final_line_break_fails_strict_patterns(spark):
    # Trailing white space is allowed by the lenient grammar, never by the unsigned one.
    assert _values(spark, "x", ["12\n"], text.to_number) == [12.0]
    assert _values(spark, "x", ["12\n", "12."], text.unsigned_number) == [None, 12.0]


def test_blank_uses_unicode_white_space(spark):
    blank = ["", " ", "\t", "\xa0", "\u3000", "\x1c", "\r\n"]
    not_blank = [".", "{MISSING}", "a ", "\u200b"]
    assert all(_values(spark, "x", blank, text.is_blank))
    assert not any(_values(spark, "x", not_blank, text.is_blank))
    assert _values(spark, "x", [None], text.is_blank) == [True]


def test_placeholder_spans_no_line_feed(spark):
    got = _values(spark, "x", ["{}", "a{MISSING}b", "{\r}", "{\n}", "}{", None], text.has_placeholder)
    assert got == [True, True, True, False, False, False]


def test_rules_are_two_valued(spark):
    df = text_rows(spark, {"Status": None}, {"Status": "shipped"}, {"Status": "{MISSING}"}, {"Status": ""})
    reasons = [r[0] for r in quality.annotate(df).orderBy("OrderID").select("quarantine_reason").collect()]
    assert reasons == ["invalid_status", "invalid_status", "placeholder:Status", "invalid_status"]


def test_null_email_gets_only_blank_label(spark):
    df = text_rows(spark, {"Email": None}, {"Email": "{MISSING}@x"}, {"Email": "{MISSING}"})
    reasons = [r[0] for r in quality.annotate(df).orderBy("OrderID").select("quarantine_reason").collect()]
    assert reasons == ["null_or_empty:Email", "placeholder:Email", "placeholder:Email; bad_email"]


def test_label_order_and_every_label(spark):
    df = text_rows(
        spark,
        {"CustomerName": "{MISSING}", "Status": "{UNKNOWN}", "UnitPrice": "-1", "Discount": None, "Region": " "},
    )
    reason = quality.annotate(df).first()["quarantine_reason"]
    assert reason == (
        "placeholder:CustomerName; placeholder:Status; Unknown Status; null_or_empty:Region; "
        "bad_numeric:UnitPrice; bad_discount"
    )


def test_score_rounds_halves_up_but_gates_unrounded(spark):
    rows = spark.createDataFrame([(10000, 2004), (2000, 1), (8, 0)], "total long, invalid long")
    got = rows.select(*quality.score_columns(F.col("total"), F.col("invalid"), 80.0)).collect()
    assert (got[0]["quality_score"], got[0]["passed"]) == (80.0, False)
    assert got[1]["quality_score"] == 100.0
    half = spark.createDataFrame([(1, 3)], "part long, whole long")
    assert half.select(arithmetic.percent_1dp("part", "whole")).first()[0] == 33.3
    tie = spark.createDataFrame([(1, 8)], "part long, whole long")
    assert tie.select(arithmetic.percent_1dp("part", "whole")).first()[0] == 12.5
    tie2 = spark.createDataFrame([(1, 16)], "part long, whole long")
    assert tie2.select(arithmetic.percent_1dp("part", "whole")).first()[0] == 6.3


def test_percentages_and_tax(spark):
    df = text_rows(
        spark,
        {"Discount": "10", "TotalAmount": "200", "UnitPrice": "5", "Quantity": "0"},
        {"Discount": "10", "TotalAmount": "0.00", "UnitPrice": "5", "Quantity": "2.0"},
        {"Discount": "-1", "TotalAmount": "1e3", "UnitPrice": " 5", "Quantity": "2"},
    )
    staged = models.staged_orders(df)
    pct = [tuple(r)[1:] for r in models.order_percentages(staged).orderBy("OrderID").collect()]
    assert pct == [(5.0, None), (None, 250.0), (None, None)]
    tax = [r["tax_amount"] for r in models.order_tax(staged).orderBy("OrderID").collect()]
    assert tax == [0.0, 1.0, None]
    lit_zero = spark.range(1).select(arithmetic.percentage(F.lit("5"), 0)).first()[0]
    assert lit_zero == 0.0


def test_surrogate_key_marks_null_fields(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    got = [r[0] for r in df.select(keys.surrogate_key("x", "y")).collect()]
    assert len(set(got)) == 3
    import hashlib

    assert got[0] == hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()


def test_order_date_parses_only_iso_days(spark):
    got = _values(spark, "d", ["2026-02-28", "2026-02-30", "02/28/2026", "2026-2-1", None], text.to_order_date)
    assert got == [dt.date(2026, 2, 28), None, None, None, None]


def test_date_spine(spark):
    assert models.date_spine(spark).count() == 1825
    first = models.date_spine(spark).agg(F.min("date_day"), F.max("date_day")).first()
    assert (first[0], first[1]) == (dt.date(2026, 1, 1), dt.date(2030, 12, 30))
    assert models.date_spine(spark, dt.date(2026, 1, 2), dt.date(2026, 1, 1)).count() == 0


def test_snapshot_refresh_rejects_an_earlier_time(spark, sf001):
    import pytest

    from orderwell.operators import snapshot
    from orderwell.sources.tables import SNAPSHOT, STORE, read_table

    snap = read_table(spark, sf001, SNAPSHOT)
    source = snapshot.unique_source(read_table(spark, sf001, STORE))
    with pytest.raises(snapshot.SnapshotTimeError):
        snapshot.scd2_refresh(snap, source, dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
    last = snap.agg(F.max("updated_at")).first()[0]
    once = snapshot.scd2_refresh(snap, source, dt.datetime(2026, 1, 4, tzinfo=dt.timezone.utc))
    again = snapshot.scd2_refresh(once, source, dt.datetime(2026, 1, 4, tzinfo=dt.timezone.utc))
    assert last is not None
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
