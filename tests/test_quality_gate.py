"""Row rules and the gate: each rule at its edge, scores around the threshold, and splits that lose no row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderwell.operators import quality
from tests.rows import order_rows, text_rows

# One change to a valid order each, and the labels that it must get.
CHANGES = [
    ({}, ""),
    ({"ProductName": "Kettle {SIZE}"}, "placeholder:ProductName"),
    ({"Region": "　"}, "null_or_empty:Region"),
    ({"Email": "@"}, ""),
    ({"Email": "ines.okafor(at)mail.test"}, "bad_email"),
    ({"UnitPrice": "-0"}, ""),
    ({"UnitPrice": "-0.01"}, "bad_numeric:UnitPrice"),
    ({"TotalAmount": "94,20"}, "bad_numeric:TotalAmount"),
    ({"Discount": "100"}, ""),
    ({"Discount": "100.01"}, "bad_discount"),
    ({"Status": "Shipped "}, "invalid_status"),
    ({"Status": "{UNKNOWN}", "Discount": None}, "placeholder:Status; Unknown Status; bad_discount"),
]


def test_each_rule_at_its_edge(spark):
    flagged = quality.annotate(text_rows(spark, *[change for change, _ in CHANGES])).orderBy("OrderID")
    assert [row["quarantine_reason"] for row in flagged.collect()] == [labels for _, labels in CHANGES]


@pytest.mark.parametrize("good, bad, score, passed", [(4, 1, 80.0, True), (79, 21, 79.0, False), (0, 3, 0.0, False), (2, 1, 66.7, False), (0, 0, 0.0, False)])
def test_scores_around_the_threshold(spark, good, bad, score, passed):
    rows = order_rows(spark, *[{}] * good, *[{"Region": ""}] * bad, {}).where(F.col("OrderID") <= good + bad)
    found = quality.quality_report(quality.annotate(rows), 80.0).first()
    assert (found["total_rows"], found["clean_rows"], found["quality_score"], found["passed"]) == (good + bad, good, score, passed)


def test_the_split_keeps_every_row_once(spark):
    rows = quality.annotate(text_rows(spark, *[change for change, _ in CHANGES]))
    clean, invalid = ({r["OrderID"] for r in part.collect()} for part in (quality.clean_rows(rows), quality.invalid_rows(rows)))
    assert not clean & invalid
    assert len(clean) == sum(not labels for _, labels in CHANGES)
    assert len(clean | invalid) == len(CHANGES)


def test_the_breakdown_counts_a_row_under_each_of_its_labels(spark):
    found = {r["rule"]: r["failed_rows"] for r in quality.breakdown(text_rows(spark, *[change for change, _ in CHANGES])).collect()}
    expected: dict[str, int] = {}
    for label in "; ".join(labels for _, labels in CHANGES if labels).split("; "):
        expected[label] = expected.get(label, 0) + 1
    assert found == expected


def test_rules_of_absent_columns_are_left_out(spark):
    rows = order_rows(spark, {"Discount": 900.0}, {"Region": None}).drop("Discount", "Region")
    assert quality.quality_report(quality.annotate(rows), 100.0).first()["passed"]
