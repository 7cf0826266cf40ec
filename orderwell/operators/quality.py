"""Scoring a batch against the rules, splitting it, and quarantining bad rows.

A whole report is one aggregate over the flagged batch: partial counts per
task and one tiny final merge, so only a single report row ever reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.arithmetic import percent_1dp
from orderwell.operators.rules import (
    REASON_COLUMN,
    REASON_SEPARATOR,
    Rule,
    applicable,
    audit_rules,
    flag_column,
    order_rules,
    with_reasons,
)

DEFAULT_THRESHOLD = 80.0

REPORT_SCHEMA = "total_rows bigint, invalid_rows bigint, clean_rows bigint, quality_score double, passed boolean"


def annotate(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The batch plus ``quarantine_reason``: labels of failed rules, empty when clean."""
    return with_reasons(df, rules)


def is_invalid(reason: str = REASON_COLUMN) -> Column:
    return F.col(reason) != F.lit("")


def score_columns(total: Column, invalid: Column, threshold: float) -> list[Column]:
    """Report columns from total and invalid counts.

    The score shown is rounded to one decimal with exact halves up; the gate
    compares the unrounded ratio, so 79.96 shows as 80.0 and still fails.
    ``clean * 100 >= threshold * total`` is exact for any count below 2**53.
    """
    total = F.coalesce(total, F.lit(0)).cast("long")
    invalid = F.coalesce(invalid, F.lit(0)).cast("long")
    clean = total - invalid
    return [
        total.alias("total_rows"),
        invalid.alias("invalid_rows"),
        clean.alias("clean_rows"),
        F.coalesce(percent_1dp(clean, total), F.lit(0.0)).alias("quality_score"),
        ((total > 0) & (clean.cast("double") * F.lit(100.0) >= F.lit(float(threshold)) * total.cast("double"))).alias(
            "passed"
        ),
    ]


def quality_report(annotated: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: total, invalid and clean rows, the score and whether it passes the gate."""
    counts = annotated.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(is_invalid()).alias("_invalid"),
    )
    return counts.select(*score_columns(F.col("_total"), F.col("_invalid"), threshold))


def report_with_breakdown(
    annotated: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    labels: list[str] | None = None,
) -> DataFrame:
    """The gate report plus ``breakdown``, a map from label to failed rows, in one aggregate.

    Labels are matched in the stored reason text, so a batch that was
    written once with its reasons needs no second pass over its flags.
    Labels with no failures are left out of the map.
    """
    labels = [r.label for r in order_rules()] if labels is None else labels
    parts = F.split(F.col(REASON_COLUMN), REASON_SEPARATOR)
    counts = annotated.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(is_invalid()).alias("_invalid"),
        *[F.count_if(F.array_contains(parts, F.lit(label))).alias(f"_l{i}") for i, label in enumerate(labels)],
    )
    pairs = F.filter(
        F.array(*[F.struct(F.lit(label).alias("k"), F.col(f"_l{i}").alias("v")) for i, label in enumerate(labels)]),
        lambda p: p["v"] > 0,
    )
    return counts.select(
        *score_columns(F.col("_total"), F.col("_invalid"), threshold),
        F.map_from_entries(pairs).alias("breakdown"),
    )


def quality_by_group(annotated: DataFrame, group: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The report per value of ``group`` (for example per export file)."""
    counts = annotated.groupBy(group).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(is_invalid()).alias("_invalid"),
    )
    return counts.select(group, *score_columns(F.col("_total"), F.col("_invalid"), threshold))


def breakdown(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Failed rows per rule label; labels overlap and zero counts are left out.

    One pass: a ``count_if`` per rule, then the single result row is unpivoted.
    """
    rules = applicable(df, order_rules() if rules is None else rules)
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, failed_rows bigint")
    counts = df.agg(*[F.count_if(r.predicate()).alias(flag_column(i)) for i, r in enumerate(rules)])
    pairs = F.array(
        *[F.struct(F.lit(r.label).alias("rule"), F.col(flag_column(i)).alias("failed_rows")) for i, r in enumerate(rules)]
    )
    return counts.select(F.inline(pairs)).where(F.col("failed_rows") > 0)


def breakdown_by_group(df: DataFrame, group: str, rules: list[Rule] | None = None) -> DataFrame:
    """Failed rows per value of ``group`` and rule label; zero counts left out.

    One aggregate with a ``count_if`` per rule, partial per task, then each
    group's row is unpivoted.
    """
    rules = applicable(df, order_rules() if rules is None else rules)
    counts = df.groupBy(group).agg(*[F.count_if(r.predicate()).alias(flag_column(i)) for i, r in enumerate(rules)])
    pairs = F.array(
        *[F.struct(F.lit(r.label).alias("rule"), F.col(flag_column(i)).alias("failed_rows")) for i, r in enumerate(rules)]
    )
    return counts.select(group, F.inline(pairs)).where(F.col("failed_rows") > 0)


def clean_rows(annotated: DataFrame) -> DataFrame:
    """Rows that no rule flags, without the reason column."""
    return annotated.where(~is_invalid()).drop(REASON_COLUMN)


def invalid_rows(annotated: DataFrame) -> DataFrame:
    """Rows with at least one label, with their ``quarantine_reason``."""
    return annotated.where(is_invalid())


def placeholder_audit(df: DataFrame) -> DataFrame:
    """The earlier audit: placeholder hits per bare column name and unknown statuses."""
    return breakdown(df, audit_rules())


def audit_report(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The earlier audit's score: rows with no audit hit over all rows."""
    return quality_report(annotate(df, audit_rules()), threshold)


def batch_quarantine(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The earlier policy: the whole batch when the audit score is below the threshold, else no rows.

    The audit is one aggregate whose single report row is the only thing the
    driver reads; the decision then becomes a constant filter on the batch.
    """
    report = audit_report(df, threshold).first()
    quarantine = report is not None and report["total_rows"] > 0 and not report["passed"]
    return df.where(F.lit(bool(quarantine)))
