"""Named queries over one export batch: dedup, rules, scores and profiles.

Each function takes a session and the folder holding the order tables, and
returns a lazy DataFrame. The batch is ``order_feed`` with repeated keys
removed (first by export file, then line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.functions.exports import export_day, storefront
from orderwell.operators import audit, dedup, profile, quality, rules
from orderwell.operators.schema import schema_gate
from orderwell.operators.trends import storefront_quality_drift as drift
from orderwell.sources.tables import FEED, read_table


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def batch(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated export batch: one row per OrderID, NULL as one key."""
    return dedup.dedup_by_key(feed(spark, folder))


def annotated_batch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.annotate(batch(spark, folder))


def unloaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose newest exported row was quarantined or came in a file that failed the gate."""
    return audit.unloaded_orders(feed(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per OrderID (NULL as one key); the first by export file and line survives."""
    return batch(spark, folder)


def keep_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrived row of each non-null OrderID, and every NULL-key row."""
    return dedup.keep_first_per_key(feed(spark, folder))


def incoming_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null OrderID values of the feed."""
    return dedup.incoming_keys(feed(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows left after removing repeated keys."""
    return dedup.row_counts(feed(spark, folder))


def _hits(spark: SparkSession, folder: str, labels: tuple[str, ...]) -> DataFrame:
    chosen = [r for r in rules.order_rules() if r.label in labels]
    return rules.rule_hits(feed(spark, folder), chosen)


def rule_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows holding a ``{...}`` placeholder, one row per checked column hit."""
    return _hits(spark, folder, tuple(f"placeholder:{c}" for c in rules.PLACEHOLDER_COLUMNS))


def rule_unknown_status(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose Status is exactly ``{UNKNOWN}``."""
    return _hits(spark, folder, ("Unknown Status",))


def rule_allowed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose Status is NULL or outside the allowed list and not a placeholder."""
    return _hits(spark, folder, ("invalid_status",))


def rule_not_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a NULL or blank name, email, product, order date or region."""
    return _hits(spark, folder, tuple(f"null_or_empty:{c}" for c in rules.NOT_BLANK_COLUMNS))


def rule_email(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a non-blank email lacking ``@``."""
    return _hits(spark, folder, ("bad_email",))


def rule_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose unit price or total is missing, not a number, or negative."""
    return _hits(spark, folder, tuple(f"bad_numeric:{c}" for c in rules.NON_NEGATIVE_COLUMNS))


def rule_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose discount is missing, not a number, or outside 0 to 100."""
    return _hits(spark, folder, ("bad_discount",))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged feed row with its labels joined in fixed order."""
    return rules.quarantine_reasons(feed(spark, folder))


def clean_split(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows that no rule flags (returned whether or not the gate passes)."""
    return quality.clean_rows(annotated_batch(spark, folder))


def quality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failed batch rows per rule label."""
    return quality.breakdown(batch(spark, folder))


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """The gate report of the batch: counts, score and pass at 80 percent."""
    return quality.quality_report(annotated_batch(spark, folder))


def quality_by_export(spark: SparkSession, folder: str) -> DataFrame:
    """The gate report of every export file scored as its own batch.

    One shuffle deduplicates within each file, one aggregate scores all files.
    """
    per_file = dedup.dedup_by_key(feed(spark, folder), order=("line_no",), within=("export_id",))
    return quality.quality_by_group(quality.annotate(per_file), "export_id")


def placeholder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier audit: placeholder hits per column name, and unknown statuses."""
    return quality.placeholder_audit(batch(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Percent NULL and exact distinct count of every batch column."""
    return profile.profile_columns(batch(spark, folder))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Percent NULL and approximate distinct count of every batch column."""
    return profile.profile_columns_approx(batch(spark, folder))


def numeric_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null values of the money and discount columns that are not numbers."""
    return profile.numeric_coercion_report(feed(spark, folder))


def raw_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows per raw status text, without NULL and Cancelled."""
    return profile.raw_status_counts(batch(spark, folder))


def schema_gate_query(spark: SparkSession, folder: str) -> DataFrame:
    """The feed, once its columns pass the schema gate (models included)."""
    return schema_gate(feed(spark, folder), for_models=True)



def _per_file_batch(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_by_key(feed(spark, folder), order=("line_no",), within=("export_id",))


def rule_failures_by_export(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rows per export file and rule label, each file deduplicated on its own."""
    return quality.breakdown_by_group(_per_file_batch(spark, folder), "export_id")


def storefront_quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per storefront and day, the file's score against the storefront's trailing score."""
    per_file = quality.quality_by_group(quality.annotate(_per_file_batch(spark, folder)), "export_id")
    shaped = per_file.select(
        storefront("export_id").alias("storefront"),
        export_day("export_id").alias("export_day"),
        "total_rows",
        "clean_rows",
    )
    return drift(shaped)
