"""Row quality rules for an order batch.

Each rule is a label and a two-valued ``Column`` predicate (never NULL, so a
bad row can never slip through a three-valued ``NOT IN``). A rule whose column
is missing from the batch is skipped. The label order is fixed: it is the
order of labels inside ``quarantine_reason``.

All rules are built-in expressions, so they evaluate as one projection inside
whole-stage code generation; nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.text import has_placeholder, is_blank, to_number

# Columns scanned for placeholders, in label order.
PLACEHOLDER_COLUMNS = (
    "CustomerName",
    "Email",
    "ProductName",
    "UnitPrice",
    "TotalAmount",
    "OrderDate",
    "Region",
    "Status",
    "Discount",
)

# Columns that must not be NULL or blank, in label order.
NOT_BLANK_COLUMNS = ("CustomerName", "Email", "ProductName", "OrderDate", "Region")

# Money columns that must be non-negative numbers, in label order.
NON_NEGATIVE_COLUMNS = ("UnitPrice", "TotalAmount")

# The six allowed order statuses, compared exactly.
ALLOWED_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled", "Processing", "Returned")

# Status value that marks an unknown status.
UNKNOWN_STATUS = "{UNKNOWN}"

REASON_SEPARATOR = "; "
REASON_COLUMN = "quarantine_reason"


@dataclass(frozen=True)
class Rule:
    """A quality rule: a label, the columns it needs, and a predicate builder."""

    label: str
    columns: tuple[str, ...]
    build: object  # callable () -> Column, evaluated lazily

    def predicate(self) -> Column:
        return F.coalesce(self.build(), F.lit(False))


def _placeholder(col: str) -> Rule:
    return Rule(f"placeholder:{col}", (col,), lambda: has_placeholder(col))


def _unknown_status() -> Rule:
    return Rule("Unknown Status", ("Status",), lambda: F.col("Status").eqNullSafe(F.lit(UNKNOWN_STATUS)))


def _allowed_status() -> Rule:
    def build() -> Column:
        status = F.col("Status")
        outside = ~status.isin(*ALLOWED_STATUSES) & ~has_placeholder(status)
        return status.isNull() | F.coalesce(outside, F.lit(False))

    return Rule("invalid_status", ("Status",), build)


def _not_blank(col: str) -> Rule:
    return Rule(f"null_or_empty:{col}", (col,), lambda: is_blank(col))


def _email() -> Rule:
    def build() -> Column:
        email = F.col("Email").cast("string")
        return ~is_blank(email) & ~email.contains("@")

    return Rule("bad_email", ("Email",), build)


def _non_negative(col: str) -> Rule:
    def build() -> Column:
        # NULL (missing or not a number) and negative both fail; one parse per row.
        return F.coalesce(to_number(col) < F.lit(0.0), F.lit(True))

    return Rule(f"bad_numeric:{col}", (col,), build)


def _discount_range() -> Rule:
    def build() -> Column:
        return F.coalesce(~to_number("Discount").between(F.lit(0.0), F.lit(100.0)), F.lit(True))

    return Rule("bad_discount", ("Discount",), build)


def order_rules() -> list[Rule]:
    """The 20 order rules, in label order."""
    return (
        [_placeholder(c) for c in PLACEHOLDER_COLUMNS]
        + [_unknown_status(), _allowed_status()]
        + [_not_blank(c) for c in NOT_BLANK_COLUMNS]
        + [_email()]
        + [_non_negative(c) for c in NON_NEGATIVE_COLUMNS]
        + [_discount_range()]
    )


def audit_rules() -> list[Rule]:
    """The earlier two-rule audit: placeholders keyed by bare column name, and unknown status."""
    return [Rule(c, (c,), _placeholder(c).build) for c in PLACEHOLDER_COLUMNS] + [_unknown_status()]


def applicable(df: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """The rules whose columns all exist in ``df`` (exact, case-sensitive names)."""
    present = set(df.columns)
    return [r for r in rules if all(c in present for c in r.columns)]


def flag_column(index: int) -> str:
    return f"_rule_{index:02d}"


def with_rule_flags(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds one boolean column per rule, ``_rule_00`` onwards, in rule order."""
    return df.withColumns({flag_column(i): r.predicate() for i, r in enumerate(rules)})


def reason_from_flags(rules: list[Rule]) -> Column:
    """The failed labels of a flagged row joined by ``"; "``; empty when none failed."""
    return F.concat_ws(
        REASON_SEPARATOR,
        *[F.when(F.col(flag_column(i)), F.lit(r.label)) for i, r in enumerate(rules)],
    )


def with_reasons(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Adds ``quarantine_reason`` (empty text for a clean row) to every row."""
    rules = applicable(df, order_rules() if rules is None else rules)
    flagged = with_rule_flags(df, rules)
    return flagged.withColumn(REASON_COLUMN, reason_from_flags(rules)).drop(
        *[flag_column(i) for i in range(len(rules))]
    )


def rule_hits(
    df: DataFrame,
    rules: list[Rule],
    id_columns: tuple[str, ...] = ("export_id", "line_no"),
) -> DataFrame:
    """Long form: one row per input row and rule that fires: the id columns and ``label``."""
    rules = applicable(df, rules)
    if not rules:
        return df.select(*id_columns, F.lit(None).cast("string").alias("label")).where(F.lit(False))
    flagged = df.select(*id_columns, F.array(*[F.when(r.predicate(), F.lit(r.label)) for r in rules]).alias("_labels"))
    return flagged.select(*id_columns, F.explode(F.array_compact("_labels")).alias("label"))


def quarantine_reasons(
    df: DataFrame,
    id_columns: tuple[str, ...] = ("export_id", "line_no", "OrderID"),
) -> DataFrame:
    """One row per input row with at least one label: the id columns and ``quarantine_reason``."""
    return with_reasons(df).where(F.col(REASON_COLUMN) != F.lit("")).select(*id_columns, REASON_COLUMN)
