"""Data tests on the staged model.

Every check is a count over the model; the suite is one aggregate that counts
all six checks in a single scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.text import SIGNED_DECIMAL_PATTERN

NOT_NULL_COLUMNS = ("OrderID", "CustomerName", "Status")
POSITIVE_COLUMNS = ("OrderID", "TotalAmount")


def not_positive(c: str, numeric: bool) -> Column:
    """True when a value looks numeric yet is at most 0; NULL and other text pass.

    Text must be an optional minus, digits and an optional point with digits;
    a numeric column is tested by value, since its text form may read
    ``1.23456789E7``.
    """
    col = F.col(c)
    if numeric:
        return F.coalesce(col <= F.lit(0), F.lit(False))
    text = col.cast("string")
    return F.coalesce(text.rlike(SIGNED_DECIMAL_PATTERN) & (text.try_cast("double") <= F.lit(0.0)), F.lit(False))


def _is_numeric(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in {"double", "float", "integer", "long", "short", "decimal", "byte"}


def _long_form(agg: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    return agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").alias(value)) for i, n in enumerate(names)])
        )
    )


def check_not_null(staged: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Per column, the rows where it is NULL (zero included)."""
    agg = staged.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(columns)])
    return _long_form(agg, columns, "null_rows")


def check_is_positive(staged: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Per column, values that look numeric yet are zero or below."""
    agg = staged.agg(
        *[F.count_if(not_positive(c, _is_numeric(staged, c))).alias(f"_c{i}") for i, c in enumerate(columns)]
    )
    return _long_form(agg, columns, "failures")


def check_rows(staged: DataFrame, key: str = "OrderID") -> DataFrame:
    """Whole staged rows without a key."""
    return staged.where(F.col(key).isNull())


def check_unique(store: DataFrame, columns: Sequence[str] = ("OrderID", "OrderDate")) -> DataFrame:
    """Per column, each non-null value held by more than one row and its row count.

    One pass: rows are unpivoted into ``(column, value)`` pairs and counted
    with partial aggregation, so a value held by a third of the table is
    summed per task before the shuffle.
    """
    pairs = store.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def check_suite(staged: DataFrame, key: str = "OrderID") -> DataFrame:
    """The six data tests in one scan: ``check``, ``failures`` and ``passed``."""
    checks: list[tuple[str, Column]] = [(f"not_null_{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    checks += [(f"is_positive_{c}", not_positive(c, _is_numeric(staged, c))) for c in POSITIVE_COLUMNS]
    checks.append(("ID_null_check", F.col(key).isNull()))
    agg = staged.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(checks)])
    rows = agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"_c{i}").alias("failures")) for i, (n, _) in enumerate(checks)])
        )
    )
    return rows.withColumn("passed", F.col("failures") == F.lit(0))


class CheckSuiteFailed(RuntimeError):
    """Raised when at least one data test finds offending rows."""


def assert_suite_passes(suite: DataFrame) -> None:
    """Raises ``CheckSuiteFailed`` naming the failed checks; only the failed check rows (at most six) reach the driver."""
    failed = [r["check"] for r in suite.where(~F.col("passed")).collect()]
    if failed:
        raise CheckSuiteFailed("data checks failed: " + ", ".join(failed))
