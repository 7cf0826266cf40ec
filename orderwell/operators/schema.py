"""Schema gate: required columns of an order batch."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

# Columns every order batch must carry, with exact, case-sensitive names.
REQUIRED_COLUMNS = (
    "OrderID",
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

# Also required when models are built from the batch.
MODEL_COLUMNS = ("Quantity",)


class SchemaError(ValueError):
    """A batch lacks required columns, or there is no batch."""


def schema_gate(
    df: DataFrame | None,
    required: Sequence[str] = REQUIRED_COLUMNS,
    for_models: bool = False,
) -> DataFrame:
    """Returns ``df`` unchanged, or raises ``SchemaError`` naming every missing column.

    Only the schema is inspected, so the check costs no Spark job and runs
    before anything is read or written.
    """
    if df is None:
        raise SchemaError("no input batch")
    needed = list(required) + (list(MODEL_COLUMNS) if for_models else [])
    present = set(df.columns)
    missing = [c for c in needed if c not in present]
    if missing:
        raise SchemaError("missing required columns: " + ", ".join(missing))
    return df
