"""Small order frames built by the tests; names and emails are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = (
    "OrderID long, CustomerName string, Email string, ProductName string, UnitPrice double, "
    "TotalAmount double, OrderDate string, Region string, Status string, Discount double"
)

VALID = {
    "OrderID": 1,
    "CustomerName": "Ines Okafor",
    "Email": "ines.okafor@mail.test",
    "ProductName": "Copper kettle",
    "UnitPrice": 31.4,
    "TotalAmount": 94.2,
    "OrderDate": "2026-02-17",
    "Region": "APAC",
    "Status": "Shipped",
    "Discount": 12.5,
}

COLUMNS = list(VALID)


def order_rows(spark: SparkSession, *overrides: dict, schema: str = ORDER_SCHEMA) -> DataFrame:
    """One valid order per override dict, keys numbered from 1 unless given."""
    rows = []
    for i, o in enumerate(overrides, start=1):
        row = dict(VALID, OrderID=i)
        row.update(o)
        rows.append(tuple(row[c] for c in COLUMNS))
    return spark.createDataFrame(rows, schema)


TEXT_SCHEMA = (
    "OrderID string, CustomerName string, Email string, ProductName string, Quantity string, UnitPrice string, "
    "TotalAmount string, OrderDate string, Region string, Status string, Discount string"
)

TEXT_VALID = {"OrderID": "O0001", "Quantity": "3"} | {c: str(v) for c, v in VALID.items() if c != "OrderID"}
TEXT_COLUMNS = [column.split()[0] for column in TEXT_SCHEMA.split(", ")]


def text_rows(spark: SparkSession, *overrides: dict, extra: dict | None = None) -> DataFrame:
    """All-text order rows as read from an export, keys ``O0001`` onwards unless given."""
    names = TEXT_COLUMNS + list(extra or {})
    schema = TEXT_SCHEMA + "".join(f", {k} {v}" for k, v in (extra or {}).items())
    rows = []
    for i, o in enumerate(overrides, start=1):
        row = dict(TEXT_VALID, OrderID=f"O{i:04d}")
        row.update(o)
        rows.append(tuple(row.get(c) for c in names))
    return spark.createDataFrame(rows, schema)
