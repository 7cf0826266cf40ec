"""The derived order models, each a function from DataFrame to DataFrame."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.arithmetic import percentage, tax
from orderwell.functions.keys import surrogate_key
from orderwell.functions.text import WHITE_SPACE_CHARS, to_order_date, unsigned_number

# The eleven order columns, in table order.
ORDER_COLUMNS = (
    "OrderID",
    "CustomerName",
    "Email",
    "ProductName",
    "Quantity",
    "UnitPrice",
    "TotalAmount",
    "OrderDate",
    "Region",
    "Status",
    "Discount",
)

CANCELLED = "Cancelled"

# Tax rate, in percent, applied by the tax model.
TAX_RATE = 10

# First and last (exclusive) day of the calendar spine.
SPINE_START = dt.date(2026, 1, 1)
SPINE_END = dt.date(2030, 12, 31)


def staged_orders(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current-state rows with a surrogate key, ``TotalAmount`` parsed when unsigned.

    ``order_sk`` is the MD5 of ``OrderID`` and ``CustomerName``; the other
    ten order columns stay text. ``keep`` carries extra columns through, such
    as ``loaded_at`` when it serves as the incremental watermark.
    """
    cols = [surrogate_key("OrderID", "CustomerName").alias("order_sk")]
    for c in ORDER_COLUMNS:
        cols.append(unsigned_number(c).alias(c) if c == "TotalAmount" else F.col(c))
    return store.select(*cols, *keep)


def exclude_cancelled(staged: DataFrame) -> DataFrame:
    """Staged rows whose status is neither NULL nor exactly ``Cancelled``."""
    return staged.where(F.col("Status").isNotNull() & (F.col("Status") != F.lit(CANCELLED)))


def active_status_counts(staged: DataFrame) -> DataFrame:
    """Staged rows per status, leaving out NULL and ``Cancelled``."""
    return exclude_cancelled(staged).groupBy("Status").agg(F.count(F.lit(1)).alias("count"))


def total_by_status(staged: DataFrame) -> DataFrame:
    """All staged rows per status; NULL is a group of its own."""
    return staged.groupBy("Status").agg(F.count(F.lit(1)).alias("total_status"))


def order_tax(staged: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """Tax at ``rate`` percent of unit price times quantity, ignoring the discount."""
    return staged.select("OrderID", "TotalAmount", tax("UnitPrice", "Quantity", rate).alias("tax_amount"))


def order_percentages(staged: DataFrame) -> DataFrame:
    """Discount as a percent of the total, and unit price as a percent of quantity."""
    return staged.select(
        "OrderID",
        percentage("Discount", "TotalAmount", denominator_parsed=True).alias("Discount_Percentage"),
        percentage("UnitPrice", "Quantity").alias("Unitprice_Percentage"),
    )


def _exact_sum(amount: Column) -> Column:
    """A sum of doubles that doesn't depend on the order of rows, as the values are added up as decimals.

    Amounts too large for that (from 10**28 on) are added up as doubles.
    """
    exact = amount.try_cast("decimal(38,10)")
    total = F.when(F.count(exact) == F.count(amount), F.try_sum(exact))
    return F.coalesce(total.cast("double"), F.sum(amount))


def customer_dashboard(staged: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """Each customer's staged orders, amounts, tax and last order date by status.

    A customer is an email address, whatever its case (A to Z) and outer white
    space; orders without one together are the customer NULL.
    """
    email = F.btrim(F.translate("Email", ascii_uppercase, ascii_lowercase), F.lit(WHITE_SPACE_CHARS))
    rows = staged.select(
        F.nullif(email, F.lit("")).alias("customer"),
        "Status",
        "TotalAmount",
        tax("UnitPrice", "Quantity", rate).alias("tax_amount"),
        to_order_date("OrderDate").alias("order_date"),
    )
    return rows.groupBy("customer", "Status").agg(
        F.count("*").alias("orders"),
        _exact_sum(F.col("TotalAmount")).alias("total_amount"),
        _exact_sum(F.col("tax_amount")).alias("tax_amount"),
        F.max("order_date").alias("last_order_date"),
    )


def date_spine(spark: SparkSession, start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to, not including, ``end``.

    Generated from a range, so the days are produced in parallel slices; no
    rows when ``end`` is not after ``start``.
    """
    days = max((end - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def orders_on_date(store: DataFrame, day: str) -> DataFrame:
    """Stored rows whose ``OrderDate`` text is exactly ``day`` (``YYYY-MM-DD``)."""
    return store.where(F.col("OrderDate") == F.lit(day))


def preview(store: DataFrame, n: int = 10, key: str = "OrderID") -> DataFrame:
    """The first ``n`` rows by key (NULL last), then the other columns: a repeatable top-n."""
    others = [F.col(c).asc_nulls_last() for c in store.columns if c != key]
    return store.orderBy(F.col(key).asc_nulls_last(), *others).limit(n)
