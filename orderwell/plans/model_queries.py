"""Named queries over current state: the staged model, derived models and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.operators import checks, models
from orderwell.plans.params import ORDER_DAY
from orderwell.sources.tables import STORE, read_table, table_scan, table_path


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORE)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return models.staged_orders(store(spark, folder))


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state with a surrogate key and ``TotalAmount`` parsed when unsigned."""
    return staged(spark, folder)


def customer_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders, amounts, tax and last order date by status."""
    return models.customer_dashboard(staged(spark, folder))


def exclude_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose status is neither NULL nor exactly Cancelled."""
    return models.exclude_cancelled(staged(spark, folder))


def active_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders per status, without Cancelled and NULL."""
    return models.active_status_counts(staged(spark, folder))


def total_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """All staged orders per status."""
    return models.total_by_status(staged(spark, folder))


def order_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Tax of each staged order at 10 percent of price times quantity."""
    return models.order_tax(staged(spark, folder))


def order_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Discount and unit-price percentages of each staged order."""
    return models.order_percentages(staged(spark, folder))


def orders_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders of one order date, spelled YYYY-MM-DD."""
    return models.orders_on_date(store(spark, folder), ORDER_DAY)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten stored orders in key order."""
    return models.preview(store(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys, customer names and statuses in the staged model."""
    return checks.check_not_null(staged(spark, folder))


def check_is_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Staged keys and totals that look numeric yet are zero or below."""
    return checks.check_is_positive(staged(spark, folder))


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole staged rows without an OrderID."""
    return checks.check_rows(staged(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-null OrderID and OrderDate values in current state."""
    return checks.check_unique(store(spark, folder))


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The six data tests on the staged model, with pass or fail per test."""
    return checks.check_suite(staged(spark, folder))


def table_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Current state read whole, in parallel file splits."""
    return table_scan(spark, table_path(folder, STORE))
