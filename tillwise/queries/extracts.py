"""Queries that extract the row-level data underlying the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.reports import extracts, sales
from tillwise.sources.store import read_shop


def completed_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return completed orders, which are the ones that count toward revenue."""
    return sales.completed_orders(read_shop(spark, store_dir))


def line_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each sales line with its month and unrounded revenue."""
    return cast_decimals_to_double(extracts.line_revenues(read_shop(spark, store_dir)))


def line_profit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each sales line's profit, both as reported and net of the full cost."""
    return cast_decimals_to_double(extracts.line_profits(read_shop(spark, store_dir)))


def unit_margin(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each product's catalogue margin as an amount and a percentage."""
    return cast_decimals_to_double(extracts.unit_margins(read_shop(spark, store_dir)))


def join_customer_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each completed order with its customer's region, cohort and time since signup."""
    return extracts.customer_orders(read_shop(spark, store_dir))
