"""Queries on revenue by month, region and category."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.reports import changes, estimates, revenue
from tillwise.sources.store import read_shop


def monthly_revenue_growth(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth."""
    return cast_decimals_to_double(
        revenue.monthly_revenue_growth(read_shop(spark, store_dir))
    )


def monthly_trend_flags(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the monthly revenue trend with holiday and growth flags."""
    monthly = revenue.monthly_revenue_growth(read_shop(spark, store_dir))
    return cast_decimals_to_double(revenue.monthly_trend_flags(monthly))


def revenue_overview(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the number of months with sales and their total revenue."""
    monthly = revenue.monthly_revenue_growth(read_shop(spark, store_dir))
    return cast_decimals_to_double(revenue.revenue_overview(monthly))


def revenue_by_region(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by customer region."""
    return cast_decimals_to_double(
        revenue.revenue_by_region(read_shop(spark, store_dir))
    )


def revenue_by_category(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and revenue share by product category."""
    return cast_decimals_to_double(
        revenue.revenue_by_category(read_shop(spark, store_dir))
    )


def region_revenue_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Identify regions whose revenue share is below their customer share."""
    return cast_decimals_to_double(
        revenue.region_revenue_index(read_shop(spark, store_dir))
    )


def holiday_revenue_share(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the share of each category's annual revenue from November and December."""
    return cast_decimals_to_double(
        revenue.holiday_revenue_share(read_shop(spark, store_dir))
    )


def returns_by_category(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate returned and cancelled orders and their value by category."""
    return cast_decimals_to_double(
        revenue.returns_by_category(read_shop(spark, store_dir))
    )


def weighted_calendar(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare actual daily order counts with those expected from seasonality."""
    return revenue.weighted_calendar(read_shop(spark, store_dir))


def approx_order_value_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.approx_order_value_quantiles(read_shop(spark, store_dir))


def sampled_revenue_estimate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate monthly revenue and its standard error from a 10% random sample of orders."""
    return estimates.sampled_revenue_estimate(read_shop(spark, store_dir))


def revenue_change_drivers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decompose monthly revenue changes into volume, price, assortment and discount effects."""
    return cast_decimals_to_double(
        changes.revenue_change_drivers(read_shop(spark, store_dir))
    )
