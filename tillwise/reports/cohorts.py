"""Cohort analysis of customers grouped by signup month or first purchase month.

A period is the number of calendar months since the cohort month.
"""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tillwise.functions.columns import total
from tillwise.functions.dates import month_offset, month_start, year_month
from tillwise.functions.money import round_to_cents, percent, ratio
from tillwise.model import Shop
from tillwise.reports import sales

LAST_PERIOD = 11


def _members(shop: Shop) -> DataFrame:
    signups = shop.customers.filter(col("signup_date").isNotNull())
    return signups.select("customer_id", month_start("signup_date").alias("cohort"))


def _count_signups_by_cohort(shop: Shop) -> DataFrame:
    return _members(shop).groupBy("cohort").agg(count("*").alias("signups"))


def active_periods(shop: Shop, last_period: int = LAST_PERIOD) -> DataFrame:
    """Return one row per customer and period since signup in which they completed an order."""
    order_months = sales.completed_orders(shop).select(
        "customer_id", month_start("order_date").alias("month")
    )
    return (
        order_months.distinct()
        .join(_members(shop), "customer_id")
        .select(
            "customer_id",
            "cohort",
            month_offset("cohort", "month").alias("period_number"),
        )
        .filter(col("period_number").between(0, last_period))
    )


def _with_cohort_size(periods: DataFrame) -> DataFrame:
    """Add the number of customers active in period 0, dropping cohorts that have none."""
    initial_count = when(col("period_number") == 0, col("active_customers"))
    periods_with_size = periods.withColumn(
        "cohort_size", F.max(initial_count).over(Window.partitionBy("cohort"))
    )
    return periods_with_size.filter(col("cohort_size").isNotNull())


def cohort_retention(
    shop: Shop,
    last_period: int = LAST_PERIOD,
    denominator: Literal["first_month", "signups"] = "first_month",
) -> DataFrame:
    """Compute active buyers per signup month and period as a percentage of cohort size.

    By default, cohort size is the number of customers who ordered in their signup month, so
    retention can exceed 100%. With ``denominator="signups"``, it is the total number of signups.
    """
    periods = (
        active_periods(shop, last_period)
        .groupBy("cohort", "period_number")
        .agg(count("*").alias("active_customers"))
    )
    if denominator == "first_month":
        periods_with_size = _with_cohort_size(periods)
    elif denominator == "signups":
        periods_with_size = periods.join(
            _count_signups_by_cohort(shop).withColumnRenamed("signups", "cohort_size"),
            "cohort",
        )
    else:
        raise ValueError(f"Unknown denominator {denominator!r}")
    return periods_with_size.select(
        year_month("cohort").alias("cohort_month"),
        "cohort_size",
        "period_number",
        "active_customers",
        percent("active_customers", "cohort_size", 1).alias("retention_pct"),
    ).orderBy("cohort_month", "period_number")


def cohort_matrix(retention: DataFrame, last_period: int = LAST_PERIOD) -> DataFrame:
    """Pivot retention to one row per cohort and one column per period; empty periods are null."""
    period_cols = (
        F.max(when(col("period_number") == n, col("retention_pct"))).alias(
            f"period_{n}"
        )
        for n in range(last_period + 1)
    )
    return retention.groupBy("cohort_month").agg(*period_cols).orderBy("cohort_month")


def signup_cohort_conversion(
    shop: Shop, end_date: date, last_period: int = LAST_PERIOD
) -> DataFrame:
    """Compute retention relative to all signups, and cumulative conversions, by cohort and period.

    Every period that starts on or before ``end_date`` has a row, even if it has no orders.
    """
    first_period = F.min("period_number").over(Window.partitionBy("customer_id"))
    activity = (
        active_periods(shop, last_period)
        .withColumn("converts", col("period_number") == first_period)
        .groupBy("cohort", "period_number")
        .agg(
            count("*").alias("active_customers"), count_if("converts").alias("converts")
        )
    )
    periods = sequence(lit(0).cast("long"), lit(last_period))
    period_spine = (
        _count_signups_by_cohort(shop)
        .withColumn("period_number", explode(periods))
        .filter(add_months("cohort", col("period_number").cast("int")) <= end_date)
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("period_number")
    return (
        period_spine.join(activity, ["cohort", "period_number"], "left")
        .fillna(0, ["active_customers", "converts"])
        .select(
            year_month("cohort").alias("cohort_month"),
            "period_number",
            "signups",
            "active_customers",
            F.sum("converts").over(cumulative_window).alias("converted_customers"),
            percent("active_customers", "signups", 1).alias("retention_pct"),
        )
    )


def first_order_cohort_value(shop: Shop) -> DataFrame:
    """Compute lifetime value curves: cumulative revenue per buyer, by first purchase month."""
    periods = (
        sales.filter_dated(sales.filter_has_customer_id(sales.sold_orders(shop)))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", month_offset("cohort", "month").alias("period_number"))
        .agg(count("*").alias("active_customers"), total("revenue").alias("earned"))
    )
    cumulative_revenue = F.sum("earned").over(
        Window.partitionBy("cohort").orderBy("period_number")
    )
    return _with_cohort_size(periods).select(
        year_month("cohort").alias("cohort_month"),
        "period_number",
        "cohort_size",
        "active_customers",
        round_to_cents("earned").alias("revenue"),
        ratio(cumulative_revenue, "cohort_size").alias("cumulative_value"),
    )
