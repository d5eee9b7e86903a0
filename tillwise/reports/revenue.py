"""Revenue over time, by region and by category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    substring,
    try_divide,
    when,
    year,
)

from tillwise.functions.columns import first_match, total, zero_if_null
from tillwise.functions.dates import HOLIDAY_MONTHS, month_start, year_month
from tillwise.functions.money import (
    round_to_cents,
    growth_pct,
    line_revenue,
    percent,
    ratio,
)
from tillwise.model import CANCELLED, RETURNED, Shop
from tillwise.operators.series import fill_gaps, overall, share_of_total
from tillwise.reports import sales

# Relative expected daily demand by month. Unlisted months have a weight of 1.0.
SEASONAL_WEIGHTS = {1: 1.3, 6: 1.4, 7: 1.4, 8: 1.4, 11: 3.0, 12: 3.0}


def monthly_revenue_growth(shop: Shop) -> DataFrame:
    """Return monthly revenue and its growth over the previous month that had sales."""
    monthly = (
        sales.filter_dated(sales.sold_orders(shop))
        .groupBy(month_start("order_date").alias("month"))
        .agg(round_to_cents(F.sum("revenue")).alias("monthly_revenue"))
        .withColumn(
            "prev_month_revenue", lag("monthly_revenue").over(Window.orderBy("month"))
        )
    )
    return monthly.orderBy("month").select(
        year_month("month").alias("year_month"),
        "monthly_revenue",
        "prev_month_revenue",
        growth_pct("monthly_revenue", "prev_month_revenue").alias("mom_growth_pct"),
    )


def monthly_trend_flags(
    monthly: DataFrame, peak_months: Sequence[int] = HOLIDAY_MONTHS
) -> DataFrame:
    """Flag peak months and months with non-negative or null growth in the monthly report."""
    flags = {
        "is_peak": substring("year_month", -2, 2).cast("int").isin(*peak_months),
        "is_growing": zero_if_null("mom_growth_pct") >= 0,
    }
    return monthly.withColumns(flags).orderBy("year_month")


def revenue_overview(monthly: DataFrame) -> DataFrame:
    """Aggregate the monthly report to one row with its month count and total revenue."""
    return monthly.agg(
        count("*").alias("months_covered"),
        total("monthly_revenue").alias("total_revenue"),
    )


def revenue_by_region(shop: Shop) -> DataFrame:
    """Return buyers, orders, revenue and mean line revenue per region, highest revenue first."""
    return (
        sales.buyer_sales(shop)
        .join(shop.customers, "customer_id")
        .groupBy("region")
        .agg(
            count("*").alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            ratio(F.sum("revenue"), F.sum("priced_lines")).alias("avg_item_revenue"),
        )
        .orderBy(desc("total_revenue"), "region")
    )


def revenue_by_category(shop: Shop) -> DataFrame:
    """Return orders, units, revenue and revenue share per category, highest revenue first.

    An order is counted once in each category in which it has a line.
    """
    category_totals = (
        sales.sold_product_lines(shop)
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("units_sold"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    return category_totals.select(
        "category",
        "total_orders",
        "units_sold",
        round_to_cents("revenue").alias("total_revenue"),
        share_of_total("revenue").alias("revenue_share_pct"),
    ).orderBy(desc("total_revenue"), "category")


def region_revenue_index(shop: Shop) -> DataFrame:
    """Index each region's revenue share against its customer share; below 100 underperforms."""
    region_totals = (
        shop.customers.join(sales.buyer_sales(shop), "customer_id", "left")
        .groupBy("region")
        .agg(count("*").alias("customers"), total("revenue").alias("earned"))
    )
    revenue_index = percent(
        col("earned") * overall(F.sum("customers")),
        overall(F.sum("earned")) * col("customers"),
    )
    return region_totals.select(
        "region",
        "customers",
        round_to_cents("earned").alias("revenue"),
        share_of_total("customers").alias("customer_share_pct"),
        share_of_total("earned").alias("revenue_share_pct"),
        revenue_index.alias("revenue_index"),
    )


def holiday_revenue_share(
    shop: Shop, holiday_months: Sequence[int] = HOLIDAY_MONTHS
) -> DataFrame:
    """Return each category's holiday revenue, its share of annual revenue and its YoY growth."""
    product_revenue = sales.product_revenue_by(
        shop,
        year=year("order_date").cast("long"),
        holiday=F.month("order_date").isin(*holiday_months),
    )
    yearly = product_revenue.groupBy("year", "category").agg(
        round_to_cents(total("revenue")).alias("revenue"),
        round_to_cents(total(when(col("holiday"), col("revenue")))).alias(
            "holiday_revenue"
        ),
    )
    prev_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.select(
        "*",
        percent("holiday_revenue", "revenue").alias("holiday_share_pct"),
        growth_pct(
            "holiday_revenue", F.max("holiday_revenue").over(prev_year_window)
        ).alias("holiday_growth_pct"),
    )


def returns_by_category(shop: Shop) -> DataFrame:
    """Aggregate returned and cancelled orders by category. Revenue reports exclude these orders."""
    orders = (
        shop.order_items.join(shop.products, "product_id")
        .join(shop.orders, "order_id")
        .groupBy("order_id", "status", "category")
        .agg(F.sum(line_revenue()).alias("value"))
    )
    is_returned = col("status") == RETURNED
    is_cancelled = col("status") == CANCELLED
    return orders.groupBy("category").agg(
        count("*").alias("orders"),
        count_if(is_returned).alias("returned_orders"),
        count_if(is_cancelled).alias("cancelled_orders"),
        percent(count_if(is_returned), count("*")).alias("return_rate_pct"),
        round_to_cents(total(when(is_returned, col("value")))).alias("returned_value"),
        round_to_cents(total(when(is_cancelled, col("value")))).alias(
            "cancelled_value"
        ),
    )


def weighted_calendar(
    shop: Shop, month_weights: Mapping[int, float] = SEASONAL_WEIGHTS
) -> DataFrame:
    """Return actual and seasonally expected order counts for every day of the order history."""
    daily = (
        sales.filter_dated(shop.orders)
        .groupBy(col("order_date").alias("day"))
        .agg(count("*").alias("orders"))
    )
    month = F.month("day")
    weight = first_match(
        ((month == m, float(w)) for m, w in month_weights.items()), default=1.0
    )
    probability = try_divide("weight", overall(F.sum("weight")))
    return (
        fill_gaps(daily, "day", "day")
        .withColumn("weight", weight)
        .select(
            "day",
            "weight",
            probability.alias("probability"),
            "orders",
            (probability * overall(F.sum("orders"))).alias("expected_orders"),
        )
    )
