"""Row-level extracts of the data behind the reports, for validation or downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from tillwise.functions.dates import month_offset, year_month
from tillwise.functions.money import line_profit, line_revenue, margin_pct, unit_margin
from tillwise.model import Shop
from tillwise.reports import sales


def line_revenues(shop: Shop) -> DataFrame:
    """Return each sold line's month and unrounded revenue, which the monthly report aggregates."""
    return sales.sold_lines(shop).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        year_month("order_date").alias("year_month"),
        line_revenue().alias("revenue"),
    )


def line_profits(shop: Shop) -> DataFrame:
    """Return unrounded reported and full-cost profit for each sold line of a catalogue product."""
    return sales.sold_product_lines(shop).select(
        "order_item_id",
        "product_id",
        "category",
        line_profit().alias("reported_profit"),
        line_profit(discount_cost=False).alias("full_cost_profit"),
    )


def unit_margins(shop: Shop) -> DataFrame:
    """Return the margin of every catalogue product, including those with no sales."""
    return shop.products.select(
        "product_id",
        "price",
        "cost",
        unit_margin().alias("gross_margin_per_unit"),
        margin_pct().alias("margin_pct"),
    )


def customer_orders(shop: Shop) -> DataFrame:
    """Return completed orders that match a customer, with the signup cohort and period number."""
    orders = sales.completed_orders(shop).join(shop.customers, "customer_id")
    return orders.select(
        "order_id",
        "customer_id",
        "region",
        year_month("signup_date").alias("cohort_month"),
        month_offset("signup_date", "order_date").alias("period_number"),
        datediff("order_date", "signup_date").cast("long").alias("days_since_signup"),
    )
