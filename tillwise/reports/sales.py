"""Base sales datasets for the reports, at line, order, buyer and product grain.

Rows are aggregated to a grain before joining the table at that grain. This makes the join
one-to-one, and skewed keys (large orders, marketplace accounts, best sellers) are partially
aggregated in each task before any shuffle. Line-level datasets join on ``order_id`` last, so that
counting distinct orders afterwards needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillwise.functions.money import line_revenue
from tillwise.model import COMPLETED_STATUSES, Shop


def is_completed(statuses: Sequence[str] = COMPLETED_STATUSES) -> Column:
    """Return whether the row's status exactly matches a revenue-generating status."""
    return col("status").isin(*statuses)


def completed_orders(
    shop: Shop, statuses: Sequence[str] = COMPLETED_STATUSES
) -> DataFrame:
    """Return the ID, customer, date and status of completed orders, with or without lines."""
    return shop.orders.filter(is_completed(statuses)).select(
        "order_id", "customer_id", "order_date", "status"
    )


def filter_dated(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``order_date``."""
    return df.filter(col("order_date").isNotNull())


def filter_has_customer_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``, even if it is not in the customers table."""
    return df.filter(col("customer_id").isNotNull())


def sold_lines(shop: Shop) -> DataFrame:
    """Return the line items of completed orders, joined with their order columns."""
    return shop.order_items.join(completed_orders(shop), "order_id")


def sold_product_lines(shop: Shop) -> DataFrame:
    """Return the sold lines of catalogue products, joined with their product columns."""
    lines = shop.order_items.join(named_products(shop), "product_id")
    return lines.join(completed_orders(shop), "order_id")


def named_products(shop: Shop) -> DataFrame:
    """Return the products table with ``name`` renamed to ``product_name``."""
    return shop.products.withColumnRenamed("name", "product_name")


def sold_orders(shop: Shop) -> DataFrame:
    """Return completed orders that have lines, with their unrounded ``revenue``.

    ``priced_lines`` counts lines with non-null revenue; if there are none, ``revenue`` is null.
    """
    revenue = line_revenue()
    totals = shop.order_items.groupBy("order_id").agg(
        F.sum(revenue).alias("revenue"), count(revenue).alias("priced_lines")
    )
    return completed_orders(shop).join(totals, "order_id")


def buyer_sales(shop: Shop) -> DataFrame:
    """Aggregate sales by customer ID: ``orders``, unrounded ``revenue`` and ``priced_lines``."""
    return (
        sold_orders(shop)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("priced_lines").alias("priced_lines"),
        )
    )


def product_sales(shop: Shop) -> DataFrame:
    """Return distinct ``orders``, ``units`` and ``revenue`` for each catalogue product with sales.

    ``priced_units`` includes only lines with non-null revenue, and ``paid_units`` weights those
    units by ``1 - discount``. Profit can be derived from these columns and the product's cost.
    """
    priced_units = when(line_revenue().isNotNull(), col("quantity"))
    totals = (
        sold_lines(shop)
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
            F.sum(priced_units).alias("priced_units"),
            F.sum(priced_units * (1 - col("discount"))).alias("paid_units"),
        )
    )
    return totals.join(named_products(shop), "product_id")


def product_revenue_by(shop: Shop, **periods: Column) -> DataFrame:
    """Sum unrounded ``revenue`` by catalogue product and order-date period, with ``category``."""
    totals = (
        filter_dated(sold_lines(shop))
        .groupBy(
            "product_id", *(period.alias(name) for name, period in periods.items())
        )
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    return totals.join(shop.products.select("product_id", "category"), "product_id")
