"""Parquet partitioning, clustering and bucketing for fast access by date and foreign key."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, pmod, when

from tillwise.functions.columns import total
from tillwise.functions.dates import year_month
from tillwise.functions.money import round_to_cents, line_revenue
from tillwise.model import ORDER_MONTH, SCHEMAS, Shop
from tillwise.operators.frames import union_by_name
from tillwise.reports.sales import is_completed
from tillwise.sources.buckets import Buckets
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite

# Sorting within a month enables data skipping by customer or product via Parquet min/max stats.
# The trailing unique key lets a skewed customer or product be split across files.
_SORT_KEYS = {
    "orders": ("customer_id", "order_id"),
    "order_items": ("product_id", "order_item_id"),
}

# Point lookups by order id use a Bloom filter, sized adaptively per row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

_MIN_BUCKETS = 4
# A bucket cannot be split: one task aggregates, sorts and joins its orders and items in memory.
_ROWS_PER_BUCKET = 1_500_000


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add the month partition column, which is null for orders without a date."""
    return orders.withColumn(ORDER_MONTH, year_month("order_date"))


def build_clustered_write(
    table: str,
    df: DataFrame,
    months: Collection | None = None,
    buckets: Buckets | None = None,
) -> TableWrite:
    """Build a clustered overwrite of orders or items, for all month partitions or ``months``."""
    df = df.select(*SCHEMAS[table].names, ORDER_MONTH)
    # Range partitioning can split a bucket, so even a huge order is spread across write tasks.
    bucket_cols = [pmod(F.hash(buckets.key), lit(buckets.number))] if buckets else []
    sort_cols = (ORDER_MONTH, *bucket_cols, *_SORT_KEYS[table])
    return TableWrite(
        table,
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        partition_by=ORDER_MONTH,
        partitions=months,
        buckets=buckets,
        options=_BLOOM_FILTER_OPTIONS,
    )


def write_clustered(shop: Shop, store_dir: str) -> Shop:
    """Publish the shop with orders and items partitioned by order month, and read it back.

    Items are partitioned by their order's month; orphan items go to the null partition. The
    destination may be the store that the shop was read from.
    """
    return _write_by_month(shop, store_dir, None)


def write_bucketed(shop: Shop, store_dir: str, buckets: int) -> Shop:
    """Publish like ``write_clustered``, and also co-bucket orders and items by order id.

    In any session, reports can then join the two tables and aggregate lines by order without the
    shuffle that otherwise dominates their cost. Upserts preserve the bucketing. Each bucket is read
    by a single task; use ``suggest_buckets`` for a bucket count that keeps tasks small.
    """
    if buckets < 1:
        raise ValueError("There must be at least one bucket")
    return _write_by_month(shop, store_dir, Buckets("order_id", buckets))


def suggest_buckets(shop: Shop) -> int:
    """Return a bucket count that scales with orders and items to keep bucket size bounded."""
    row_count = shop.orders.count() + shop.order_items.count()
    return max(_MIN_BUCKETS, math.ceil(row_count / _ROWS_PER_BUCKET))


def _write_by_month(shop: Shop, store_dir: str, buckets: Buckets | None) -> Shop:
    store = TableFolder(shop.spark, store_dir)
    orders = with_order_month(shop.orders)
    items = shop.order_items.drop(ORDER_MONTH).join(
        orders.select("order_id", ORDER_MONTH), "order_id", "left"
    )
    store.publish(
        build_clustered_write("order_items", items, buckets=buckets),
        build_clustered_write("orders", orders, buckets=buckets),
        TableWrite("customers", shop.customers),
        TableWrite("products", shop.products),
    )
    return read_shop(shop.spark, store_dir)


def reconcile_month_partitions(clustered_shop: Shop) -> DataFrame:
    """Return revenue and counts of orders, lines, empty orders and orphan lines per month."""
    order_totals = clustered_shop.order_items.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum(line_revenue()).alias("revenue")
    )
    orders = clustered_shop.orders.withColumn("is_order", lit(True))
    return (
        orders.join(order_totals, "order_id", "full")
        .groupBy(ORDER_MONTH)
        .agg(
            count("is_order").alias("orders"),
            total("lines").alias("lines"),
            count_if(col("lines").isNull()).alias("orders_without_lines"),
            total(when(col("is_order").isNull(), col("lines"))).alias(
                "unmatched_lines"
            ),
            round_to_cents(total(when(is_completed(), col("revenue")))).alias(
                "revenue"
            ),
        )
    )


def summarize_month_partitions(clustered_shop: Shop) -> DataFrame:
    """Count orders, lines, and distinct customers and products in each month partition."""

    def count_by_month(
        df: DataFrame, count_alias: str, key: str, distinct_alias: str
    ) -> DataFrame:
        return df.groupBy(ORDER_MONTH).agg(
            count("*").alias(count_alias), count_distinct(key).alias(distinct_alias)
        )

    order_counts = count_by_month(
        clustered_shop.orders, "orders", "customer_id", "customers"
    )
    counts = union_by_name(
        [
            order_counts,
            count_by_month(
                clustered_shop.order_items, "lines", "product_id", "products"
            ),
        ]
    )
    sums = (F.sum(name).alias(name) for name in counts.columns[1:])
    return counts.groupBy(ORDER_MONTH).agg(*sums).fillna(0)
