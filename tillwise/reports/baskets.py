"""Market basket analysis of products that are bought together.

A basket is the set of distinct catalogue products in a completed order. Baskets of all sizes
are included; ``operators.cooccurrence`` avoids exploding large baskets into pairs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, array_size, col, explode

from tillwise.functions.columns import zero_if_null
from tillwise.model import Shop
from tillwise.operators.cooccurrence import CooccurrenceGraph, frequent_itemsets
from tillwise.operators.graph import connected_components, pagerank
from tillwise.operators.joins import salted_join
from tillwise.reports import sales
from tillwise.scratch import materialize


def order_products(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return one row per order and catalogue product, salting the join to handle skewed orders."""
    lines = shop.order_items.select("order_item_id", "order_id", "product_id")
    product_ids = shop.products.select("product_id")
    order_lines = salted_join(lines, orders, "order_id", "order_item_id").drop(
        "order_item_id"
    )
    return order_lines.distinct().join(product_ids, "product_id")


def _basket_members(shop: Shop) -> DataFrame:
    basket_items = order_products(shop, sales.completed_orders(shop).select("order_id"))
    return materialize(
        basket_items.select("order_id", "product_id").toDF("basket", "item")
    )


def frequent_pairs(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Find frequent pairs, with support counts for the pair and for each product.

    ``basket_items`` should contain materialized ``(basket, item)`` rows.
    """
    pairs = frequent_itemsets(basket_items, min_orders, max_size=2).select(
        col("items")[0].alias("product_a"),
        col("items")[1].alias("product_b"),
        col("baskets").alias("pair_orders"),
    )
    item_counts = materialize(basket_items.groupBy("item").count())
    return (
        pairs.join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def product_pair_lift(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_orders`` baskets."""
    basket_items = _basket_members(shop)
    basket_count = basket_items.select("basket").distinct().count()
    n_ab, n_a, n_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return frequent_pairs(basket_items, min_orders).select(
        "*",
        (n_ab / n_a).alias("confidence_a_to_b"),
        (n_ab / n_b).alias("confidence_b_to_a"),
        (n_ab * basket_count / (n_a * n_b)).alias("lift"),
    )


def frequent_bundles(shop: Shop, min_orders: int = 5, max_size: int = 4) -> DataFrame:
    """Find itemsets of two to ``max_size`` products in at least ``min_orders`` baskets."""
    return frequent_itemsets(_basket_members(shop), min_orders, max_size).select(
        array_join("items", ",").alias("bundle"),
        array_size("items").cast("long").alias("bundle_size"),
        col("baskets").alias("orders"),
    )


def product_families(
    shop: Shop, min_orders: int = 3, min_jaccard: Decimal = Decimal("0.05")
) -> DataFrame:
    """Group products into families using connected components of the co-purchase graph.

    Two products are connected if they share at least ``min_orders`` baskets and the Jaccard
    similarity of their basket sets is at least ``min_jaccard``.
    """
    union_count = col("orders_a") + col("orders_b") - col("pair_orders")
    edges = materialize(
        frequent_pairs(_basket_members(shop), min_orders)
        .filter(col("pair_orders") >= union_count * min_jaccard)
        .select("product_a", "product_b")
    )
    endpoints = edges.select(
        explode(array("product_a", "product_b")).alias("product_id")
    )
    return (
        connected_components(shop.products.select("product_id"), "product_id", edges)
        .join(endpoints.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            col("component").alias("family_id"),
            col("component_size").alias("family_size"),
            zero_if_null("count").alias("links"),
        )
    )


def product_copurchase_rank(shop: Shop, damping: float = 0.85) -> DataFrame:
    """Score each product's co-purchase centrality by weighted PageRank, to within 0.1%."""
    graph = CooccurrenceGraph(_basket_members(shop))
    ranked = pagerank(graph.nodes(), graph.inflows, damping)
    return ranked.select(col("node").alias("product_id"), "neighbours", "score")
