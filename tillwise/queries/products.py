"""Product queries: rankings, margins, discounts and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.reports import baskets, estimates, products
from tillwise.sources.store import read_shop


def top_products_by_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return cast_decimals_to_double(
        products.top_products_by_revenue(read_shop(spark, store_dir))
    )


def top_products_by_margin(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the top ten products by catalogue margin, among those with sales."""
    return cast_decimals_to_double(
        products.top_products_by_margin(read_shop(spark, store_dir))
    )


def product_revenue_concentration(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative shares and ABC classes."""
    return cast_decimals_to_double(
        products.product_revenue_concentration(read_shop(spark, store_dir))
    )


def top_products_per_category_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    return cast_decimals_to_double(
        products.top_products_per_category_month(read_shop(spark, store_dir))
    )


def high_volume_low_margin_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return products with above-median volume and below-median margin, for price review."""
    return cast_decimals_to_double(
        products.high_volume_low_margin_products(read_shop(spark, store_dir))
    )


def discount_profit_impact(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return forgone revenue and remaining profit by category and discount level."""
    return cast_decimals_to_double(
        products.discount_profit_impact(read_shop(spark, store_dir))
    )


def discount_response(spark: SparkSession, store_dir: str) -> DataFrame:
    """Measure how each product's quantity per line varies with the discount."""
    return products.discount_response(read_shop(spark, store_dir))


def approx_best_sellers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate each month's most frequently sold products using a fixed-size sketch."""
    return estimates.approx_best_sellers(read_shop(spark, store_dir))


def product_pair_lift(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return baskets.product_pair_lift(read_shop(spark, store_dir))


def frequent_bundles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all frequent itemsets of two to four products that appear in at least five orders."""
    return baskets.frequent_bundles(read_shop(spark, store_dir))


def product_families(spark: SparkSession, store_dir: str) -> DataFrame:
    """Group all products into families linked by strong co-purchase associations."""
    return baskets.product_families(read_shop(spark, store_dir))


def product_copurchase_rank(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph, to choose anchors for bundles."""
    return baskets.product_copurchase_rank(read_shop(spark, store_dir))
