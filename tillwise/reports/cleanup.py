"""Derived keys, labels and prices for cleaning the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
)

from tillwise.functions.columns import first_match
from tillwise.functions.text import (
    normalize_text,
    format_key,
    normalize_email,
    product_label,
)
from tillwise.model import Shop
from tillwise.operators.graph import connected_components
from tillwise.operators.ranking import with_position
from tillwise.scratch import materialize


def lookup_unit_price(shop: Shop) -> DataFrame:
    """Look up each order line's catalogue price and use it to fill in a null unit price."""
    unit_price = col("unit_price")
    catalogue_price = col("price")
    price_state_rules = (
        (unit_price.isNull() & catalogue_price.isNull(), "missing"),
        (unit_price.isNull(), "filled"),
        (catalogue_price.isNull(), "unlisted"),
        (unit_price == catalogue_price, "same"),
    )
    return shop.order_items.join(shop.products, "product_id", "left").select(
        "order_item_id",
        catalogue_price.alias("catalogue_price"),
        coalesce(unit_price, catalogue_price).alias("unit_price"),
        first_match(price_state_rules, default="differs").alias("price_state"),
    )


def renumber_orders(shop: Shop, prefix: str = "O", width: int = 6) -> DataFrame:
    """Assign new consecutive keys to all orders, sorted by date with nulls last."""
    orders = shop.orders.select("order_id", "order_date")
    return with_position(orders, [asc_nulls_last("order_date"), "order_id"]).select(
        "order_id",
        "position",
        format_key(prefix, "position", width).alias("new_order_id"),
    )


def product_labels(shop: Shop) -> DataFrame:
    """Build a short display label for each product."""
    return shop.products.select(
        "product_id", product_label("name", "sub_category").alias("label")
    )


def linked_customer_accounts(shop: Shop) -> DataFrame:
    """Group accounts by person, since duplicates inflate buyer counts and hide repeat purchases.

    Accounts match on email, or on name and signup date, and matches are transitive. Each account
    is linked only to the lowest customer id with the same match key, so the number of edges is
    linear rather than quadratic in the number of accounts sharing a key.
    """
    match_keys = array(
        concat(lit("email "), normalize_email("email")),
        concat(col("signup_date").cast("string"), lit(" "), normalize_text("name")),
    )
    account_keys = shop.customers.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter(col("trait").isNotNull())
    shared_keys = materialize(
        account_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = account_keys.join(shared_keys, "trait").select(
        "customer_id", "first_holder"
    )
    components = connected_components(
        shop.customers.select("customer_id"), "customer_id", edges
    )
    return components.withColumnsRenamed(
        {"component": "person_id", "component_size": "accounts"}
    )
