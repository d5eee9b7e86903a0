"""Audiences, schedules and random assignments for marketing campaigns."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, when

from tillwise.functions.columns import is_true
from tillwise.functions.dates import shift_date
from tillwise.functions.text import normalize_email
from tillwise.model import Shop
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.sampling import (
    DEFAULT_SEED,
    random_flag,
    sample_per_row,
    weighted_choice,
)
from tillwise.reports import rfm, sales


def win_back_audience(
    shop: Shop,
    as_of: date | None = None,
    segments: Sequence[str] = rfm.LAPSING_SEGMENTS,
) -> DataFrame:
    """Return lapsing buyers with a valid email, keeping the highest-spending account per email."""
    contactable_buyers = (
        rfm.score_buyers(rfm.rfm_measures(shop, as_of, ("email",)))
        .withColumn("email", normalize_email("email"))
        .filter(col("rfm_segment").isin(*segments) & col("email").isNotNull())
        .select("email", "customer_id", "rfm_segment", "recency_days", "monetary")
    )
    return top_k_per_group(
        contactable_buyers, ["email"], "monetary", "customer_id", 1
    ).drop("position")


def follow_up_schedule(
    shop: Shop, end_date: date, after_days: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Return post-signup follow-up dates and whether the customer has ordered by each one.

    Due dates are clamped to ``end_date``.
    """
    order_dates = (
        sales.completed_orders(shop).select("customer_id", "order_date").distinct()
    )
    post_signup_date = when(col("order_date") >= col("signup_date"), col("order_date"))
    return (
        shop.customers.filter(col("signup_date").isNotNull())
        .join(order_dates, "customer_id", "left")
        .groupBy("customer_id", "signup_date")
        .agg(F.min(post_signup_date).alias("first_order"))
        .withColumn("after_days", explode(lit(list(after_days)).cast("array<long>")))
        .withColumn("due_date", shift_date("signup_date", col("after_days"), end_date))
        .select(
            "customer_id",
            "after_days",
            "due_date",
            (datediff("due_date", "signup_date") != col("after_days")).alias("clamped"),
            is_true(col("first_order") <= col("due_date")).alias("has_ordered"),
        )
    )


def assign_campaign_groups(
    shop: Shop, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a random group that is stable as customers are added or removed."""
    group = weighted_choice("customer_id", weights, seed)
    return shop.customers.select("customer_id", "region", group.alias("campaign_group"))


def assign_holdout_flags(
    shop: Shop, signed_up_before: date, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all customers, with a random fraction of early signups ``flagged`` as a holdout."""
    eligible = is_true(col("signup_date") < signed_up_before)
    flagged = random_flag("customer_id", rate, seed, eligible)
    return shop.customers.select(
        "customer_id", eligible.alias("eligible"), flagged.alias("flagged")
    )


def sample_offers(
    shop: Shop,
    premium_tier: str,
    premium_price: Decimal,
    count: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample products to offer each customer, without replacement.

    Premium-tier customers are offered products priced at ``premium_price`` or more, and all
    other customers are offered products below that price.
    """
    customers = shop.customers.withColumn(
        "pool", is_true(col("segment") == premium_tier)
    )
    products = shop.products.withColumn("pool", col("price") >= premium_price)
    return sample_per_row(customers, "customer_id", products, "product_id", count, seed)
