"""Product rankings, margins and the effect of discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, regr_intercept, regr_slope

from tillwise.functions.columns import first_match, zero_if_null
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import (
    round_to_cents,
    line_profit,
    line_revenue,
    margin_pct,
    percent,
    unit_margin,
)
from tillwise.model import Shop
from tillwise.operators.ranking import (
    group_medians,
    top_k,
    top_k_per_group,
    with_running_total,
)
from tillwise.reports import sales
from tillwise.scratch import materialize

# A product gets the first class whose limit exceeds the revenue share (%) of those ranked above it.
ABC_LIMITS = {"A": 80, "B": 95}


def top_products_by_revenue(shop: Shop, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, with distinct order counts and units sold."""
    products = sales.product_sales(shop).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        col("orders").alias("total_orders"),
        col("units").alias("total_units_sold"),
        round_to_cents("revenue").alias("total_revenue"),
    )
    return top_k(products, "total_revenue", "product_id", k)


def top_products_by_margin(
    shop: Shop, k: int = 10, *, discount_cost: bool = True
) -> DataFrame:
    """Return the top ``k`` sold products by catalogue margin, with their gross profit.

    See ``functions.money.line_profit`` for ``discount_cost``.
    """
    costed_units = col("paid_units" if discount_cost else "priced_units")
    products = sales.product_sales(shop).select(
        "product_id",
        "product_name",
        "category",
        "price",
        "cost",
        unit_margin().alias("gross_margin_per_unit"),
        margin_pct().alias("margin_pct"),
        round_to_cents(col("revenue") - costed_units * col("cost")).alias(
            "total_gross_profit"
        ),
    )
    return top_k(products, "margin_pct", "product_id", k)


def product_revenue_concentration(shop: Shop) -> DataFrame:
    """Rank products with positive revenue, adding cumulative revenue share and ABC class."""
    product_revenue = (
        sales.product_sales(shop)
        .select("product_id", round_to_cents("revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_running_total(
        product_revenue, [desc("revenue"), "product_id"], "revenue"
    )
    preceding_revenue_x100 = (col("running_total") - col("revenue")) * 100
    class_rules = (
        (preceding_revenue_x100 < col("grand_total") * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        percent("running_total", "grand_total").alias("cumulative_share_pct"),
        first_match(class_rules, default="C").alias("abc_class"),
    )


def top_products_per_category_month(shop: Shop, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and month."""
    monthly = sales.product_revenue_by(
        shop, month=month_start("order_date")
    ).withColumn("revenue", round_to_cents(zero_if_null("revenue")))
    return top_k_per_group(
        monthly, ["month", "category"], "revenue", "product_id", k
    ).select(
        year_month("month").alias("year_month"),
        "category",
        "position",
        "product_id",
        "revenue",
    )


def high_volume_low_margin_products(shop: Shop) -> DataFrame:
    """Return products above their category's median units sold and below its median margin."""
    products = materialize(
        sales.product_sales(shop)
        .filter((col("price") > 0) & col("cost").isNotNull())
        .select(
            "product_id",
            "category",
            zero_if_null("units").alias("units_sold"),
            margin_pct().alias("margin_pct"),
        )
    )
    median_cols = {"median_units": "units_sold", "median_margin_pct": "margin_pct"}
    medians = materialize(
        group_medians(products, "category", median_cols).toDF("peers", *median_cols)
    )
    return (
        products.join(medians, col("category").eqNullSafe(col("peers")))
        .filter(col("units_sold") > col("median_units"))
        .filter(col("margin_pct") < col("median_margin_pct"))
        .drop("peers")
    )


def discount_profit_impact(shop: Shop) -> DataFrame:
    """Aggregate discounts, reported profit and full-cost profit by category and discount level."""
    full_cost_profit = line_profit(discount_cost=False)
    discount_amount = col("quantity") * col("unit_price") * col("discount")
    return (
        sales.sold_product_lines(shop)
        .dropna(subset=["quantity", "unit_price", "discount"])
        .filter(col("cost").isNotNull())
        .groupBy("category", "discount")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            round_to_cents(F.sum(line_revenue())).alias("revenue"),
            round_to_cents(F.sum(discount_amount)).alias("discount_given"),
            round_to_cents(F.sum(line_profit())).alias("reported_profit"),
            round_to_cents(F.sum(full_cost_profit)).alias("full_cost_profit"),
            count_if(full_cost_profit < 0).alias("loss_lines"),
        )
    )


def valid_sold_lines(shop: Shop) -> DataFrame:
    """Return sold lines with a positive quantity and a discount in the range [0, 1)."""
    discount = col("discount")
    return sales.sold_lines(shop).filter(
        (col("quantity") > 0) & (discount >= 0) & (discount < 1)
    )


def discount_response(shop: Shop, min_lines: int = 30) -> DataFrame:
    """Regress quantity on discount per product (OLS) and predict it at 0% and 20% discount."""
    quantity = col("quantity").cast("double")
    discount = col("discount").cast("double")
    regressions = (
        valid_sold_lines(shop)
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            (F.min("discount") < F.max("discount")).alias("varied"),
            regr_intercept(quantity, discount).alias("base_quantity"),
            regr_slope(quantity, discount).alias("slope"),
        )
        .filter(col("varied") & (col("lines") >= min_lines))
    )
    return regressions.join(shop.products, "product_id").select(
        "product_id",
        "lines",
        "base_quantity",
        (col("base_quantity") + 0.2 * col("slope")).alias("quantity_at_20_pct"),
    )
