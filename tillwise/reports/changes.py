"""Decomposition of month-over-month revenue changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, struct, when

from tillwise.functions.columns import total
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import round_to_cents, line_revenue, ratio
from tillwise.model import Shop
from tillwise.operators.series import fill_gaps
from tillwise.reports import sales


def revenue_change_drivers(shop: Shop) -> DataFrame:
    """Decompose each calendar month's revenue change into four additive effects.

    For continuing products (those with units sold in both months), the volume effect is the change
    in units valued at the previous month's average price, and the price effect is the rest of the
    change in gross revenue. The assortment effect is the gross revenue change of all other
    products, and the discount effect is the remainder. Lines with a null quantity, unit price or
    discount are excluded.
    """
    product_months = (
        sales.filter_dated(sales.sold_lines(shop))
        .dropna(subset=["quantity", "unit_price", "discount"])
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("unit_price")).alias("gross"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    units = col("units")
    gross = col("gross")
    prev = col("last")
    lagged_sales = lag(struct("month", "units", "gross"))
    is_continuing = (
        (add_months(prev["month"], 1) == col("month"))
        & (prev["units"] > 0)
        & (units > 0)
    )
    volume_effect = ratio((units - prev["units"]) * prev["gross"], prev["units"])
    monthly_totals = (
        product_months.withColumn(
            "last", lagged_sales.over(Window.partitionBy("product_id").orderBy("month"))
        )
        .groupBy("month")
        .agg(
            round_to_cents(F.sum("revenue")).alias("revenue"),
            F.sum("gross").alias("gross"),
            total(when(is_continuing, volume_effect)).alias("volume"),
            total(when(is_continuing, gross - prev["gross"])).alias("continued"),
        )
    )
    deltas = {
        name: col(name) - lag(name).over(Window.orderBy("month"))
        for name in ("revenue", "gross")
    }
    return (
        fill_gaps(monthly_totals, "month", "month")
        .withColumns(deltas)
        .filter(col("revenue").isNotNull())
        .select(
            year_month("month").alias("year_month"),
            col("revenue").alias("revenue_change"),
            col("volume").alias("volume_effect"),
            (col("continued") - col("volume")).alias("price_effect"),
            (gross - col("continued")).alias("assortment_effect"),
            (col("revenue") - gross).alias("discount_effect"),
        )
    )
