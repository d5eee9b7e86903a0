"""Purchase frequency and cadence reports, based only on the orders table.

A buyer is any customer id on a completed order, even if it is missing from the customers table.
Orders without lines are included. Each buyer's history is reduced to one row per day or month
before window functions are applied, so window partitions are bounded by the date range even for
a hot key with a third of all orders.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    posexplode,
    product,
    row_number,
    when,
)

from tillwise.functions.columns import total
from tillwise.functions.dates import days_since, month_start, year_month
from tillwise.functions.money import percent, ratio
from tillwise.model import Shop
from tillwise.operators.series import cumulative_sum, fill_gaps
from tillwise.reports import sales


def _count_orders_by_customer(shop: Shop) -> DataFrame:
    orders = sales.filter_has_customer_id(sales.completed_orders(shop))
    return orders.groupBy("customer_id").agg(count("*").alias("order_count"))


def _get_purchase_dates(shop: Shop) -> DataFrame:
    orders = sales.filter_dated(
        sales.filter_has_customer_id(sales.completed_orders(shop))
    )
    return orders.select("customer_id", col("order_date").alias("day"))


def buyers_by_order_count(shop: Shop) -> DataFrame:
    """Return ``num_customers`` per ``order_count``, the basis of the repeat purchase reports.

    The result is small: a billion orders produce fewer than 45,000 distinct order counts.
    """
    return (
        _count_orders_by_customer(shop)
        .groupBy("order_count")
        .agg(count("*").alias("num_customers"))
    )


def repeat_purchase_rate(shop: Shop, counts: DataFrame | None = None) -> DataFrame:
    """Return one row with the repeat purchase rate and the mean and maximum orders per buyer.

    Pass the shop's ``buyers_by_order_count`` result as ``counts`` to avoid recounting orders.
    """
    if counts is None:
        counts = _count_orders_by_customer(shop).withColumn("num_customers", lit(1))
    order_count = col("order_count")
    num_customers = col("num_customers")
    buyers = total(num_customers)
    repeat_buyers = total(when(order_count > 1, num_customers))
    return counts.agg(
        buyers.alias("total_customers_with_orders"),
        repeat_buyers.alias("repeat_customers"),
        percent(repeat_buyers, buyers).alias("repeat_purchase_rate_pct"),
        ratio(F.sum(order_count * num_customers), buyers).alias(
            "avg_orders_per_customer"
        ),
        F.max("order_count").alias("max_orders_single_customer"),
    )


def repeat_buyer_split(shop: Shop, counts: DataFrame | None = None) -> DataFrame:
    """Return the count and share of repeat and one-time buyers, one row per buyer type."""
    buyers = col("total_customers_with_orders")
    repeat_buyers = col("repeat_customers")
    type_counts = create_map(
        lit("Repeat Buyers"), repeat_buyers, lit("One-Time"), buyers - repeat_buyers
    )
    split = repeat_purchase_rate(shop, counts).select(
        buyers, explode(type_counts).alias("buyer_type", "customers")
    )
    share = percent("customers", buyers, 1, half_even=True)
    return split.select("buyer_type", "customers", share.alias("share_pct"))


def order_frequency_distribution(
    shop: Shop, max_orders: int | None = None
) -> DataFrame:
    """Count buyers by number of orders. ``max_orders`` truncates the tail, e.g. for a chart."""
    counts = buyers_by_order_count(shop)
    if max_orders is not None:
        counts = counts.filter(col("order_count") <= max_orders)
    return counts.orderBy("order_count")


def monthly_buyer_movement(shop: Shop) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers by month, with cumulative repeat rate."""
    window = Window.partitionBy("customer_id").orderBy("month")
    buyer_months = (
        _get_purchase_dates(shop)
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(count("*").alias("orders"))
        .withColumns(
            {
                "previous": lag("month").over(window),
                "so_far": F.sum("orders").over(window),
            }
        )
    )
    is_first_repeat = (col("so_far") > 1) & (col("so_far") - col("orders") <= 1)
    monthly_counts = buyer_months.groupBy("month").agg(
        count("*").alias("active_buyers"),
        count_if(col("previous").isNull()).alias("new_buyers"),
        count_if(col("previous") == add_months("month", -1)).alias("retained_buyers"),
        count_if(is_first_repeat).alias("new_repeaters"),
    )
    active = col("active_buyers")
    retained = col("retained_buyers")
    prev_active = lag(active, default=0).over(Window.orderBy("month"))
    repeat_rate = percent(
        cumulative_sum("new_repeaters", "month"), cumulative_sum("new_buyers", "month")
    )
    return fill_gaps(monthly_counts, "month", "month").select(
        year_month("month").alias("year_month"),
        active,
        "new_buyers",
        retained,
        (active - col("new_buyers") - retained).alias("reactivated_buyers"),
        (prev_active - retained).alias("lapsed_buyers"),
        repeat_rate.alias("repeat_rate_pct"),
    )


def purchase_gaps(shop: Shop, as_of: date) -> DataFrame:
    """Return each repeat buyer's median and maximum gap between purchase dates.

    A buyer is overdue if the time since their last purchase exceeds their maximum gap.
    """
    prev_purchase_date = lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        _get_purchase_dates(shop)
        .distinct()
        .withColumn("gap", datediff("day", prev_purchase_date).cast("long"))
        .filter(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            days_since(F.max("day"), as_of).alias("recency_days"),
        )
        .withColumn("overdue", col("recency_days") > col("max_gap_days"))
    )


def rolling_active_buyers(
    shop: Shop, window_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Compute exact distinct buyer counts over trailing windows ending on each calendar day.

    Each purchase opens an active interval that ends when the window expires or the buyer next
    purchases. The interval is encoded as +1 on its start date and -1 on its end date, and a
    cumulative sum by date gives the counts. The cost is independent of the window length.
    """
    next_purchase_date = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    end_dates = [least(date_add("day", days), "following") for days in window_days]
    events = (
        _get_purchase_dates(shop)
        .distinct()
        .withColumn("following", next_purchase_date)
        .select(posexplode(array("day", *end_dates)).alias("kind", "day"))
    )
    start_count = count_if(col("kind") == 0)
    count_cols = [f"buyers_{days}d" for days in window_days]
    daily_deltas = events.groupBy("day").agg(
        start_count.alias("arrivals"),
        *(
            (start_count - count_if(col("kind") == index)).alias(name)
            for index, name in enumerate(count_cols, start=1)
        ),
    )
    return (
        fill_gaps(daily_deltas, "day", "day")
        .withColumns({name: cumulative_sum(name, "day") for name in count_cols})
        .withColumn("still_to_come", cumulative_sum("arrivals", desc("day")))
        .filter(col("still_to_come") > 0)
        .select("day", *count_cols)
        .orderBy("day")
    )


def second_order_survival(shop: Shop, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve for days between a buyer's first and second orders.

    Buyers with only one order before ``as_of`` are right-censored on that date, so that recent
    buyers are not treated as churned.
    """
    row_num = row_number().over(Window.partitionBy("customer_id").orderBy("day"))
    # Spark applies this window group limit in each task before the shuffle.
    first_two_orders = (
        _get_purchase_dates(shop.before(as_of))
        .withColumn("turn", row_num)
        .filter(col("turn") <= 2)
    )
    is_repeat = count("*") == 2
    end_date = when(is_repeat, F.max("day")).otherwise(as_of)
    durations = (
        first_two_orders.groupBy("customer_id")
        .agg(
            datediff(end_date, F.min("day")).cast("long").alias("days"),
            is_repeat.alias("came_back"),
        )
        .groupBy("days")
        .agg(
            count_if("came_back").alias("repeated"),
            count_if(~col("came_back")).alias("censored"),
        )
        .withColumn(
            "at_risk", cumulative_sum(col("repeated") + col("censored"), desc("days"))
        )
    )
    survival = product(1 - col("repeated") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return durations.select(
        "days", "at_risk", "repeated", "censored", survival.alias("survival")
    )
