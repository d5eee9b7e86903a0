"""Sketch- and sample-based estimates for metrics that are too expensive to compute exactly.

Every sketch has a fixed size and is partially aggregated in each task before the shuffle.
"""

import math
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sqrt,
    transform,
    try_multiply,
    try_sum,
    when,
    xxhash64,
)

from tillwise.functions.columns import zero_if_null
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import round_to_cents, line_revenue
from tillwise.model import Shop
from tillwise.operators.sampling import DEFAULT_SEED, random_flag, weighted_sample
from tillwise.reports import rfm, sales, slices

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# A frequent-items sketch needs _COUNTERS_PER_ERROR / error counters for a given relative error.
_COUNTERS_PER_ERROR = 3.5

_CUBE_DIMENSIONS = ("month", "region", "category")


def _month() -> Column:
    return month_start("order_date").alias("month")


def buyer_sketches(shop: Shop) -> DataFrame:
    """Compute exact line counts and mergeable HLL buyer sketches by month, region and category."""
    # Hash the ids first, because the sketch would skip empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), BUYER_SKETCH_BITS)
    return (
        slices.sales_slice(shop)
        .groupBy(_month(), "region", "category")
        .agg(count("*").alias("lines"), buyer_sketch.alias("buyers"))
        .withColumn("month", year_month("month"))
    )


def approx_buyers_cube(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at every cube level, using only the ``buyer_sketches`` output."""
    return sketches.cube(*_CUBE_DIMENSIONS).agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )


def approx_order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month, since bulk orders skew the mean."""
    order_value = round_to_cents(zero_if_null("revenue")).cast("double")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        order_value, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        sales.filter_dated(sales.sold_orders(shop))
        .groupBy(_month())
        .agg(count("*").alias("orders"), estimates.alias("estimates"))
        .select(
            year_month("month").alias("year_month"),
            "orders",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_best_sellers(shop: Shop, min_share: float = 0.005) -> DataFrame:
    """Estimate each month's most frequent products, using memory independent of catalogue size.

    Every product with at least ``min_share`` of the month's lines is reported, and none with less
    than half that share. The count error is at most ``min_share / 4`` of the month's lines.
    """
    error = min_share / 4
    threshold = min_share - error
    frequent_items = call_function(
        "approx_top_k",
        col("product_id"),
        lit(math.ceil(1 / (threshold - error))),
        lit(math.ceil(_COUNTERS_PER_ERROR / error)),
    )
    return (
        sales.filter_dated(sales.sold_lines(shop))
        .filter(col("product_id").isNotNull())
        .groupBy(_month())
        .agg(count("*").alias("month_lines"), frequent_items.alias("frequent"))
        .select(
            "month",
            "month_lines",
            inline("frequent").alias("product_id", "approx_lines"),
        )
        .filter(col("approx_lines") >= threshold * col("month_lines"))
        .withColumn("year_month", year_month("month"))
        .select("year_month", "product_id", "month_lines", "approx_lines")
    )


def _signed_measure(measure: str, sign: int) -> Column:
    """Apply ``sign`` to an RFM measure so that higher is better, with nulls ranked lowest."""
    return coalesce(col(measure).cast("double") * sign, lit(-math.inf))


def rfm_cut_points(measures: DataFrame) -> DataFrame:
    """Estimate the three quartile ``cuts`` for each RFM ``measure``, ordered worst to best."""
    quartiles = [step / rfm.QUARTILES for step in range(1, rfm.QUARTILES)]

    def estimate_cuts(measure: str, sign: int) -> Column:
        signed_cuts = percentile_approx(
            _signed_measure(measure, sign), quartiles, QUANTILE_ACCURACY
        )
        return transform(signed_cuts, lambda cut: cut * sign).alias(measure)

    return measures.agg(*starmap(estimate_cuts, rfm.SCORES.values())).unpivot(
        [], None, "measure", "cuts"
    )


def score_by_cut_points(measures: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Add RFM scores from stored cut points, so equal values score the same in any batch."""
    cuts_by_measure = dict(cut_points.collect())

    def compute_score(measure: str, sign: int) -> Column:
        signed_value = _signed_measure(measure, sign)
        above_cut_flags = (
            (signed_value > cut * sign).cast("long")
            for cut in cuts_by_measure[measure] or ()
        )
        return sum(above_cut_flags, lit(1).cast("long"))

    return measures.withColumns(
        {name: compute_score(*spec) for name, spec in rfm.SCORES.items()}
    )


def sampled_revenue_estimate(
    shop: Shop, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate monthly revenue and its standard error from a Bernoulli sample of whole orders.

    Uses the Horvitz-Thompson estimator. Sampling depends only on the order id, so order items are
    filtered as they are scanned and only the sampled rows are shuffled.
    """
    is_sampled = random_flag("order_id", rate, seed)
    value = col("value")
    orders = sales.filter_dated(sales.completed_orders(shop))
    counts = orders.groupBy(_month()).agg(
        count("*").alias("orders"), count_if(is_sampled).alias("sampled_orders")
    )
    # Sum squares as decimals unless they could overflow, since decimal sums are order-independent.
    fits_decimal = F.max(F.abs(value)) * F.sum(F.abs(value)).cast("double") < 1e30
    sum_squares = when(fits_decimal, try_sum(try_multiply(value, value))).otherwise(
        F.sum(value**2)
    )
    sums = (
        shop.order_items.filter(is_sampled)
        .groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("value"))
        .join(orders.filter(is_sampled), "order_id")
        .groupBy(_month())
        .agg(F.sum(value).alias("values"), sum_squares.alias("squares"))
    )
    return counts.join(sums, "month", "left").select(
        year_month("month").alias("year_month"),
        "orders",
        "sampled_orders",
        (zero_if_null("values") / rate).alias("estimated_revenue"),
        sqrt(zero_if_null("squares") * ((1 - rate) / rate**2)).alias("standard_error"),
    )


def sample_audit_lines(
    shop: Shop, num_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample order lines with replacement, weighted by gross value, for a revenue audit."""
    gross_value = col("quantity") * col("unit_price")
    return weighted_sample(
        shop.order_items, "order_item_id", gross_value, num_draws, seed
    )
