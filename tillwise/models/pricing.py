"""Price and discount recommendations for high-volume, low-margin products.

Demand is modelled with a Poisson regression per product. Log demand is quadratic in the log net
price, plus a term for the extra lift of a discount over an equivalent list price cut. The model
trains on three kinds of observations, each with its own intercept:

* Price trials: units sold per visitor for each offer.
* Monthly sales: the product's share of all order lines, including months without a sale.
* Order lines: units per line at each discount.

Each category is fitted first and serves as the prior for its products, so products with sparse
data shrink towards their category.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exp,
    explode,
    flatten,
    floor,
    hypot,
    lag,
    lead,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from tillwise.functions.columns import first_match, total
from tillwise.functions.money import round_to_cents
from tillwise.model import Shop
from tillwise.operators.frames import union_by_name
from tillwise.reports import products
from tillwise.scratch import ScratchTable, materialize, new_folder
from tillwise.session import run_concurrently
from tillwise.sources.buckets import Buckets
from tillwise.sources.tables import TableFolder, TableWrite

# Prior coefficients for the log net price, its square and the discount.
PRIORS = {"price_elasticity": -2.0, "elasticity_drift": 0.0, "discount_response": 0.0}

_PRIOR_PRECISION = 0.25
_MAX_NEWTON_STEPS = 20
_TOLERANCE = 0.05
# Newton steps are smoothly damped to stay below this norm, which prevents overshooting.
_MAX_STEP_SIZE = 4.0

_PRICE_STEPS, _DISCOUNT_STEPS = 60, 4
_FEATURE_INDICES = range(len(PRIORS))

# Target number of source rows (order lines and trials) per bucket. Each task reads one bucket.
_ROWS_PER_BUCKET = 1_000_000


def recommend_prices(
    shop: Shop,
    trials: DataFrame | None = None,
    price_changes: Sequence[float] | None = None,
) -> DataFrame:
    """Return the most profitable list price and discount for each high-volume, low-margin product.

    The grid search covers the price and discount ranges of the product's trials, or of its sales if
    it has no trials. If given, ``price_changes`` lists the allowed relative price changes instead.
    ``limited_by`` shows whether the best price is the ``lowest``, ``highest`` or ``only`` candidate,
    in which case a trial outside that range may be worthwhile. Profits are net of the full cost and
    assume the product's historical traffic.
    """
    priced_products = shop.products.filter("price > 0").select(
        "product_id", "category", "price", "cost"
    )
    flagged_products, observations = run_concurrently(
        shop.spark,
        lambda: materialize(products.high_volume_low_margin_products(shop)),
        lambda: _bucket_observations_by_product(shop, trials, priced_products),
    )
    is_line_observation = col("kind") == "lines"
    line_count = when(is_line_observation, col("exposure"))
    product_stats = observations.groupBy("product_id").agg(
        total(when(is_line_observation, col("sold"))).alias("units"),
        F.round(F.sum(line_count * col("discount")) / F.sum(line_count), 4).alias(
            "current_discount"
        ),
        _tested_range("list_price").alias("price_range"),
        _tested_range("discount").alias("discount_range"),
    )
    products_to_review = priced_products.join(
        flagged_products, "product_id", "left_semi"
    )
    demand_curves = fit_demand_curves(products_to_review, observations).join(
        product_stats, "product_id", "left"
    )

    if price_changes is None:
        prices = _linspace(
            coalesce("price_range", array("price", "price")), _PRICE_STEPS
        )
    else:
        prices = array(*(col("price") * (1.0 + change) for change in price_changes))
    discounts = _linspace(coalesce("discount_range", lit([0.0, 0.0])), _DISCOUNT_STEPS)
    grid = transform(
        "prices", lambda p: transform(discounts, lambda d: _build_candidate_offer(p, d))
    )
    is_lowest, is_highest = (
        col("best.price") == bound_fn("prices") for bound_fn in (array_min, array_max)
    )
    boundary_cases = [
        (is_lowest & is_highest, "only"),
        (is_lowest, "lowest"),
        (is_highest, "highest"),
    ]
    return (
        demand_curves.fillna(0, ["units", "current_discount"])
        .withColumn("prices", transform(prices, lambda price: round_to_cents(price)))
        .withColumn(
            "current", _build_candidate_offer(col("price"), col("current_discount"))
        )
        .withColumn("best", array_max(flatten(grid)))
        .select(
            "product_id",
            "category",
            "cost",
            *(col("effects")[i].alias(name) for i, name in enumerate(PRIORS)),
            col("price").alias("current_price"),
            "current_discount",
            col("best.price").alias("recommended_price"),
            F.round("best.discount", 4).alias("recommended_discount"),
            first_match(boundary_cases).alias("limited_by"),
            round_to_cents(F.expr("units * current.profit")).alias("current_profit"),
            round_to_cents(F.expr("units * best.profit")).alias("expected_profit"),
            round_to_cents(F.expr("units * (best.profit - current.profit)")).alias(
                "expected_gain"
            ),
        )
    )


def fit_demand_curves(products_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Add each product's fitted coefficients as an ``effects`` array, in ``PRIORS`` order."""
    # Wrap the category in a struct to make the join key null-safe.
    category_key = struct("category").alias("peers")
    priors_df = (
        products_df.select(category_key)
        .distinct()
        .withColumn("effects", lit([*PRIORS.values()]))
    )
    category_effects = _fit_newton(
        observations.select("*", category_key), priors_df, "peers"
    )
    priors_df = products_df.select("product_id", category_key).join(
        category_effects, "peers"
    )
    return products_df.join(
        _fit_newton(observations, priors_df, "product_id"), "product_id"
    )


def _tested_range(name: str) -> Column:
    trial_value = when(col("kind") == "trials", col(name))
    return array(
        *(
            coalesce(bound_fn(trial_value), bound_fn(name))
            for bound_fn in (F.min, F.max)
        )
    )


def _linspace(bounds: Column, num_steps: int) -> Column:
    return array(
        *(
            bounds[0] + (bounds[1] - bounds[0]) * (step / num_steps)
            for step in range(num_steps + 1)
        )
    )


def _build_features(list_price: Column, discount: Column) -> list[Column]:
    log_price_ratio = log(list_price * (1 - discount) / col("price"))
    return [log_price_ratio, log_price_ratio * log_price_ratio, discount]


def _demand_multiplier(features: Sequence[Column]) -> Column:
    return exp(sum(col("effects")[i] * features[i] for i in _FEATURE_INDICES))


def _build_candidate_offer(price: Column, discount: Column) -> Column:
    """Build an offer struct with its expected profit per unit of current demand."""
    current_demand = _demand_multiplier(
        _build_features(col("price"), col("current_discount"))
    )
    profit = (
        _demand_multiplier(_build_features(price, discount))
        / current_demand
        * (price * (1 - discount) - col("cost"))
    )
    return struct(
        profit.alias("profit"), price.alias("price"), discount.alias("discount")
    )


def _bucket_observations_by_product(
    shop: Shop, trials: DataFrame | None, products_df: DataFrame
) -> DataFrame:
    """Store the given products' observations bucketed by product to avoid a shuffle per Newton step."""
    spark = shop.spark
    num_rows = shop.order_items.count() + (0 if trials is None else trials.count())
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_BUCKET)
    )
    catalog = TableFolder(spark, new_folder(spark, "evidence"))

    def write_bucketed(name: str, df: DataFrame) -> DataFrame:
        catalog.publish(
            TableWrite(
                name,
                df,
                partition_by="kind",
                buckets=Buckets("product_id", num_buckets),
            )
        )
        return catalog.read(name)

    offers = write_bucketed(
        "offers",
        _build_observations(shop, trials).repartition(num_buckets, "product_id"),
    )
    return write_bucketed("evidence", offers.join(products_df, "product_id"))


def _build_observations(shop: Shop, trials: DataFrame | None) -> DataFrame:
    """Build demand observations with ``list_price``, ``discount``, ``exposure`` and ``sold``."""
    month = year("order_date") * 12 + F.month("order_date")
    lines = materialize(
        products.valid_sold_lines(shop)
        .filter(col("unit_price") > 0)
        .groupBy("product_id", month.alias("month"), "discount")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("unit_price")).alias("log_prices"),
        )
    )
    sales_by_discount = lines.groupBy("product_id", "discount").agg(
        F.sum("lines").alias("exposure"), F.sum("units").alias("sold")
    )
    list_prices = shop.products.select("product_id", col("price").alias("list_price"))
    observations_by_kind = {
        "lines": sales_by_discount.join(list_prices, "product_id"),
        "months": _build_monthly_observations(lines),
    }
    if trials is not None:
        is_valid_trial = "list_price > 0 and discount >= 0 and discount < 1 and visitors > 0 and units >= 0"
        # Aggregate a product's repeated trials at the same price and discount into one offer.
        offer_keys = ("product_id", "list_price", "discount")
        deduplicated_trials = (
            trials.filter(is_valid_trial)
            .drop("trial_id")
            .repartition(*offer_keys)
            .distinct()
        )
        observations_by_kind["trials"] = deduplicated_trials.groupBy(*offer_keys).agg(
            F.sum("visitors").alias("exposure"), F.sum("units").alias("sold")
        )
    numeric_cols = [
        col(name).cast("double")
        for name in ("list_price", "discount", "exposure", "sold")
    ]
    return union_by_name(
        df.select("product_id", lit(kind).alias("kind"), *numeric_cols)
        for kind, df in observations_by_kind.items()
    )


def _build_monthly_observations(lines: DataFrame) -> DataFrame:
    """Build monthly rows from each product's first sale, filling gaps with the nearest month's price."""
    dated_lines = lines.filter(col("month").isNotNull())
    monthly_exposure = ScratchTable(
        dated_lines.groupBy("month").agg(F.sum("lines").alias("exposure")),
        last=F.max("month"),
    )
    monthly_sales = dated_lines.groupBy(
        "product_id", col("month").alias("sold_in")
    ).agg(
        F.sum("lines").alias("lines"),
        exp(F.sum("log_prices") / F.sum("lines")).alias("list_price"),
    )
    sale_month = col("sold_in")
    window = Window.partitionBy("product_id").orderBy("sold_in")
    fill_bounds = {
        "first": coalesce(
            floor((lag(sale_month).over(window) + sale_month) / 2) + 1, sale_month
        ),
        "last": coalesce(
            floor((lead(sale_month).over(window) + sale_month) / 2),
            lit(monthly_exposure.metrics["last"]),
        ),
    }
    return (
        monthly_sales.withColumns(fill_bounds)
        .withColumn("month", explode(sequence("first", "last")))
        .withColumn("sold", when(col("month") == sale_month, col("lines")).otherwise(0))
        .withColumn("discount", lit(0))
        .join(monthly_exposure.rows, "month")
    )


def _fit_newton(observations: DataFrame, start: DataFrame, key: str) -> DataFrame:
    """Fit ``effects`` per key with Newton's method, using ``start`` as initial values and prior."""
    estimates = materialize(start.select(key, "effects", col("effects").alias("prior")))
    effects = col("effects")
    prior = col("prior")
    step = col("step")
    log_price_ratio, quadratic_term, discount = _build_features(
        col("list_price"), col("discount")
    )
    # Only trials can identify the quadratic term; the sales history has just two or three prices.
    features = [
        log_price_ratio,
        when(col("kind") == "trials", quadratic_term).otherwise(0.0),
        discount,
    ]
    x = col("x")
    expected = col("expected")
    sold = col("sold")

    # Profile out the intercept of each product and observation kind by matching its total sales.
    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(expected * value), F.sum(expected))

    derivative_aggs = {
        f"slope_{i}": F.sum(sold * x[i]) - F.sum(sold) * weighted_mean(x[i])
        for i in _FEATURE_INDICES
    } | {
        f"bend_{i}{j}": F.sum(sold)
        * (weighted_mean(x[i] * x[j]) - weighted_mean(x[i]) * weighted_mean(x[j]))
        for i, j in product(_FEATURE_INDICES, _FEATURE_INDICES)
    }
    gradient = [
        col(f"slope_{i}") - _PRIOR_PRECISION * (effects[i] - prior[i])
        for i in _FEATURE_INDICES
    ]
    neg_hessian = [
        [col(f"bend_{i}{j}") + _PRIOR_PRECISION * (i == j) for j in _FEATURE_INDICES]
        for i in _FEATURE_INDICES
    ]
    newton_step = _solve_symmetric_3x3(neg_hessian, gradient)
    step_norm = sqrt(sum(step[i] * step[i] for i in _FEATURE_INDICES))
    updated_effects = array(
        *(
            effects[i] + step[i] / hypot(step_norm / _MAX_STEP_SIZE, 1.0)
            for i in _FEATURE_INDICES
        )
    )

    for _ in range(_MAX_NEWTON_STEPS):
        # Too many products to broadcast, and a sort-merge join would re-sort observations each step.
        lookup = estimates.hint("shuffle_hash") if key == "product_id" else estimates
        step_result = ScratchTable(
            observations.join(lookup, key)
            .withColumns(
                {
                    "x": array(*features),
                    "expected": col("exposure") * _demand_multiplier(features),
                }
            )
            .groupBy(*{key, "product_id"}, "kind")
            .agg(*(expr.alias(name) for name, expr in derivative_aggs.items()))
            .groupBy(key)
            .agg(*(F.sum(name).alias(name) for name in derivative_aggs))
            .join(estimates, key, "right")
            .fillna(0.0)
            .withColumn("step", newton_step)
            .select(
                key,
                updated_effects.alias("effects"),
                "prior",
                step_norm.alias("length"),
            ),
            longest=F.max("length"),
        )
        estimates = step_result.rows.drop("length")
        if (step_result.metrics["longest"] or 0) < _TOLERANCE:
            break
    return estimates.drop("prior")


def _solve_symmetric_3x3(
    matrix: Sequence[Sequence[Column]], vector: Sequence[Column]
) -> Column:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""

    def determinant(
        a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
    ) -> Column:
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    numerators = (determinant(*matrix[:i], vector, *matrix[i + 1 :]) for i in range(3))
    return array(*(numerator / determinant(*matrix) for numerator in numerators))
