"""Predict which orders will be returned, to identify revenue at risk early.

The model is a logistic regression on the historical return rates of the order's categories and
customer, and on the order's discounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, signum, when

from tillwise.functions.columns import log_compress, total, zero_if_null
from tillwise.model import DELIVERED, RETURNED, Shop
from tillwise.models import quality
from tillwise.models.fitted import FittedModel, fit_regression
from tillwise.reports import sales
from tillwise.scratch import ScratchTable, materialize, scope
from tillwise.sources.tables import TableFolder, TableWrite

# Each observed return rate is smoothed with this many pseudo-observations at the shop's base rate.
_CATEGORY_PRIOR = 50
_CUSTOMER_PRIOR = 10

# Scale for log compression: discounts above this have a diminishing marginal effect.
_BASELINE_DISCOUNT = 0.05


def _get_settled_orders(shop: Shop) -> DataFrame:
    """Return the dated orders with a known outcome (delivered or returned)."""
    orders = sales.filter_dated(
        shop.orders.filter(col("status").isin(DELIVERED, RETURNED))
    )
    return orders.select(
        "order_id", "customer_id", (col("status") == RETURNED).alias("returned")
    )


def _join_items_to_products(shop: Shop) -> DataFrame:
    return shop.order_items.join(shop.products, "product_id", "left")


def _count_returns(df: DataFrame, key: str) -> DataFrame:
    num_returns = total(when(col("returned"), col("count")))
    return df.groupBy(key).agg(
        F.sum("count").alias("cases"), num_returns.alias("returns")
    )


def _log_lift(
    num_returns: Column, num_cases: Column, prior: int, base_rate: float
) -> Column:
    """Return the log ratio of the smoothed return rate to the base rate, or 0 without history."""
    return zero_if_null(log((num_returns / base_rate + prior) / (num_cases + prior)))


def _with_order_features(
    orders: DataFrame, shop: Shop, model: FittedModel
) -> DataFrame:
    """Add basket features and the customer's return history to each order."""
    base_rate = model.values["base_rate"]
    category_lift = _log_lift(col("returns"), col("cases"), _CATEGORY_PRIOR, base_rate)
    discount = log_compress("discount", _BASELINE_DISCOUNT)
    basket_features = (
        _join_items_to_products(shop)
        .join(model.tables["categories"], "category", "left")
        .groupBy("order_id")
        .agg(
            avg(category_lift).alias("mean_lift"),
            F.max(category_lift).alias("max_lift"),
            avg(discount).alias("mean_discount"),
            avg(signum(discount)).alias("discounted_share"),
        )
    )
    with_history = orders.join(model.tables["customers"], "customer_id", "left")
    return with_history.join(basket_features, "order_id", "left")


def _build_features(
    num_returns: Column, num_cases: Column, model: FittedModel
) -> list[Column]:
    basket_cols = ("mean_lift", "max_lift", "mean_discount", "discounted_share")
    customer_lift = _log_lift(
        num_returns, num_cases, _CUSTOMER_PRIOR, model.values["base_rate"]
    )
    return [customer_lift, *map(zero_if_null, basket_cols)]


def fit_return_risk(shop: Shop) -> FittedModel:
    """Fit the return risk model on the shop's delivered and returned orders."""
    orders = _get_settled_orders(shop)
    customers = ScratchTable(
        _count_returns(orders.withColumn("count", lit(1)), "customer_id"),
        base_rate=(zero_if_null(F.sum("returns")) + 1)
        / (zero_if_null(F.sum("cases")) + 2),
    )
    item_counts = _join_items_to_products(shop).groupBy("order_id", "category").count()
    categories = materialize(
        _count_returns(item_counts.join(orders, "order_id"), "category")
    )
    tables = {"customers": customers.rows, "categories": categories}
    rates = FittedModel(tables=tables, values=customers.metrics)
    # Exclude each training order from its customer's history to avoid target leakage.
    label = col("returned").cast("int")
    features = _build_features(col("returns") - label, col("cases") - 1, rates)
    regression = fit_regression(
        _with_order_features(orders, shop, rates), features, label, "binomial"
    )
    return FittedModel(regression, tables, rates.values)


def score_return_risk(model: FittedModel, orders: DataFrame, shop: Shop) -> DataFrame:
    """Add ``return_probability`` to orders of the shop that the model was not trained on."""
    features = _build_features(col("returns"), col("cases"), model)
    scored = model.predict(_with_order_features(orders, shop, model), features)
    return scored.select(*orders.columns, col("prediction").alias("return_probability"))


def backtest_return_risk(shop: Shop, cutoff: date, output_dir: str) -> DataFrame:
    """Train on orders before ``cutoff``, score the rest, and publish model, scores and quality."""
    catalog = TableFolder(shop.spark, output_dir)
    with scope(shop.spark):
        model = fit_return_risk(shop.before(cutoff)).save(catalog)
        holdout = shop.between(start=cutoff)
        scored = score_return_risk(model, _get_settled_orders(holdout), holdout)
        scores = materialize(
            scored.select("order_id", "return_probability", "returned")
        )
        predictors = {
            "model": "return_probability",
            "base_rate": lit(model.values["base_rate"]),
        }
        report = quality.area_under_roc(scores, "returned", predictors).union(
            quality.mean_squared_error(scores, "returned", predictors)
        )
        catalog.publish(TableWrite("scores", scores), TableWrite("quality", report))
    return catalog.read("scores")
