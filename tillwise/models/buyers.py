"""Models that predict each buyer's churn and revenue for the next quarter.

Both models train on snapshots. A snapshot pairs each buyer's point-in-time features with their
outcomes in the following quarter. Training uses the snapshot from a quarter before the cutoff, to
capture recent behaviour, and the one from a year before, to capture seasonality. Both label
windows end before the cutoff, so no data from that date onwards leaks into a score.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from tillwise.functions.columns import first_match, log_compress, total, zero_if_null
from tillwise.functions.dates import HOLIDAY_MONTHS
from tillwise.functions.money import round_to_cents
from tillwise.model import Shop
from tillwise.models import quality
from tillwise.models.fitted import FittedModel, fit_regression
from tillwise.reports import sales
from tillwise.scratch import ScratchTable, materialize, scope
from tillwise.sources.tables import TableFolder, TableWrite

QUARTER_DAYS = 92

_TRAINING_LAGS = (QUARTER_DAYS, 365)
_LOOKBACK_DAYS = (91, 182, 365)

# Counts above this threshold are log-compressed: they add little signal and would make
# marketplace accounts outliers.
_SATURATION = 20

# Weight, in orders, of the prior that shrinks a buyer's mean order value towards the shop's mean.
_PRIOR_ORDERS = 5


def build_snapshots(shop: Shop, snapshot_dates: Sequence[date]) -> DataFrame:
    """Aggregate past and next-quarter sales per ``snapshot`` and known buyer with a prior sale."""
    age_days, revenue = col("age"), col("revenue")
    is_past = age_days > 0
    orders = (
        sales.sold_orders(shop.before(max(snapshot_dates) + timedelta(QUARTER_DAYS)))
        .withColumn("snapshot", explode(lit(list(snapshot_dates))))
        .withColumn("age", datediff("snapshot", "order_date"))
        .filter(age_days > -QUARTER_DAYS)
    )
    snapshots = orders.groupBy("customer_id", "snapshot").agg(
        count_if(is_past).alias("past_orders"),
        round_to_cents(total(when(is_past, revenue))).alias("past_revenue"),
        F.min(when(is_past, age_days)).alias("recency"),
        F.max(age_days).alias("tenure"),
        *(
            count_if(age_days.between(1, days)).alias(f"orders_{days}d")
            for days in _LOOKBACK_DAYS
        ),
        count_if(~is_past).alias("next_orders"),
        round_to_cents(total(when(~is_past, revenue))).alias("next_revenue"),
    )
    customer_ids = shop.customers.select("customer_id")
    return snapshots.filter(col("past_orders") > 0).join(customer_ids, "customer_id")


def training_days(cutoff: date) -> list[date]:
    """Return the training snapshot dates for a model that scores on ``cutoff``."""
    return [cutoff - timedelta(lag) for lag in _TRAINING_LAGS]


def _holiday_share(start_date: date) -> float:
    quarter_dates = (start_date + timedelta(offset) for offset in range(QUARTER_DAYS))
    return sum(day.month in HOLIDAY_MONTHS for day in quarter_dates) / QUARTER_DAYS


def _build_features(snapshot_dates: Sequence[date]) -> list[Column]:
    recency = col("recency")
    mean_order_interval = (col("tenure") - recency + QUARTER_DAYS) / col("past_orders")
    counts = (
        recency / mean_order_interval,
        "past_orders",
        *(f"orders_{days}d" for days in _LOOKBACK_DAYS),
    )
    return [
        log1p(recency),
        log_compress(recency / 365, 2.0),
        log1p("tenure"),
        *(log1p(log_compress(count, _SATURATION)) for count in counts),
        first_match(
            (col("snapshot") == day, _holiday_share(day)) for day in snapshot_dates
        ),
    ]


def fit_churn(train_df: DataFrame, snapshot_dates: Sequence[date]) -> FittedModel:
    """Fit a logistic regression on snapshots to predict a quarter without a purchase."""
    churned = col("next_orders") == 0
    return FittedModel(
        fit_regression(train_df, _build_features(snapshot_dates), churned, "binomial")
    )


def score_churn(
    model: FittedModel, snapshot_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add ``churn_probability`` to the snapshot for ``snapshot_date``."""
    predictions = model.predict(snapshot_df, _build_features([snapshot_date]))
    return predictions.withColumnRenamed("prediction", "churn_probability")


def _smoothed_order_count() -> Column:
    return col("orders_182d") + 1


def fit_value(train_df: DataFrame, snapshot_dates: Sequence[date]) -> FittedModel:
    """Fit the ratio of next-quarter orders to recent orders, and compute the mean order value.

    Order counts are far more stable than revenue, which a single bulk order can multiply.
    """
    order_ratio = col("next_orders") / _smoothed_order_count()
    regression = fit_regression(
        train_df,
        _build_features(snapshot_dates),
        order_ratio,
        "poisson",
        weight=_smoothed_order_count(),
    )
    mean_order_value = try_divide(F.sum("past_revenue"), F.sum("past_orders")).cast(
        "double"
    )
    return FittedModel(
        regression,
        values={"order_value": train_df.agg(zero_if_null(mean_order_value)).first()[0]},
    )


def score_value(
    model: FittedModel, snapshot_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add ``predicted_revenue`` (expected orders times expected order value) to a snapshot."""
    smoothed_revenue = (
        col("past_revenue").cast("double") + _PRIOR_ORDERS * model.values["order_value"]
    )
    order_value = greatest(smoothed_revenue, lit(0.0)) / (
        col("past_orders") + _PRIOR_ORDERS
    )
    predictions = model.predict(snapshot_df, _build_features([snapshot_date]))
    return predictions.withColumn(
        "predicted_revenue", col("prediction") * _smoothed_order_count() * order_value
    )


def _split_snapshots_at_cutoff(shop: Shop, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and the cutoff snapshot, built in one pass over the orders."""
    snapshots = materialize(build_snapshots(shop, [*training_days(cutoff), cutoff]))
    return snapshots.filter(col("snapshot") < cutoff), snapshots.filter(
        col("snapshot") == cutoff
    )


def backtest_churn(shop: Shop, cutoff: date, output_dir: str) -> DataFrame:
    """Train before ``cutoff``, score the next quarter and publish the model, scores and metrics."""
    catalog = TableFolder(shop.spark, output_dir)
    with scope(shop.spark):
        train_df, test_df = _split_snapshots_at_cutoff(shop, cutoff)
        model = fit_churn(train_df, training_days(cutoff)).save(catalog)
        scores = score_churn(model, test_df, cutoff).withColumn(
            "churned", col("next_orders") == 0
        )
        model_predictors = {"model": "churn_probability"}
        report = quality.area_under_roc(
            scores, "churned", model_predictors | {"recency": "recency"}
        ).union(quality.mean_squared_error(scores, "churned", model_predictors))
        catalog.publish(
            TableWrite(
                "scores", scores.select("customer_id", "churn_probability", "churned")
            ),
            TableWrite("quality", report),
        )
    return catalog.read("scores")


def backtest_value(shop: Shop, cutoff: date, output_dir: str) -> DataFrame:
    """Train before ``cutoff``, forecast the next quarter and publish the model, scores and metrics."""
    catalog = TableFolder(shop.spark, output_dir)
    with scope(shop.spark):
        train_df, test_df = _split_snapshots_at_cutoff(shop, cutoff)
        model = fit_value(train_df, training_days(cutoff)).save(catalog)
        scores = ScratchTable(
            score_value(model, test_df, cutoff)
            .withColumnRenamed("next_revenue", "actual_revenue")
            .select(
                "customer_id", "past_revenue", "predicted_revenue", "actual_revenue"
            ),
            mean=avg(col("actual_revenue").cast("double")),
        )
        model_predictors = {"model": "predicted_revenue"}
        rank_predictors = model_predictors | {"past_revenue": "past_revenue"}
        mae_predictors = model_predictors | {
            "mean_revenue": lit(scores.metrics["mean"])
        }
        report = quality.rank_correlation(
            scores.rows, "actual_revenue", rank_predictors
        ).union(
            quality.mean_absolute_error(scores.rows, "actual_revenue", mae_predictors)
        )
        catalog.publish(
            TableWrite("scores", scores.rows), TableWrite("quality", report)
        )
    return catalog.read("scores")
