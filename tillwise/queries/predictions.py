"""Queries that train a model and return its predictions.

Backtests train on orders before ``as_of`` and return each prediction alongside the actual outcome.
The fitted model and its evaluation metrics are saved to the output folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.models import buyers, clusters, demand, pricing, recommendations, returns
from tillwise.queries import settings
from tillwise.sources.store import read_price_trials, read_shop


def churn_risk_scores(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.HOLIDAY_QUARTER_START,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the next quarter."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return buyers.backtest_churn(read_shop(spark, store_dir), as_of, output_dir)


def customer_value_forecast(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.HOLIDAY_QUARTER_START,
) -> DataFrame:
    """Forecast each buyer's spend in the next quarter."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return cast_decimals_to_double(
        buyers.backtest_value(read_shop(spark, store_dir), as_of, output_dir)
    )


def daily_revenue_forecast(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.HOLIDAY_QUARTER_START,
) -> DataFrame:
    """Forecast daily revenue per category for the next quarter."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return cast_decimals_to_double(
        demand.backtest_daily_revenue(read_shop(spark, store_dir), as_of, output_dir)
    )


def product_recommendations(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.HOLIDAY_QUARTER_START,
) -> DataFrame:
    """Recommend ten products to each buyer that they have not yet purchased."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return recommendations.backtest_recommender(
        read_shop(spark, store_dir), as_of, output_dir
    )


def return_risk_scores(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.HALF_YEAR_START,
) -> DataFrame:
    """Predict the return probability of each order placed after the training period."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return returns.backtest_return_risk(read_shop(spark, store_dir), as_of, output_dir)


def rfm_clusters(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Cluster buyers into four groups by recency, frequency and spend."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return cast_decimals_to_double(
        clusters.cluster_buyers(read_shop(spark, store_dir), as_of, output_dir)
    )


def price_recommendations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Recommend a more profitable price and discount for each high-volume, low-margin product."""
    shop = read_shop(spark, store_dir)
    trials = read_price_trials(spark, store_dir)
    return cast_decimals_to_double(pricing.recommend_prices(shop, trials))
