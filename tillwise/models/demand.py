"""Daily revenue forecasts per category, with a horizon long enough for inventory planning.

Total daily revenue is modelled as a flattening trend with multiplicative month and weekday
seasonality, then allocated by each category's recent revenue share. Pooling seasonality across
categories keeps small categories from overfitting to noise.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    lit,
    log,
    nullif,
    percentile,
    sequence,
    try_divide,
)

from tillwise.functions.columns import log_compress, total, zero_if_null
from tillwise.functions.money import round_to_cents, line_revenue
from tillwise.model import Shop
from tillwise.models import quality
from tillwise.models.fitted import FittedModel, fit_regression
from tillwise.operators.series import fill_gaps, overall
from tillwise.reports import sales
from tillwise.scratch import materialize, scope
from tillwise.sources.tables import TableFolder, TableWrite

HORIZON_DAYS = 92

_HALF_LIFE_DAYS = 365
_TREND_OFFSET_DAYS = 30

# In training, daily revenue above this multiple of the category's 90th percentile is
# log-compressed, so that a single bulk order is not mistaken for seasonality.
_BUSY_DAYS = 2


def daily_revenue_by_category(shop: Shop) -> DataFrame:
    """Return unrounded ``revenue`` for each ``day`` and non-null ``category`` with a sale."""
    return (
        sales.filter_dated(sales.sold_product_lines(shop))
        .filter(col("category").isNotNull())
        .groupBy(col("order_date").alias("day"), "category")
        .agg(total(line_revenue()).alias("revenue"))
    )


def _build_features(first_day: date) -> list[Column]:
    month, weekday = F.month("day"), F.weekday("day")
    return [
        log(datediff("day", lit(first_day)) + _TREND_OFFSET_DAYS),
        *(month == i for i in range(1, 13)),
        *(weekday == i for i in range(7)),
    ]


def fit_daily_revenue(history: DataFrame, cutoff: date) -> FittedModel:
    """Fit on ``daily_revenue_by_category`` rows before ``cutoff``, downweighting older days."""
    category_window = Window.partitionBy("category")
    p90_revenue = percentile(F.abs("revenue"), 0.9).over(category_window)
    scale = coalesce(
        nullif(p90_revenue, lit(0)), F.max(F.abs("revenue")).over(category_window)
    )
    # Treat days on which refunds exceed sales as zero demand.
    compressed_revenue = log_compress(greatest("revenue", lit(0)), _BUSY_DAYS * scale)
    history = materialize(
        history.filter(col("day") < cutoff).withColumn("revenue", compressed_revenue)
    )
    first_day, mean_daily_revenue = history.agg(
        coalesce(F.min("day"), lit(cutoff)),
        zero_if_null(
            try_divide(F.sum("revenue"), count_distinct("day")).cast("double")
        ),
    ).first()
    weight = F.pow(0.5, datediff(lit(cutoff), "day") / _HALF_LIFE_DAYS)
    daily_totals = fill_gaps(
        history.groupBy("day").agg(F.sum("revenue").alias("revenue")), "day", "day"
    )
    relative_revenue = zero_if_null(try_divide("revenue", lit(mean_daily_revenue)))
    regression = fit_regression(
        daily_totals, _build_features(first_day), relative_revenue, "poisson", weight
    )
    weighted_totals = history.groupBy("category").agg(
        F.sum(col("revenue") * weight).alias("recent")
    )
    share = zero_if_null(try_divide("recent", overall(F.sum("recent"))))
    levels = weighted_totals.select(
        "category", (share * mean_daily_revenue).alias("level")
    )
    return FittedModel(
        regression, {"levels": levels}, {"first_day": first_day.isoformat()}
    )


def forecast_daily_revenue(
    model: FittedModel, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``forecast_revenue`` for each category seen in training and each day of the horizon."""
    forecast_dates = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    grid = model.tables["levels"].withColumn("day", explode(forecast_dates))
    predictions = model.predict(
        grid, _build_features(date.fromisoformat(model.values["first_day"]))
    )
    forecast = col("level") * col("prediction")
    return predictions.select("day", "category", forecast.alias("forecast_revenue"))


def backtest_daily_revenue(shop: Shop, cutoff: date, output_dir: str) -> DataFrame:
    """Forecast the quarter starting at ``cutoff`` and publish the model, forecast and metrics.

    The baseline predicts each category's mean daily revenue from the previous quarter.
    """
    catalog = TableFolder(shop.spark, output_dir)
    horizon = timedelta(HORIZON_DAYS)
    with scope(shop.spark):
        daily_revenue = materialize(
            daily_revenue_by_category(shop.before(cutoff + horizon))
        )
        model = fit_daily_revenue(daily_revenue, cutoff).save(catalog)
        forecast = materialize(
            forecast_daily_revenue(model, cutoff)
            .join(daily_revenue, ["day", "category"], "left")
            .withColumn("actual_revenue", round_to_cents(zero_if_null("revenue")))
            .drop("revenue")
        )
        baseline = (
            daily_revenue.filter(
                (col("day") >= cutoff - horizon) & (col("day") < cutoff)
            )
            .groupBy("category")
            .agg((F.sum("revenue") / HORIZON_DAYS).alias("flat"))
        )
        report = quality.mean_absolute_error(
            forecast.join(baseline, "category", "left"),
            "actual_revenue",
            {"model": "forecast_revenue", "flat": zero_if_null("flat")},
        )
        catalog.publish(TableWrite("forecast", forecast), TableWrite("quality", report))
    return catalog.read("forecast")
