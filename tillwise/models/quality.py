"""Evaluation metrics that compare predictions with actual outcomes.

Each function evaluates several predictors in one pass and returns rows of ``metric``, ``predictor``
and ``value``. Ranks are exact, and ties get their mean rank. Equal values are aggregated before
being ranked by a distributed sort, so a value shared by most buyers does not cause data skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, try_divide, when

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.operators.ranking import with_running_total
from tillwise.scratch import materialize

REPORT_SCHEMA = "metric string, predictor string, value double"

Predictors = Mapping[str, ColumnOrName]


def _unpivot_predictions(
    df: DataFrame, actual: ColumnOrName, predictors: Predictors
) -> DataFrame:
    columns = {"actual": actual, **predictors}
    numeric_cols = (
        as_column(column).cast("double").alias(name) for name, column in columns.items()
    )
    return df.select(*numeric_cols).unpivot("actual", None, "predictor", "predicted")


def _build_metric_report(
    df: DataFrame, metric_name: str, metric_expr: Column
) -> DataFrame:
    metrics_df = df.groupBy("predictor").agg(metric_expr.alias("value"))
    return metrics_df.select(lit(metric_name).alias("metric"), "predictor", "value")


def _with_mid_rank(
    value_counts: DataFrame, value_col: str, count_col: str
) -> DataFrame:
    """Add ``rank`` per predictor: the total count of lower values plus half the row's own count."""
    running_totals = with_running_total(
        value_counts, ["predictor", value_col], count_col
    )
    preceding_count = col("running_total") - col(count_col)
    offsets = materialize(
        running_totals.groupBy("predictor").agg(F.min(preceding_count).alias("start"))
    )
    rank = preceding_count - col("start") + col(count_col) / 2
    return running_totals.join(offsets, "predictor").select(
        *value_counts.columns, rank.alias("rank")
    )


def mean_absolute_error(
    df: DataFrame, actual: ColumnOrName, predictors: Predictors
) -> DataFrame:
    """Compute each predictor's mean absolute error."""
    error = F.abs(col("predicted") - col("actual"))
    return _build_metric_report(
        _unpivot_predictions(df, actual, predictors), "mean_absolute_error", avg(error)
    )


def mean_squared_error(
    df: DataFrame, actual: ColumnOrName, predictors: Predictors
) -> DataFrame:
    """Compute each predictor's mean squared error. For probabilities, this is the Brier score."""
    error = F.pow(col("predicted") - col("actual"), 2)
    return _build_metric_report(
        _unpivot_predictions(df, actual, predictors), "mean_squared_error", avg(error)
    )


def area_under_roc(
    df: DataFrame, label: ColumnOrName, predictors: Predictors
) -> DataFrame:
    """Compute each predictor's ROC AUC, which is null unless both classes are present."""
    class_counts = (
        _unpivot_predictions(df, label, predictors)
        .groupBy("predictor", "predicted")
        .agg(F.sum("actual").alias("hits"), F.sum(1 - col("actual")).alias("misses"))
    )
    ranked_df = _with_mid_rank(class_counts, "predicted", "misses")
    auc = try_divide(F.sum(col("hits") * col("rank")), F.sum("hits") * F.sum("misses"))
    return _build_metric_report(ranked_df, "area_under_roc", auc)


def rank_correlation(
    df: DataFrame, actual: ColumnOrName, predictors: Predictors
) -> DataFrame:
    """Compute Spearman's rank correlation, which is null if either variable is constant."""
    value_cols = ("predicted", "actual")
    ranked_df = pair_counts = materialize(
        _unpivot_predictions(df, actual, predictors)
        .groupBy("predictor", *value_cols)
        .count()
    )
    for value_col in value_cols:
        value_counts = pair_counts.groupBy("predictor", value_col).agg(
            F.sum("count").alias("count")
        )
        ranks = _with_mid_rank(value_counts, value_col, "count").drop("count")
        ranked_df = ranked_df.join(
            ranks.withColumnRenamed("rank", f"{value_col}_rank"),
            ["predictor", value_col],
        )

    def covariance(a: str, b: str) -> Column:
        # Mid-ranks on a scale of 0 to n have a mean of n / 2.
        sum_of_products = F.sum(col("count") * col(f"{a}_rank") * col(f"{b}_rank"))
        return sum_of_products / F.sum("count") - F.pow(F.sum("count") / 2, 2)

    both_vary = (F.min("predicted") < F.max("predicted")) & (
        F.min("actual") < F.max("actual")
    )
    stddev_product = sqrt(
        covariance("predicted", "predicted") * covariance("actual", "actual")
    )
    correlation = when(both_vary, try_divide(covariance(*value_cols), stddev_product))
    return _build_metric_report(ranked_df, "rank_correlation", correlation)
