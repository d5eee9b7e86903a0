"""Operators on aggregated series: one row per day, month or label.

These use unpartitioned windows, which is safe only because the row count is bounded by the date
range or the number of labels. For inputs that grow with data volume, see ``operators.ranking``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, when

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.money import percent


def overall(agg_expr: Column) -> Column:
    """Evaluate an aggregate over the whole series and return it on every row."""
    return agg_expr.over(Window.partitionBy())


def share_of_total(value: ColumnOrName) -> Column:
    """Return each row's value as a percentage of the series total, or null if the total is 0."""
    return percent(value, overall(F.sum(value)))


def cumulative_sum(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the running total up to and including the current row."""
    return F.sum(value).over(Window.orderBy(order_by))


def fill_gaps(series: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Add a zero-filled row for each missing ``day`` or ``month`` within the series' date range."""
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - step, period_col
    )
    exploded = series.withColumn("_last", gap_end).withColumn(
        "_period", explode(sequence(period_col, "_last", step))
    )
    is_original = col("_period") == col(period_col)
    measures = [name for name in series.columns if name != period_col]
    return exploded.select(
        col("_period").alias(period_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )
