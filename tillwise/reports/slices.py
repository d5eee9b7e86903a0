"""Dashboard metrics filtered by date range, region and category.

``sales_slice`` filters the order lines and each panel aggregates them. Unlike the standard reports,
the panels sum revenue that was rounded per line; only the RFM panel rounds after summing.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from tillwise.functions.columns import is_true, total, zero_if_null
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import round_to_cents, line_revenue, ratio
from tillwise.model import Shop
from tillwise.operators.ranking import top_k
from tillwise.reports import rfm, sales
from tillwise.scratch import materialize, scope
from tillwise.sources.literals import create_literal_df

_SLICE_COLUMNS = (
    *("order_id", "customer_id", "order_date", "status"),
    *("order_item_id", "product_id", "quantity", "unit_price", "discount"),
    *("category", "sub_category", "price", "cost"),
    *("region", "segment"),
)
_UNUSED_BY_PANELS = (
    "status",
    "order_item_id",
    "sub_category",
    "price",
    "cost",
    "segment",
)


@dataclass(frozen=True)
class SalesFilter:
    """Sales filter criteria, where ``None`` matches any non-null value.

    Dates are inclusive, and may be given as ``YYYY-MM-DD`` strings.
    """

    start: date | str | None = None
    end: date | str | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def __post_init__(self):
        for name in ("start", "end"):
            if isinstance(date_value := getattr(self, name), str):
                object.__setattr__(self, name, date.fromisoformat(date_value))
        for name in ("regions", "categories"):
            values = getattr(self, name)
            if values is None:
                continue
            if isinstance(values, str):
                raise TypeError(f"{name} must be a list of values, not a single text")
            if not values:
                raise ValueError(f"Select at least one of the {name}")
            object.__setattr__(self, name, tuple(sorted(set(values) - {None})))


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Keep rows where ``column`` is in ``values``, or is non-null if ``values`` is ``None``."""
    filter_col = col(column)
    return df.filter(
        filter_col.isNotNull() if values is None else filter_col.isin(*values)
    )


def order_date_bounds(shop: Shop) -> DataFrame:
    """Return one row with the minimum and maximum order date across all statuses."""
    return shop.orders.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def filter_options(shop: Shop) -> DataFrame:
    """Return the available filter values: every region and category, and the date bounds."""
    regions = shop.customers.select(lit("region"), "region")
    categories = shop.products.select(lit("category"), "category")
    bounds = order_date_bounds(shop).unpivot([], None, "dimension", "value")
    return (
        bounds.withColumn("value", col("value").cast("string"))
        .union(regions.union(categories).distinct())
        .filter(col("value").isNotNull())
        .orderBy("dimension", "value")
    )


def resolve_selected_options(options: DataFrame, selection: SalesFilter) -> DataFrame:
    """Convert a selection to ``filter_options`` rows, using ``options`` for unset dimensions."""
    criteria = {
        "min_date": selection.start and [selection.start.isoformat()],
        "max_date": selection.end and [selection.end.isoformat()],
        "region": selection.regions,
        "category": selection.categories,
    }
    selected = [
        (dimension, value)
        for dimension, values in criteria.items()
        for value in values or ()
    ]
    unset_dimensions = [
        dimension for dimension, values in criteria.items() if values is None
    ]
    defaults = options.filter(col("dimension").isin(unset_dimensions))
    return defaults.union(
        create_literal_df(options.sparkSession, selected, options.schema)
    )


def sales_slice(shop: Shop, selection: SalesFilter = SalesFilter()) -> DataFrame:
    """Return the lines of completed orders that match the selection.

    Includes order, product and customer columns and ``line_revenue``. The category filter removes
    lines, not whole orders.
    """
    shop = shop.between(selection.start, selection.end)
    customers = filter_by_values(shop.customers, "region", selection.regions)
    products = filter_by_values(shop.products, "category", selection.categories)
    orders = sales.filter_dated(sales.completed_orders(shop)).join(
        customers, "customer_id"
    )
    lines = shop.order_items.join(products, "product_id").join(orders, "order_id")
    return lines.select(
        *_SLICE_COLUMNS, round_to_cents(line_revenue()).alias("line_revenue")
    )


@contextmanager
def cached_slice(
    shop: Shop, selection: SalesFilter = SalesFilter()
) -> Iterator[DataFrame]:
    """Materialize the slice for the ``with`` block, pruned to the columns the panels read.

    The four tables are then joined once for all panels, and all panels see the same rows.
    """
    with scope(shop.spark):
        yield materialize(sales_slice(shop, selection).drop(*_UNUSED_BY_PANELS))


def _compute_kpis(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate KPIs by order, then customer, to avoid the row expansion of two distinct counts."""
    revenue = F.sum("line_revenue").alias("line_revenue")
    return (
        lines.groupBy(*group_cols, "customer_id", "order_id")
        .agg(revenue)
        .groupBy(*group_cols, "customer_id")
        .agg(revenue, count("*").alias("orders"))
        .groupBy(*group_cols)
        .agg(
            total("line_revenue").alias("total_revenue"),
            total("orders").alias("total_orders"),
            zero_if_null(ratio(F.sum("line_revenue"), F.sum("orders"))).alias(
                "avg_order_value"
            ),
            count("*").alias("active_customers"),
        )
    )


def _revenue() -> Column:
    return F.sum("line_revenue").alias("revenue")


def _orders() -> Column:
    return count_distinct("order_id").alias("orders")


def slice_kpis(lines: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average order value and active customers.

    All values are zero for an empty slice.
    """
    return _compute_kpis(lines)


def slice_monthly_trend(lines: DataFrame) -> DataFrame:
    """Return revenue and order count per month, in chronological order."""
    monthly = lines.groupBy(month_start("order_date").alias("month")).agg(
        _revenue(), _orders()
    )
    return monthly.orderBy("month").withColumn("month", year_month("month"))


def slice_top_products(lines: DataFrame, shop: Shop, k: int = 10) -> DataFrame:
    """Return the top ``k`` products in the slice by revenue."""
    product_revenue = lines.groupBy("product_id").agg(_revenue())
    top_products = top_k(product_revenue, "revenue", "product_id", k)
    product_names = sales.named_products(shop).select(
        "product_id", "product_name", "category"
    )
    return top_k(
        product_names.join(top_products, "product_id"), "revenue", "product_id", k
    )


def slice_revenue_by_region(lines: DataFrame) -> DataFrame:
    """Return revenue and order count per region, sorted by descending revenue."""
    return (
        lines.groupBy("region")
        .agg(_revenue(), _orders())
        .orderBy(desc("revenue"), "region")
    )


def slice_revenue_by_category(lines: DataFrame) -> DataFrame:
    """Return revenue, units sold and order count per category, sorted by descending revenue."""
    return (
        lines.groupBy("category")
        .agg(_revenue(), F.sum("quantity").alias("units_sold"), _orders())
        .orderBy(desc("revenue"), "category")
    )


def slice_rfm_distribution(lines: DataFrame) -> DataFrame:
    """Count customers per RFM segment, with measures and scores computed within the slice."""
    orders = lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum(line_revenue()).alias("revenue")
    )
    # Only the recency ranking matters here, so any reference date works.
    return (
        rfm.score_buyers(rfm.aggregate_rfm_measures(orders, date.today()))
        .groupBy("rfm_segment")
        .agg(count("*").alias("customers"))
        .orderBy(desc("customers"), "rfm_segment")
    )


def _with_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: unchanged, and with ``dimension`` set to null to mean "all values".

    Unlike a grouping set, this preserves partitioning for the downstream aggregation.
    """
    return df.withColumn(dimension, explode(array(dimension, lit(None))))


def saved_filter_kpis(shop: Shop, filters: DataFrame) -> DataFrame:
    """Compute ``slice_kpis`` for every saved filter in a single pass over the sales.

    Filters are exploded into (region, category) pairs and matched with an equi-join. A filter
    with an empty list is flagged as ``refused`` and has null KPIs.
    """
    is_rejected = is_true(
        (array_size("regions") == 0) | (array_size("categories") == 0)
    )
    exploded_filters = filters
    for array_col, dimension in (("regions", "region"), ("categories", "category")):
        selected = coalesce(array_distinct(array_compact(array_col)), array(lit(None)))
        exploded_filters = exploded_filters.withColumn(
            f"chosen_{dimension}", explode(selected)
        )
    order_date = col("order_date")
    join_condition = (
        col("region").eqNullSafe(col("chosen_region"))
        & col("category").eqNullSafe(col("chosen_category"))
        & order_date.between(
            coalesce("start_date", order_date), coalesce("end_date", order_date)
        )
    )
    lines = _with_rollup_rows(
        _with_rollup_rows(sales_slice(shop), "region"), "category"
    )
    kpis = _compute_kpis(lines.join(exploded_filters, join_condition), "filter_id")
    return filters.join(kpis, "filter_id", "left").select(
        "filter_id",
        is_rejected.alias("refused"),
        *(
            when(~is_rejected, zero_if_null(metric)).alias(metric)
            for metric in kpis.columns[1:]
        ),
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Aggregate dashboard metrics by month, region and category, with null marking subtotals.

    Distinct counts are exact. An order belongs to one month and a customer to one region, so
    subtotals are added one dimension at a time, each on rows pre-aggregated as far as possible.
    A plain ``cube`` with two distinct counts would expand every line into 24 rows.
    """
    dimensions = ("month", "region", "category")
    sums = [total(measure).alias(measure) for measure in ("revenue", "units_sold")]
    lines = (
        sales_slice(shop)
        .withColumn("month", month_start("order_date"))
        .withColumnsRenamed({"line_revenue": "revenue", "quantity": "units_sold"})
    )
    orders = (
        _with_rollup_rows(lines, "category")
        .groupBy("order_id", "customer_id", *dimensions)
        .agg(*sums)
    )
    customer_totals = (
        _with_rollup_rows(orders, "month")
        .groupBy("customer_id", *dimensions)
        .agg(*sums, count("*").alias("orders"))
    )
    return (
        _with_rollup_rows(customer_totals, "region")
        .groupBy(*dimensions)
        .agg(*sums, F.sum("orders").alias("orders"), count("*").alias("customers"))
        .withColumn("month", year_month("month"))
    )
