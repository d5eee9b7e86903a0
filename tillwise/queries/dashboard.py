"""Dashboard queries, filtered by date range, region and category."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.plans import dashboard
from tillwise.queries import settings
from tillwise.reports import estimates, slices
from tillwise.reports.slices import SalesFilter
from tillwise.sources.store import read_saved_filters, read_shop
from tillwise.sources.tables import TableFolder


def order_date_bounds(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the first and last order dates, used as the dashboard's default range."""
    return slices.order_date_bounds(read_shop(spark, store_dir))


def filter_options(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the dates, regions and categories available as filter values."""
    return slices.filter_options(read_shop(spark, store_dir))


def sales_slice(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return the filtered sales lines with their order, product and customer columns."""
    return cast_decimals_to_double(
        slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    )


def slice_kpis(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return the four KPIs for the filtered sales."""
    lines = slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    return cast_decimals_to_double(slices.slice_kpis(lines))


def slice_monthly_trend(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return revenue and order count per month for the filtered sales."""
    lines = slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    return cast_decimals_to_double(slices.slice_monthly_trend(lines))


def slice_top_products(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return the name, category and revenue of the top ten products in the filtered sales."""
    shop = read_shop(spark, store_dir)
    top_products = slices.slice_top_products(
        slices.sales_slice(shop, sales_filter), shop
    )
    return cast_decimals_to_double(top_products.drop("product_id"))


def slice_revenue_by_region(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return revenue and order count per region for the filtered sales."""
    lines = slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    return cast_decimals_to_double(slices.slice_revenue_by_region(lines))


def slice_revenue_by_category(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Return revenue, units and order count per category for the filtered sales."""
    lines = slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    return cast_decimals_to_double(slices.slice_revenue_by_category(lines))


def slice_rfm_distribution(
    spark: SparkSession, store_dir: str, sales_filter: SalesFilter = settings.SELECTION
) -> DataFrame:
    """Count buyers per RFM segment, with scores recomputed on the filtered sales."""
    lines = slices.sales_slice(read_shop(spark, store_dir), sales_filter)
    return slices.slice_rfm_distribution(lines)


def saved_filter_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the KPIs for each saved filter."""
    filters = read_saved_filters(spark, store_dir)
    return cast_decimals_to_double(
        slices.saved_filter_kpis(read_shop(spark, store_dir), filters)
    )


def sales_cube(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of dashboard metrics by month, region and category, including all subtotals."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    cube = slices.sales_cube(read_shop(spark, store_dir))
    return cast_decimals_to_double(catalog.save("sales_cube", cube))


def approx_buyers_cube(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a distinct-buyer sketch per cube cell and estimate all subtotals from the sketches."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    sketches = catalog.save(
        "buyer_sketches", estimates.buyer_sketches(read_shop(spark, store_dir))
    )
    return estimates.approx_buyers_cube(sketches)


def dashboard_refresh(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    sales_filter: SalesFilter = SalesFilter(),
) -> DataFrame:
    """Write all six panels, unfiltered by default, and return their union."""
    panels = dashboard.refresh_dashboard(
        spark,
        store_dir,
        settings.resolve_output_folder(spark, output_dir),
        sales_filter,
    )
    return cast_decimals_to_double(dashboard.union_panels(panels))
