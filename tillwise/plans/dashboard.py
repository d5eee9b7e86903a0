"""Dashboard refresh job: precompute the filter options and six panels for the frontend."""

import hashlib
import time
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.model import Shop
from tillwise.operators.frames import union_by_name
from tillwise.reports import slices
from tillwise.reports.slices import SalesFilter
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite

MAX_AGE = timedelta(minutes=10)

# Maps each panel to its dimension column.
_PANEL_ITEMS = {
    "kpi": None,
    "month": "month",
    "product": "product_id",
    "region": "region",
    "category": "category",
    "rfm": "rfm_segment",
}
_MEASURES = ("revenue", "orders", "customers", "units", "avg_order_value")
_MEASURE_ALIASES = {
    "total_revenue": "revenue",
    "total_orders": "orders",
    "active_customers": "customers",
    "units_sold": "units",
}


def refresh_dashboard(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    selection: SalesFilter = SalesFilter(),
    max_age: timedelta = MAX_AGE,
) -> TableFolder:
    """Publish the panels and ``filter_options`` for a selection, unless they are still fresh.

    Returns the catalog for the selection's own subdirectory of ``output_dir``. Unset filter bounds
    and lists are resolved from the data and recorded in the ``selection`` table.
    """
    cache_key = hashlib.sha256(repr((store_dir, selection)).encode()).hexdigest()[:24]
    catalog = TableFolder(spark, f"{output_dir}/selection-{cache_key}")
    now = time.time()
    if now - catalog.notes.get("refreshed_at", 0) < max_age.total_seconds():
        return catalog
    # If a concurrent refresh of the same selection commits first, its result is equally valid.
    with suppress(FileExistsError):
        _publish_panels(read_shop(spark, store_dir), selection, catalog, now)
    return TableFolder(spark, catalog.root)


def _publish_panels(
    shop: Shop, selection: SalesFilter, catalog: TableFolder, now: float
) -> None:
    with slices.cached_slice(shop, selection) as lines:
        options, segments = run_concurrently(
            shop.spark,
            lambda: materialize(slices.filter_options(shop)),
            lambda: slices.slice_rfm_distribution(lines),
        )
        catalog.publish(
            TableWrite("filter_options", options),
            TableWrite(
                "selection", slices.resolve_selected_options(options, selection)
            ),
            TableWrite("kpi", slices.slice_kpis(lines)),
            TableWrite("month", slices.slice_monthly_trend(lines)),
            TableWrite("product", slices.slice_top_products(lines, shop)),
            TableWrite("region", slices.slice_revenue_by_region(lines)),
            TableWrite("category", slices.slice_revenue_by_category(lines)),
            TableWrite("rfm", segments),
            refreshed_at=now,
        )


def union_panels(catalog: TableFolder) -> DataFrame:
    """Union all panels into one long-format table, with null for measures that a panel lacks."""

    def read_panel(panel: str, item_col: str | None) -> DataFrame:
        df = catalog.read(panel).withColumnsRenamed(_MEASURE_ALIASES)
        return df.select(
            lit(panel).alias("panel"),
            (col(item_col) if item_col else lit("all")).alias("item"),
            *(measure for measure in _MEASURES if measure in df.columns),
        )

    combined = union_by_name(
        read_panel(panel, item_col) for panel, item_col in _PANEL_ITEMS.items()
    )
    return combined.select("panel", "item", *_MEASURES)
