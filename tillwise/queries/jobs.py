"""Queries that run a batch job end to end and return its summary.

The source store is never modified. Jobs that change tables work on a copy in the output folder, and
jobs that ingest CSV use files restored from the store's archived export.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import scratch
from tillwise.functions.money import cast_decimals_to_double
from tillwise.operators.frames import content_digest
from tillwise.plans import (
    analysis,
    export_to_reports,
    exports,
    layout,
    load,
    sql_reports,
    strict,
    upsert,
)
from tillwise.queries import settings
from tillwise.reports import feed, quality
from tillwise.sources.csv_files import restore_export
from tillwise.sources.store import read_export_lines, read_order_feed, read_shop
from tillwise.sources.tables import TableFolder


@contextmanager
def _restored_export_dir(spark: SparkSession, store_dir: str) -> Iterator[str]:
    with scratch.scope(spark):
        export_dir = scratch.new_folder(spark, "export")
        restore_export(read_export_lines(spark, store_dir), export_dir)
        yield export_dir


def load_csv_export(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into four new tables and count the loaded rows."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    with _restored_export_dir(spark, store_dir) as source_dir:
        return cast_decimals_to_double(
            load.load_csv_export(spark, source_dir, output_dir)
        )


def append_csv_export(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the CSV export to a copy of the store, enforcing its primary keys."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    load.load_tables(read_shop(spark, store_dir), output_dir, mode="create")
    with _restored_export_dir(spark, store_dir) as source_dir:
        return load.append_csv_export(spark, source_dir, output_dir)


def load_tables(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the store after validating its columns and primary keys, and count the copied rows."""
    return load.load_tables(
        read_shop(spark, store_dir), settings.resolve_output_folder(spark, output_dir)
    )


def export_tables_csv(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four tables as CSV, then read them back and profile every column."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    reloaded = exports.export_tables_csv(read_shop(spark, store_dir), output_dir)
    return quality.column_profile(reloaded)


def write_clustered_tables(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition orders and items by month and return the counts for each partition."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return layout.summarize_month_partitions(
        layout.write_clustered(read_shop(spark, store_dir), output_dir)
    )


def write_bucketed(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Co-bucket orders and items by order id and reconcile them per month without a shuffle."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    shop = read_shop(spark, store_dir)
    num_buckets = num_buckets or layout.suggest_buckets(shop)
    return cast_decimals_to_double(
        layout.reconcile_month_partitions(
            layout.write_bucketed(shop, output_dir, num_buckets)
        )
    )


def enforce_strict_schema(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy rows that pass NOT NULL and foreign key checks to a new store and list rejected rows."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return strict.enforce_strict_schema(read_shop(spark, store_dir), output_dir)


def analysis_report_run(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Write all thirteen standard reports and return the key findings."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    return cast_decimals_to_double(
        analysis.run_analysis(spark, store_dir, output_dir, as_of)
    )


def sql_report_run(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Run the core SQL reports and return their control totals."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    parameters = {"as_of": as_of, "top_n": settings.TOP_PRODUCTS}
    catalog = sql_reports.run_sql_reports(
        spark, store_dir, sql_reports.CORE_REPORT_SQL, output_dir, parameters
    )
    return sql_reports.control_totals(catalog)


def export_to_reports_run(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.AS_OF,
) -> DataFrame:
    """Load and validate the export, build the reports, and return the monthly revenue report."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    source_id = content_digest(read_export_lines(spark, store_dir))
    with _restored_export_dir(spark, store_dir) as source_dir:
        export_to_reports.run_export_to_reports(
            spark, source_dir, output_dir, as_of, source_id
        )
    return cast_decimals_to_double(
        TableFolder(spark, f"{output_dir}/reports").read("monthly_revenue_growth")
    )


def upsert_orders_from_feed(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the order feed into a clustered copy of the store and return the resulting orders."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    if "orders" not in TableFolder(spark, output_dir):
        layout.write_clustered(read_shop(spark, store_dir), output_dir)
    upsert.upsert_orders(read_order_feed(spark, store_dir), output_dir)
    return cast_decimals_to_double(upsert.read_merged_orders(spark, output_dir))


def refresh_changed_months(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly revenue table, then recompute only the months affected by the feed."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    shop = read_shop(spark, store_dir)
    events = read_order_feed(spark, store_dir)
    upsert.write_monthly_revenue(shop, output_dir)
    return cast_decimals_to_double(
        upsert.refresh_changed_months(shop, events, output_dir)
    )


def order_status_history(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's status history from the order feed, one row per status interval."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    history = feed.order_status_history(read_order_feed(spark, store_dir))
    return catalog.save("order_status_history", history)
