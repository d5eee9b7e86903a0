"""Data quality and cleanup queries for the stored tables and the raw export."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.queries import settings
from tillwise.reports import cleanup, quality
from tillwise.scratch import scope
from tillwise.sources import csv_records
from tillwise.sources.store import read_export_lines, read_shop
from tillwise.sources.tables import TableFolder


def csv_rejected_records(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from the archived export and return their rejection reasons."""
    catalog = TableFolder(spark, settings.resolve_output_folder(spark, output_dir))
    with scope(spark):
        records = csv_records.validate_records(read_export_lines(spark, store_dir))
        quarantine = catalog.save("quarantine", csv_records.quarantined(records))
    return quarantine.select("line_id", "table_name", "reason")


def duplicate_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find duplicate primary keys in the archived export."""
    return csv_records.duplicate_keys(read_export_lines(spark, store_dir))


def table_row_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return quality.table_row_counts(read_shop(spark, store_dir))


def preview(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the first five rows of each stored table, unpivoted to one row per cell."""
    return quality.previews(read_shop(spark, store_dir))


def value_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count occurrences of each region, tier, category and status to help spot misspellings."""
    return quality.value_counts(read_shop(spark, store_dir))


def null_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count the nulls in each column, which would violate a non-nullable schema."""
    return quality.null_violations(read_shop(spark, store_dir))


def orphan_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report referential integrity violations for each of the three foreign keys."""
    return quality.orphan_keys(read_shop(spark, store_dir))


def implausible_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find orders that conform to the schema but distort the reports."""
    return quality.implausible_orders(read_shop(spark, store_dir))


def revenue_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Reconcile revenue between the monthly report and the unfiltered dashboard."""
    return cast_decimals_to_double(
        quality.revenue_reconciliation(read_shop(spark, store_dir))
    )


def lookup_unit_price(spark: SparkSession, store_dir: str) -> DataFrame:
    """Look up each order line's catalogue price and compare it with the line's unit price."""
    return cast_decimals_to_double(
        cleanup.lookup_unit_price(read_shop(spark, store_dir))
    )


def renumber_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Assign consecutive, zero-padded keys to all orders, sorted by date."""
    return cleanup.renumber_orders(read_shop(spark, store_dir))


def product_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build a short display label for each product."""
    return cleanup.product_labels(read_shop(spark, store_dir))


def linked_customer_accounts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Group customer accounts that belong to the same person."""
    return cleanup.linked_customer_accounts(read_shop(spark, store_dir))
