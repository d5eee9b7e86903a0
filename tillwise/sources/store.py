"""Readers for a store, the directory that holds a shop's tables.

A store is either published by the load jobs (see ``sources.tables``) or a plain directory with one
Parquet file or directory per table, named ``shop_<table>.parquet``. A plain directory may also hold
``order_feed``, ``export_lines``, ``saved_filters`` and ``price_trials``, each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.model import (
    EXPORT_LINES_SCHEMA,
    ORDER_FEED_SCHEMA,
    PRICE_TRIALS_SCHEMA,
    SAVED_FILTERS_SCHEMA,
    SCHEMAS,
    Shop,
)
from tillwise.session import fit_partitions_to_store, enable_adaptive_execution
from tillwise.sources.files import Location
from tillwise.sources.tables import TableFolder


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def read_shop(spark: SparkSession, store_dir: str, *, verify: bool = False) -> Shop:
    """Read a store's four tables, enable adaptive execution and size partitions to the data.

    Plain files are read with the declared schemas, which avoids reading Parquet footers. With
    ``verify``, their schemas are inferred and validated against the declared ones.
    """
    enable_adaptive_execution(spark)
    catalog = TableFolder(spark, store_dir)

    def read_table(table: str) -> DataFrame:
        if table in catalog:
            return catalog.read(table)
        reader = spark.read if verify else spark.read.schema(SCHEMAS[table])
        return reader.parquet(_plain_path(store_dir, table))

    def get_table_size(table: str) -> int:
        paths = (
            catalog.folders(table)
            if table in catalog
            else [_plain_path(store_dir, table)]
        )
        return sum(Location(spark, path).size() for path in paths)

    shop = Shop(**{table: read_table(table) for table in SCHEMAS})
    fit_partitions_to_store(spark, sum(map(get_table_size, SCHEMAS)))
    if verify:
        validate_columns(shop)
    return shop


def has_plain_tables(catalog: TableFolder) -> bool:
    """Return whether any of the store's tables is read from a plain Parquet path."""
    unpublished = (table for table in SCHEMAS if table not in catalog)
    return any(
        Location(catalog.spark, _plain_path(catalog.root, t)).exists()
        for t in unpublished
    )


def _plain_path(store_dir: str, table: str) -> str:
    return f"{store_dir}/shop_{table}.parquet"


def validate_columns(shop: Shop) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    errors = []
    for table, df in shop.tables().items():
        actual_types = dict(df.dtypes)
        for column in SCHEMAS[table]:
            actual = actual_types.get(column.name, "missing")
            expected = column.dataType.simpleString()
            if actual != expected:
                errors.append(
                    f"{table}.{column.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def read_order_feed(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the order change events received since the store was loaded."""
    return _read_parquet(spark, f"{store_dir}/order_feed.parquet", ORDER_FEED_SCHEMA)


def read_export_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a raw CSV export, archived as one row per text line."""
    return _read_parquet(
        spark, f"{store_dir}/export_lines.parquet", EXPORT_LINES_SCHEMA
    )


def read_saved_filters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the filters saved by dashboard users."""
    return _read_parquet(
        spark, f"{store_dir}/saved_filters.parquet", SAVED_FILTERS_SCHEMA
    )


def read_price_trials(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Read the offers made at trial prices, or return ``None`` if the dataset does not exist."""
    path = f"{store_dir}/price_trials.parquet"
    return (
        _read_parquet(spark, path, PRICE_TRIALS_SCHEMA)
        if Location(spark, path).exists()
        else None
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    enable_adaptive_execution(spark)
    return spark.read.schema(schema).parquet(path)
