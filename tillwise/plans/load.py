"""Load a store from a raw CSV export (full refresh or append) or from DataFrames.

All validation runs before anything is overwritten, and all tables are committed atomically. A child
row is therefore never visible before its parent, and an aborted load leaves the store unchanged.

Alongside the four tables, a CSV load publishes audit tables: ``quarantine`` for rejected records,
``header_faults``, ``skipped_files`` for files that match no table, and ``record_counts``. Append
loads append to the first three. A directory that contains files, but no loadable ones, is
rejected.
"""

import logging
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillwise import scratch
from tillwise.functions.columns import total
from tillwise.model import ORDER_MONTH, SCHEMAS, Shop
from tillwise.operators.frames import content_digest, union_by_name
from tillwise.reports import quality
from tillwise.sources import csv_records
from tillwise.sources.csv_files import read_checked_lines
from tillwise.sources.csv_headers import CsvHeaderIndex, fully_quoted_line
from tillwise.sources.literals import create_literal_df
from tillwise.sources.store import validate_columns, has_plain_tables, read_shop
from tillwise.sources.tables import TableFolder, TableWrite

# The monetary column summed for each table's control total.
AMOUNT_COLUMNS = {
    "products": "price",
    "orders": "shipping_cost",
    "order_items": "unit_price",
}

_MAX_EXAMPLES = 5

# Tracks digests of loaded exports so that reloading one does not duplicate its audit records.
_SOURCES_TABLE = "loaded_sources"

_RECORD_COUNTS_SCHEMA = "table_name string, records long, rejected long, refused long"

log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """The load violates a primary key or the store layout, or has no valid file; nothing changed."""


def load_csv_export(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    *,
    strict: bool = False,
    **notes,
) -> DataFrame:
    """Overwrite the entire store with the valid records from a directory of CSV files.

    With ``strict``, a duplicate key fails the whole load. ``notes`` are published as metadata with
    the tables. Returns one summary row per table, computed by reading the tables back.
    """
    store = TableFolder(spark, store_dir)
    with scratch.scope(spark):
        lines = read_checked_lines(spark, source_dir)
        _replace_store(store, lines, _collect_file_issues(lines), strict, notes)
    control_totals = union_by_name(
        _compute_control_totals(store, name) for name in SCHEMAS
    )
    return (
        control_totals.join(store.read("record_counts"), "table_name", "left")
        .fillna(0, ["records", "rejected"])
        .select(
            "table_name", "records", "rejected", "loaded", "null_fields", "amount_total"
        )
    )


def load_csv_by_header(
    spark: SparkSession, source_dir: str, store_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load like ``load_csv_export``, but map columns by name using each file's header.

    A file that matches no table, or whose header lacks the key or has an unknown or duplicate
    column, is skipped entirely and listed in ``refused_files``. Quarantined records are stored in
    schema column order. Returns a profile of every loaded column.
    """
    store = TableFolder(spark, store_dir)
    header_index = CsvHeaderIndex(spark, source_dir)
    if header_index.refusals and not header_index.any_accepted:
        reasons = ", ".join(
            f"{path} ({reason})" for _, path, _, reason in header_index.refusals
        )
        raise LoadRefused(f"No file can be loaded: {reasons}")
    with scratch.scope(spark):
        file_issues = {"refused_files": header_index.refused_files()}
        _replace_store(
            store,
            header_index.checked_lines(),
            file_issues,
            strict,
            {},
            fully_quoted_line(),
        )
    refused_counts = (
        store.read("refused_files")
        .groupBy("table_name")
        .agg(F.sum("records").alias("refused"))
    )
    shop = read_shop(spark, store_dir)
    return (
        quality.column_profile(shop)
        .join(quality.column_totals(shop), ["table_name", "column_name"], "left")
        .join(refused_counts, "table_name", "left")
        .fillna(0, ["refused"])
        .withColumnRenamed("row_count", "loaded")
        .select(
            "table_name",
            "column_name",
            "loaded",
            "refused",
            "null_count",
            "distinct_values",
            "total",
        )
    )


def append_csv_export(
    spark: SparkSession, source_dir: str, store_dir: str
) -> DataFrame:
    """Append valid records from a directory of CSV files, rejecting keys already in the store.

    The load is insert-only and idempotent, and creates any missing tables. Returns one row per
    table with its row counts before and after.
    """
    store = TableFolder(spark, store_dir)
    existing = _read_tables_or_empty(store)
    with scratch.scope(spark):
        lines = read_checked_lines(spark, source_dir)
        file_issues = _collect_file_issues(lines)
        records = csv_records.reject_duplicate_keys(
            csv_records.filter_data_records(lines)
        )
        records = csv_records.reject_existing_keys(
            records, quality.stored_keys(existing)
        )
        _publish_records(
            store, records, file_issues, _digest_lines(lines), append=True, notes={}
        )
    counts = (
        quality.table_row_counts(existing).toDF("table_name", "rows_before"),
        quality.table_row_counts(read_shop(spark, store_dir)).toDF(
            "table_name", "rows_after"
        ),
        store.read("record_counts"),
    )
    return (
        union_by_name(counts)
        .groupBy("table_name")
        .agg(
            total("rows_before").alias("rows_before"),
            total(col("records") - col("rejected")).alias("appended"),
            total("refused").alias("refused"),
            total("rows_after").alias("rows_after"),
        )
    )


def load_tables(
    shop: Shop, store_dir: str, mode: Literal["replace", "append", "create"] = "replace"
) -> DataFrame:
    """Write the four tables and return their row counts, failing on null or duplicate keys.

    ``create`` writes only the tables that do not exist yet.
    """
    if mode not in ("replace", "append", "create"):
        raise ValueError(f"Unknown mode {mode!r}")
    validate_columns(shop)
    store = TableFolder(shop.spark, store_dir)
    result = incoming = shop.declared().tables()
    if mode == "create":
        _check_no_plain_tables(store)
    elif mode == "replace":
        store.start_over()
    else:
        existing = _read_tables_or_empty(store).tables()
        result = {name: existing[name].unionByName(df) for name, df in incoming.items()}
    _raise_on_key_violations(quality.broken_keys(Shop(**result)))
    to_write = [name for name in SCHEMAS if mode == "append" or name not in store]
    store.publish(
        *(
            TableWrite(name, incoming[name], append=mode == "append")
            for name in to_write
        )
    )
    return quality.table_row_counts(read_shop(shop.spark, store_dir))


def _read_tables_or_empty(store: TableFolder) -> Shop:
    """Read the store's tables, treating missing tables as empty."""
    _check_no_plain_tables(store)
    shop = Shop(
        **{name: store.read_or_empty(name, schema) for name, schema in SCHEMAS.items()}
    )
    if ORDER_MONTH in shop.orders.columns:
        raise LoadRefused(
            "A clustered store takes changes through plans.upsert, not by appending"
        )
    return shop


def _check_no_plain_tables(store: TableFolder) -> None:
    if has_plain_tables(store):
        raise LoadRefused(
            f"New tables would hide the plain files in {store.root}; copy it with load_tables first"
        )


def _raise_on_key_violations(violations: DataFrame) -> None:
    if examples := violations.select(*csv_records.KEY_COLUMNS).take(_MAX_EXAMPLES):
        keys = ", ".join(f"{table} {key!r}" for table, key in examples)
        raise LoadRefused(f"Primary keys are repeated or missing, among them: {keys}")


def _collect_file_issues(lines: DataFrame) -> dict[str, DataFrame]:
    skipped = scratch.materialize(csv_records.skipped_files(lines))
    examples = ", ".join(file.file_name for file in skipped.take(_MAX_EXAMPLES))
    if examples and lines.filter(col("table_name").isin(*SCHEMAS)).isEmpty():
        raise LoadRefused(
            f"No file is named after one of {', '.join(SCHEMAS)}; found {examples}"
        )
    return {"header_faults": csv_records.header_faults(lines), "skipped_files": skipped}


def _digest_lines(lines: DataFrame) -> str:
    return content_digest(lines.select("file_name", "line_no", "line_text"))


def _replace_store(
    store: TableFolder,
    lines: DataFrame,
    file_issues: dict[str, DataFrame],
    strict: bool,
    notes: dict,
    rejected_text: Column | None = None,
) -> None:
    records = csv_records.reject_duplicate_keys(csv_records.filter_data_records(lines))
    if strict:
        _raise_on_key_violations(
            records.filter(col("reason") == csv_records.REPEATED_KEY)
        )
    store.start_over()
    digest = _digest_lines(lines)
    _publish_records(
        store,
        records,
        file_issues,
        digest,
        append=False,
        notes=notes,
        rejected_text=rejected_text,
    )


def _publish_records(
    store: TableFolder,
    records: DataFrame,
    file_issues: dict[str, DataFrame],
    digest: str,
    *,
    append: bool,
    notes: dict,
    rejected_text: Column | None = None,
) -> None:
    counts = _prepare_tables(store, records, append)
    audit_tables = {}
    if (
        store.read_or_empty(_SOURCES_TABLE, "digest string")
        .filter(col("digest") == digest)
        .isEmpty()
    ):
        audit_tables |= file_issues
        has_rejects = col("table_name").isin(
            [name for name, _, rejected, _ in counts if rejected]
        )
        audit_tables["quarantine"] = csv_records.quarantined(
            records.filter(has_rejects)
        )
        if rejected_text is not None:
            audit_tables["quarantine"] = audit_tables["quarantine"].withColumn(
                "line_text", rejected_text
            )
        audit_tables[_SOURCES_TABLE] = create_literal_df(
            store.spark, [[digest]], "digest string"
        )
    writes = (TableWrite(name, df, append) for name, df in audit_tables.items())
    record_counts = create_literal_df(store.spark, counts, _RECORD_COUNTS_SCHEMA)
    store.publish(*writes, TableWrite("record_counts", record_counts), **notes)
    for name in file_issues:
        if name in store and (examples := store.read(name).take(_MAX_EXAMPLES)):
            log.warning(
                "See table %s for: %s",
                name,
                ", ".join(file for _, file, *_ in examples),
            )


def _prepare_tables(
    store: TableFolder, records: DataFrame, append: bool
) -> list[tuple]:
    """Stage the accepted records for the next ``publish``, counting all records in the same pass.

    Returns one ``_RECORD_COUNTS_SCHEMA`` row for each table that has input records.
    """
    observations = {name: Observation() for name in SCHEMAS}

    def build_write(name: str) -> TableWrite:
        observed = records.filter(col("table_name") == name).observe(
            observations[name],
            count("*").alias("records"),
            count("reason").alias("rejected"),
            count_if(col("reason") == csv_records.KEY_TAKEN).alias("refused"),
        )
        return TableWrite(
            name, csv_records.parse_accepted_records(observed, name), append
        )

    store.prepare(*map(build_write, SCHEMAS))
    metrics = ((name, observation.get) for name, observation in observations.items())
    return [
        (name, m["records"], m["rejected"], m["refused"])
        for name, m in metrics
        if m["records"]
    ]


def _compute_control_totals(store: TableFolder, table: str) -> DataFrame:
    columns = SCHEMAS[table].names
    non_null_count = sum(count(column) for column in columns)
    return store.read(table).agg(
        lit(table).alias("table_name"),
        count("*").alias("loaded"),
        (count("*") * len(columns) - non_null_count).alias("null_fields"),
        total(AMOUNT_COLUMNS.get(table, lit(0))).alias("amount_total"),
    )
