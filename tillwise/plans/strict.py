"""Build a store that satisfies NOT NULL and foreign key constraints.

The other jobs enforce primary keys only. This one keeps the largest set of rows that also satisfies
these constraints. Rejections cascade, so rejecting a customer also rejects their orders and order
items.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillwise import scratch
from tillwise.functions.columns import first_match
from tillwise.model import FOREIGN_KEYS, SCHEMAS, Shop, primary_key
from tillwise.operators.frames import union_by_name
from tillwise.sources.tables import TableFolder, TableWrite

# Rejection reasons, in order of precedence.
NULL_VALUE = "null_value"
UNKNOWN_PARENT = "unknown_parent"
REJECTED_PARENT = "rejected_parent"


def enforce_strict_schema(shop: Shop, store_dir: str) -> DataFrame:
    """Publish valid rows as a store and rejected rows, with all columns, to ``quarantine_<table>``.

    All eight tables are replaced atomically. Returns one record per rejected row, with the first
    matching ``reason`` and the first column that fails that check.
    """
    store = TableFolder(shop.spark, store_dir)
    with scratch.scope(shop.spark):
        validated, writes = {}, []
        for table, df in shop.declared().tables().items():
            validated[table] = scratch.materialize(
                _with_rejection_reason(table, df, validated)
            )
            rejected = (
                validated[table]
                .filter("fault is not null")
                .select(*df.columns, "fault.*")
            )
            writes.append(
                TableWrite(
                    table, validated[table].filter("fault is null").drop("fault")
                )
            )
            writes.append(TableWrite(f"quarantine_{table}", rejected))
        store.start_over()
        store.publish(*writes)
    return union_by_name(
        store.read(f"quarantine_{table}").select(
            lit(table).alias("table_name"),
            col(primary_key(table)).alias("record_key"),
            "reason",
            "column_name",
        )
        for table in SCHEMAS
    )


def _with_rejection_reason(
    table: str, df: DataFrame, validated: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``fault`` column with each row's first constraint violation, or null if it is valid.

    ``validated`` must already contain the results for the parent tables.
    """
    columns = df.columns
    parents = {
        primary_key(parent): parent for child, parent in FOREIGN_KEYS if child == table
    }
    for key, parent in parents.items():
        validity = validated[parent].select(
            key, col("fault").isNull().alias(f"{key}_is_sound")
        )
        df = df.join(validity, key, "left")
    parent_is_valid = {key: col(f"{key}_is_sound") for key in columns if key in parents}
    checks = [
        *((col(column).isNull(), NULL_VALUE, column) for column in columns),
        *(
            (is_valid.isNull(), UNKNOWN_PARENT, key)
            for key, is_valid in parent_is_valid.items()
        ),
        *(
            (~is_valid, REJECTED_PARENT, key)
            for key, is_valid in parent_is_valid.items()
        ),
    ]
    violation = first_match(
        (
            condition,
            struct(lit(reason).alias("reason"), lit(column).alias("column_name")),
        )
        for condition, reason, column in checks
    )
    return df.select(*columns, violation.alias("fault"))
