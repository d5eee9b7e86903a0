"""Data quality checks on loaded tables: constraint violations and data that distorts reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tillwise.functions.columns import first_match, total
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import EXACT_DECIMAL_TYPE, round_to_cents, line_revenue
from tillwise.model import FOREIGN_KEYS, SCHEMAS, STATUSES, Shop, primary_key
from tillwise.operators.frames import union_by_name
from tillwise.reports import sales
from tillwise.sources.literals import create_literal_df

# Categorical columns, by table.
LABEL_COLUMNS = {
    "customers": ("region", "segment"),
    "products": ("category", "sub_category"),
    "orders": ("status",),
}


def _unpivot_columns(
    df: DataFrame, table: str, columns: Iterable[str], key: str | None = None
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, including ``key`` if given."""
    id_cols = [
        lit(table).alias("table_name"),
        *([col(key).alias("record_key")] if key else []),
    ]
    value_cols = [col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(id_cols, value_cols, "column_name", "value")


def table_row_counts(shop: Shop) -> DataFrame:
    """Count the rows in each of the four tables."""
    return union_by_name(
        df.agg(lit(table).alias("table_name"), count("*").alias("row_count"))
        for table, df in shop.tables().items()
    )


def preview(shop: Shop, table: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of a table, ordered by primary key."""
    return shop.tables()[table].orderBy(primary_key(table)).limit(num_rows)


def previews(shop: Shop, num_rows: int = 5) -> DataFrame:
    """Union the ``preview`` of all four tables, with one row per cell and values as strings."""
    return union_by_name(
        _unpivot_columns(
            preview(shop, table, num_rows), table, schema.names, primary_key(table)
        )
        for table, schema in SCHEMAS.items()
    )


def value_counts(shop: Shop) -> DataFrame:
    """Count each categorical column's values, most frequent first, so typos tend to sort last."""
    tables = shop.tables()
    labels = union_by_name(
        _unpivot_columns(tables[table], table, columns)
        for table, columns in LABEL_COLUMNS.items()
    )
    return (
        labels.groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"))
        .orderBy("table_name", "column_name", desc("row_count"), "value")
    )


def stored_keys(shop: Shop) -> DataFrame:
    """Return ``table_name`` and ``record_key`` for every row of the four tables."""
    return union_by_name(
        df.select(
            lit(table).alias("table_name"), col(primary_key(table)).alias("record_key")
        )
        for table, df in shop.tables().items()
    )


def broken_keys(shop: Shop) -> DataFrame:
    """Return null or duplicate primary keys, with their ``occurrences``."""
    grouped_keys = stored_keys(shop).groupBy("table_name", "record_key")
    return grouped_keys.agg(count("*").alias("occurrences")).filter(
        (col("occurrences") > 1) | col("record_key").isNull()
    )


def null_violations(shop: Shop) -> DataFrame:
    """Count nulls per non-primary-key column, with the lowest affected key. One scan per table."""

    def column_null_stats(table: str, column: str) -> Column:
        is_null = col(column).isNull()
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_null).alias("null_count"),
            F.min(when(is_null, col(primary_key(table)))).alias("first_key"),
        )

    def table_null_stats(table: str, df: DataFrame) -> DataFrame:
        column_stats = array(
            *(column_null_stats(table, column) for column in SCHEMAS[table].names[1:])
        )
        return df.agg(lit(table).alias("table_name"), column_stats.alias("columns"))

    null_stats = union_by_name(
        table_null_stats(table, df) for table, df in shop.tables().items()
    )
    return null_stats.select("table_name", inline("columns"))


def orphan_keys(shop: Shop) -> DataFrame:
    """Check referential integrity by counting null references and orphan rows per foreign key."""
    tables = shop.tables()

    def check_foreign_key(child: str, parent: str) -> DataFrame:
        key = primary_key(parent)
        parent_keys = tables[parent].select(key, lit(True).alias("found"))
        is_orphan = col(key).isNotNull() & col("found").isNull()
        reference_counts = (
            tables[child].groupBy(key).count().join(parent_keys, key, "left")
        )
        return reference_counts.agg(
            lit(f"{child}.{key}").alias("foreign_key"),
            total("count").alias("child_rows"),
            total(when(col(key).isNull(), col("count"))).alias("null_refs"),
            total(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_keys"),
        )

    return union_by_name(
        check_foreign_key(child, parent) for child, parent in FOREIGN_KEYS
    )


def _low_cardinality_columns(table: str) -> list[str]:
    """Return a table's categorical, date and numeric columns, whose values repeat as it grows."""
    categorical_cols = LABEL_COLUMNS.get(table, ())
    return [
        c.name
        for c in SCHEMAS[table]
        if c.name in categorical_cols or c.dataType != StringType()
    ]


def _count_column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the ``count`` of each value in each of ``columns``, using a single scan.

    Each output row has its value in the column given by ``column_name``, and null in the others.
    """
    grouping_sets = [[name] for name in columns]
    grouped = (
        df.groupingSets(grouping_sets, *columns)
        if len(columns) > 1
        else df.groupBy(*columns)
    )
    column_name = first_match(
        ((grouping(name) == 0, name) for name in columns[1:]), default=columns[0]
    )
    return grouped.agg(column_name.alias("column_name"), count("*").alias("count"))


def column_totals(shop: Shop) -> DataFrame:
    """Return the exact ``total`` of every numeric column, or 0 if it has no values.

    Uses the same value counts as ``column_profile``, so a query with both computes them once.
    """

    def sum_columns(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        counts = _count_column_values(df, _low_cardinality_columns(table))
        sums = counts.agg(
            *(
                total(col(c) * col("count")).cast(EXACT_DECIMAL_TYPE).alias(c)
                for c in columns
            )
        )
        return sums.unpivot(
            lit(table).alias("table_name"), columns, "column_name", "total"
        )

    return union_by_name(
        sum_columns(table, df, columns)
        for table, df in shop.tables().items()
        if (
            columns := [
                c.name for c in SCHEMAS[table] if isinstance(c.dataType, NumericType)
            ]
        )
    )


def column_profile(shop: Shop) -> DataFrame:
    """Profile every column: row, null and exact distinct counts, plus total length for strings."""
    key_cols = ["table_name", "column_name"]

    # Aggregate in the native type first, so only distinct values are cast to string.
    def count_values(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        value = coalesce(*(col(name).cast("string") for name in columns))
        table_counts = _count_column_values(df, columns).select(
            lit(table), "column_name", value, "count"
        )
        return table_counts.toDF(*key_cols, "value", "count")

    # Scan each high-cardinality column (IDs, free text) separately to limit per-task memory.
    def group_columns_by_scan(table: str) -> list[list[str]]:
        low_cardinality = _low_cardinality_columns(table)
        return [
            low_cardinality,
            *([name] for name in SCHEMAS[table].names if name not in low_cardinality),
        ]

    counts = union_by_name(
        count_values(table, df, columns)
        for table, df in shop.tables().items()
        for columns in group_columns_by_scan(table)
    )
    column_stats = counts.groupBy(*key_cols).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_values"),
        F.sum(length("value") * col("count")).alias("total_chars"),
    )
    schema_fields = create_literal_df(
        shop.spark,
        (
            (table, f.name, f.dataType.simpleString())
            for table in SCHEMAS
            for f in SCHEMAS[table]
        ),
        "table_name string, column_name string, type string",
    )
    return (
        schema_fields.join(column_stats, key_cols, "left")
        .fillna(0)
        .withColumn("total_chars", when(col("type") == "string", col("total_chars")))
        .drop("type")
    )


def implausible_orders(shop: Shop) -> DataFrame:
    """Return one row per order and violated validation rule. Null values are not violations."""
    order_product_flags = (
        shop.order_items.groupBy("order_id", "product_id")
        .agg(
            (count("product_id") > 1).alias("repeated_product"),
            bool_or(col("quantity") <= 0).alias("bad_quantity"),
            bool_or(~col("discount").between(0, 1)).alias("bad_discount"),
        )
        .withColumn("has_lines", lit(True))
    )
    order_flags = order_product_flags.groupBy("order_id").agg(
        *(bool_or(flag).alias(flag) for flag in order_product_flags.columns[2:])
    )
    rules = {
        "before_signup": col("order_date") < col("signup_date"),
        "no_lines": col("has_lines").isNull(),
        "repeated_product": col("repeated_product"),
        "bad_quantity": col("bad_quantity"),
        "bad_discount": col("bad_discount"),
        "unknown_status": ~col("status").isin(*STATUSES),
    }
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return (
        shop.orders.join(shop.customers, "customer_id", "left")
        .join(order_flags, "order_id", "left")
        .select("order_id", explode(violations).alias("rule"))
        .filter(col("rule").isNotNull())
    )


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Reconcile revenue between the monthly report and the unfiltered dashboard, by month.

    The dashboard excludes lines with a null region or category, and rounds each line separately.
    """
    orders = sales.filter_dated(sales.completed_orders(shop)).join(
        shop.customers, "customer_id", "left"
    )
    lines = shop.order_items.join(shop.products, "product_id", "left").join(
        orders, "order_id"
    )
    revenue = line_revenue()
    is_hidden = col("region").isNull() | col("category").isNull()
    monthly = lines.groupBy(month_start("order_date").alias("year_month")).agg(
        round_to_cents(total(revenue)).alias("report_revenue"),
        count_if(is_hidden).alias("hidden_lines"),
        round_to_cents(total(when(is_hidden, revenue))).alias("hidden_revenue"),
        total(when(~is_hidden, round_to_cents(revenue))).alias("dashboard_revenue"),
    )
    rounding_gap = (
        col("dashboard_revenue") + col("hidden_revenue") - col("report_revenue")
    )
    return monthly.withColumns(
        {"year_month": year_month("year_month"), "rounding_gap": rounding_gap}
    )
