"""The shop's data model: tables, schemas and order statuses."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Order statuses. Only completed orders count as revenue; returns are excluded, never subtracted.
PROCESSING = "Processing"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
STATUSES = (PROCESSING, SHIPPED, DELIVERED, CANCELLED, RETURNED)
COMPLETED_STATUSES = (DELIVERED, SHIPPED)

# Partition column (YYYY-MM) for orders and order items in a clustered store.
ORDER_MONTH = "order_month"

_TEXT_TYPE = StringType()
_DATE_TYPE = DateType()
_MONEY_TYPE = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Parent tables precede their child tables, and each table's first column is its primary key.
SCHEMAS = {
    "customers": _build_schema(
        customer_id=_TEXT_TYPE,
        name=_TEXT_TYPE,
        email=_TEXT_TYPE,
        signup_date=_DATE_TYPE,
        region=_TEXT_TYPE,
        segment=_TEXT_TYPE,
    ),
    "products": _build_schema(
        product_id=_TEXT_TYPE,
        name=_TEXT_TYPE,
        category=_TEXT_TYPE,
        sub_category=_TEXT_TYPE,
        price=_MONEY_TYPE,
        cost=_MONEY_TYPE,
    ),
    "orders": _build_schema(
        order_id=_TEXT_TYPE,
        customer_id=_TEXT_TYPE,
        order_date=_DATE_TYPE,
        status=_TEXT_TYPE,
        shipping_cost=_MONEY_TYPE,
    ),
    "order_items": _build_schema(
        order_item_id=_TEXT_TYPE,
        order_id=_TEXT_TYPE,
        product_id=_TEXT_TYPE,
        quantity=IntegerType(),
        unit_price=_MONEY_TYPE,
        discount=DecimalType(5, 4),
    ),
}

# (child, parent) pairs. The foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("orders", "customers"),
    ("order_items", "orders"),
    ("order_items", "products"),
)

# Each order feed event holds the full state of the order after a change.
ORDER_LINE_SCHEMA = StructType(
    [field for field in SCHEMAS["order_items"] if field.name != "order_id"]
)
ORDER_FEED_SCHEMA = _build_schema(
    event_id=LongType(),
    event_time=TimestampType(),
    received_at=TimestampType(),
    **{field.name: field.dataType for field in SCHEMAS["orders"]},
    order_lines=ArrayType(ORDER_LINE_SCHEMA),
)

# A CSV export archived as one row per text line.
EXPORT_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    table_name=_TEXT_TYPE,
    file_name=_TEXT_TYPE,
    line_no=IntegerType(),
    line_text=_TEXT_TYPE,
)

SAVED_FILTERS_SCHEMA = _build_schema(
    filter_id=LongType(),
    start_date=_DATE_TYPE,
    end_date=_DATE_TYPE,
    regions=ArrayType(_TEXT_TYPE),
    categories=ArrayType(_TEXT_TYPE),
)

# Product offers at a trial price, with the visitor count and units sold for each.
PRICE_TRIALS_SCHEMA = _build_schema(
    trial_id=LongType(),
    product_id=_TEXT_TYPE,
    start_date=_DATE_TYPE,
    list_price=_MONEY_TYPE,
    discount=DecimalType(5, 4),
    visitors=IntegerType(),
    units=IntegerType(),
)


def primary_key(table_name: str) -> str:
    """Return the primary key column name of a table in ``SCHEMAS``."""
    return SCHEMAS[table_name].names[0]


@dataclass(frozen=True)
class Shop:
    """The four tables that every report reads.

    Primary keys are assumed to be unique and non-null. All other columns are nullable, and any
    foreign key may be orphaned.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, parent tables first."""
        return {name: getattr(self, name) for name in SCHEMAS}

    def declared(self) -> "Shop":
        """Return a shop with only the columns declared in ``SCHEMAS``, in schema order."""
        return Shop(
            *(getattr(self, name).select(*SCHEMAS[name].names) for name in SCHEMAS)
        )

    def between(self, start: date | None = None, end: date | None = None) -> "Shop":
        """Return a shop with orders filtered to an inclusive date range; ``None`` means unbounded.

        In a clustered store this also prunes the month partitions of orders and order items,
        because Spark cannot infer the partition filter from the date predicate.
        """
        orders = self.orders
        if start:
            orders = orders.filter(col("order_date") >= start)
        if end:
            orders = orders.filter(col("order_date") <= end)
        return replace(
            self,
            orders=_prune_months(orders, start, end),
            order_items=_prune_months(self.order_items, start, end),
        )

    def before(self, cutoff: date) -> "Shop":
        """Return a shop with only the orders dated strictly before ``cutoff``."""
        return self.between(end=cutoff - date.resolution)


def _prune_months(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    if ORDER_MONTH not in df.columns:
        return df
    if start:
        df = df.filter(col(ORDER_MONTH) >= start.isoformat()[:7])
    if end:
        df = df.filter(col(ORDER_MONTH) <= end.isoformat()[:7])
    return df
