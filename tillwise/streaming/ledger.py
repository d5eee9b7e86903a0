"""Aggregates updated incrementally as stored orders are completed, amended, backdated or returned.

A ``ledger`` table holds each order's current contribution. It is initialized from the store, and
each batch updates the orders for which it has a newer event. Old entries are retracted from the
aggregates and new ones added, so arbitrarily late events are handled and duplicates have no effect.

The ledger is hash-partitioned by order, and the buyers' daily totals by customer (see
``streaming.pages``). A batch reads only the partitions of its own orders and customers, and writes
only what changed.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import is_true, zero_if_null
from tillwise.functions.dates import month_start, year_month
from tillwise.functions.money import round_to_cents
from tillwise.model import Shop
from tillwise.reports import feed, sales
from tillwise.scratch import ScratchTable, materialize, scope
from tillwise.sources.tables import TableFolder, TableWrite
from tillwise.streaming.pages import PAGE, PagedTable, with_hashed_page
from tillwise.streaming.runner import Pace, start_publishing, read_feed_stream

# The number of pages (hash partitions) is chosen once, from the store's order count.
ORDERS_PER_PAGE = 100_000
MIN_PAGES, MAX_PAGES = 16, 4096

_MONTHLY_REVENUE_TABLE = "monthly_revenue"
_BUYER_MEASURES_TABLE = "buyer_measures"


def _aggregate_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue and orders per key, dropping groups where both net to zero."""
    sums = (F.sum(measure).alias(measure) for measure in ("revenue", "orders"))
    return postings.groupBy(*keys).agg(*sums).filter("orders != 0 or revenue != 0")


_LEDGER = PagedTable("ledger", feed.latest_events)
_BUYER_DAYS = PagedTable(
    "buyer_days", lambda df: _aggregate_postings(df, "customer_id", "order_date", PAGE)
)


def _open_ledger(shop: Shop, output_dir: str) -> TableFolder:
    tables = TableFolder(shop.spark, output_dir)
    if _LEDGER.name not in tables:
        num_pages = min(
            max(shop.orders.count() // ORDERS_PER_PAGE, MIN_PAGES), MAX_PAGES
        )
        entries = sales.sold_orders(shop).select(
            "order_id",
            "customer_id",
            "order_date",
            lit(True).alias("sold"),
            zero_if_null("revenue").alias("revenue"),
            lit(None).cast("timestamp").alias("event_time"),
            lit(None).cast("long").alias("event_id"),
        )
        tables.publish(
            _LEDGER.add(tables, with_hashed_page(entries, "order_id", num_pages)),
            pages=num_pages,
        )
    return tables


def _build_postings(entries: DataFrame, sign: int = 1) -> DataFrame:
    return entries.filter("sold").select(
        "customer_id",
        "order_date",
        (col("revenue") * sign).alias("revenue"),
        lit(sign).alias("orders"),
    )


def _compute_ledger_changes(
    tables: TableFolder, events: DataFrame
) -> tuple[TableWrite, DataFrame]:
    """Return the ledger write for a batch and the resulting postings (signed deltas)."""
    has_lines = array_size(array_compact("order_lines")) > 0
    entries = events.select(
        "order_id",
        "customer_id",
        "order_date",
        is_true(sales.is_completed() & has_lines).alias("sold"),
        feed.event_value().alias("revenue"),
        *feed.EVENT_ORDER,
    )
    paged_entries = with_hashed_page(
        feed.latest_events(entries), "order_id", tables.notes["pages"]
    )
    latest = ScratchTable(paged_entries, tables.spark, pages=collect_set(PAGE))
    existing = tables.read(_LEDGER.name, latest.metrics["pages"])
    existing = _LEDGER.merge(existing.join(latest.rows, "order_id", "left_semi"))
    changes = materialize(feed.filter_newer_events(latest.rows, existing))
    new_entries = changes.drop("previous")
    postings = _build_postings(changes.select("previous.*"), -1).unionByName(
        _build_postings(new_entries)
    )
    return _LEDGER.add(tables, new_entries), postings


def start_monthly_revenue(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    *,
    shop: Shop,
) -> StreamingQuery:
    """Maintain monthly revenue and order counts, initialized from the orders in ``shop``."""
    tables = _open_ledger(shop, output_dir)
    if _MONTHLY_REVENUE_TABLE not in tables:
        initial_postings = _select_monthly_postings(
            _build_postings(tables.read(_LEDGER.name))
        )
        tables.publish(
            TableWrite(
                _MONTHLY_REVENUE_TABLE, _aggregate_postings(initial_postings, "month")
            )
        )
    events = read_feed_stream(spark, feed_dir, pace)
    return start_publishing(spark, events, output_dir, pace, _update_monthly_revenue)


def _select_monthly_postings(postings: DataFrame) -> DataFrame:
    month = month_start("order_date").alias("month")
    return sales.filter_dated(postings).select(month, "revenue", "orders")


def _update_monthly_revenue(
    tables: TableFolder, events: DataFrame
) -> Iterator[TableWrite]:
    ledger_write, postings = _compute_ledger_changes(tables, events)
    yield ledger_write
    yield TableWrite(
        _MONTHLY_REVENUE_TABLE,
        _aggregate_postings(
            tables.read(_MONTHLY_REVENUE_TABLE).unionByName(
                _select_monthly_postings(postings)
            ),
            "month",
        ),
    )


def read_monthly_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the revenue and order count for every month that still has a sale."""
    monthly_totals = TableFolder(spark, output_dir).read(_MONTHLY_REVENUE_TABLE)
    return monthly_totals.select(
        year_month("month").alias("year_month"),
        round_to_cents("revenue").alias("revenue"),
        "orders",
    )


def start_buyer_measures(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    *,
    shop: Shop,
) -> StreamingQuery:
    """Maintain each buyer's last order date, order count and spend, initialized from ``shop``."""
    tables = _open_ledger(shop, output_dir)
    if _BUYER_MEASURES_TABLE not in tables:
        with scope(spark):
            tables.publish(
                *_apply_buyer_postings(
                    tables, _build_postings(tables.read(_LEDGER.name))
                )
            )
    events = read_feed_stream(spark, feed_dir, pace)
    return start_publishing(spark, events, output_dir, pace, _update_buyer_measures)


def _update_buyer_measures(
    tables: TableFolder, events: DataFrame
) -> Iterator[TableWrite]:
    ledger_write, postings = _compute_ledger_changes(tables, events)
    yield ledger_write
    yield from _apply_buyer_postings(tables, postings)


def _apply_buyer_postings(
    tables: TableFolder, postings: DataFrame
) -> Iterator[TableWrite]:
    """Yield the writes that apply postings to the buyers' daily totals and measures.

    Totals are stored per day so that the last order date can be recomputed after a retraction.
    """
    paged_postings = with_hashed_page(
        sales.filter_has_customer_id(postings), "customer_id", tables.notes["pages"]
    )
    changes = ScratchTable(_BUYER_DAYS.merge(paged_postings), pages=collect_set(PAGE))
    existing = tables.read_or_empty(
        _BUYER_DAYS.name, changes.rows.schema, changes.metrics["pages"]
    )
    daily_totals = existing.join(changes.rows, "customer_id", "left_semi").unionByName(
        changes.rows
    )
    measures = (
        daily_totals.groupBy("customer_id", "order_date")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.max(when(col("orders") > 0, col("order_date"))).alias("last_order_date"),
            F.sum("orders").alias("frequency"),
            round_to_cents(F.sum("revenue")).alias("monetary"),
        )
    )
    yield _BUYER_DAYS.add(tables, changes.rows)
    yield TableWrite(
        _BUYER_MEASURES_TABLE,
        measures,
        upsert_key="customer_id",
        delete_when="frequency = 0",
    )


def read_buyer_measures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the measures for every customer ID that still has a sold order line."""
    return TableFolder(spark, output_dir).read(_BUYER_MEASURES_TABLE)
