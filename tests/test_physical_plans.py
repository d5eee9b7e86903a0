"""Physical plan tests for report scalability: scan pruning, shuffle counts and skew handling."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, when

from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples
from tests.stores import make_event, make_df
from tillwise import SalesFilter, read_shop
from tillwise.cli import named_queries
from tillwise.functions.money import cast_decimals_to_double
from tillwise.model import SCHEMAS
from tillwise.operators import joins
from tillwise.plans import layout, sql_reports, upsert
from tillwise.reports import feed, products, revenue, slices
from tillwise.session import fork
from tillwise.sources.store import read_order_feed


def get_final_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def large(configured):
    """Return a session that disables auto-broadcast to mimic large tables and prints full plans."""
    return configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    {
        "monthly_revenue_growth": 3,
        "top_products_by_revenue": 4,
        "top_products_by_margin": 4,
        "revenue_by_region": 5,
        "revenue_by_category": 5,
        "repeat_purchase_rate": 1,
        "rolling_active_buyers": 3,
        "slice_kpis": 7,
        "sales_cube": 8,
        "saved_filter_kpis": 12,
        "rfm_segments": 0,
        "renumber_orders": 0,
        "assign_weighted": 0,
    }.items(),
)
def test_queries_run_in_jvm_within_shuffle_budget(large, golden_store, query, shuffles):
    plan = get_final_plan(named_queries()[query](large, golden_store))
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", plan)
    assert shuffles or "Exchange" not in plan


def test_sales_slice_pushes_down_filters_and_prunes_columns(large, golden_store):
    sales_filter = SalesFilter(date(2024, 1, 1), None, ["West", "East"], ["Sports"])
    plan = get_final_plan(
        slices.slice_kpis(
            slices.sales_slice(read_shop(large, golden_store), sales_filter)
        )
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    for predicate in (
        "In(status",
        "OrEqual(order_date",
        "In(region",
        "EqualTo(category",
    ):
        assert predicate in pushed_filters
    assert not re.search("ReadSchema.*(name|email|order_item_id|shipping_cost)", plan)


def test_date_filter_prunes_order_and_item_partitions(large, golden_store, tmp_path):
    shop = read_shop(large, golden_store)
    clustered = layout.write_clustered(shop, str(tmp_path))
    # Corrupt the other partitions so the read fails unless they are pruned.
    for path in tmp_path.rglob("order_month=*/*.parquet"):
        if path.parent.name != "order_month=2024-02":
            path.write_bytes(b"made-up damage")
    sales_filter = SalesFilter(date(2024, 2, 2), date(2024, 2, 29))
    expected = to_tuples(slices.sales_slice(shop, sales_filter))
    assert len(expected) == 1
    assert_rows_equal(slices.sales_slice(clustered, sales_filter), expected)


def drop_catalog_tables(spark) -> None:
    for table in spark.catalog.listTables(pattern="tillwise_*"):
        spark.sql(f"DROP TABLE {table.name}")


def test_reopened_bucketed_store_joins_without_shuffle(
    large, awkward_store, golden, tmp_path
):
    store_dir = str(tmp_path / "it's a store")
    layout.write_bucketed(golden, store_dir, 2)
    layout.write_bucketed(read_shop(large, awkward_store), store_dir, 5)
    drop_catalog_tables(large)
    reopened = read_shop(fork(large), store_dir, verify=True)
    for query, df in {
        "monthly_revenue_growth": revenue.monthly_revenue_growth(reopened),
        "write_bucketed": layout.reconcile_month_partitions(reopened),
    }.items():
        assert "hashpartitioning(order_id" not in get_final_plan(df)
        assert_matches_sql(cast_decimals_to_double(df), query, awkward_store)


def test_upsert_preserves_bucketing_and_partition_pruning(large, golden, tmp_path):
    store_dir = str(tmp_path)
    lines = [("N1", "SKU1", 1, 5, 0)]
    layout.write_bucketed(golden, store_dir, 3)
    event = make_event(1, "O99", "Shipped", 0, day="2024-02-09", lines=lines)
    upsert.upsert_orders(make_df(large, "order_feed", [event]), store_dir)
    for path in tmp_path.rglob("order_month=*/*.parquet"):
        if path.parent.name != "order_month=2024-02":
            path.write_bytes(b"made-up damage")
    february = read_shop(large, store_dir).between(date(2024, 2, 1), date(2024, 2, 29))
    monthly = revenue.monthly_revenue_growth(february)
    assert "hashpartitioning(order_id" not in get_final_plan(monthly)
    assert_rows_equal(monthly, [("2024-02", 135, None, None)])


@pytest.mark.parametrize(
    ("orders", "items"), [(20_000_000, 38_000_000), (30_000_000, 0)]
)
def test_suggest_buckets_limits_rows_per_bucket(spark, golden, orders, items):
    shop = replace(golden, orders=spark.range(orders), order_items=spark.range(items))
    assert (orders + items) / layout.suggest_buckets(shop) <= 1_500_000


def test_salted_join_distributes_hot_key_evenly(scattered, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    fact_df = scattered.range(9000).selectExpr(
        "id AS line", "if(id < 6000, 7, id) AS key"
    )
    dim_df = scattered.range(8000).selectExpr("id AS key", "-id AS value")
    joined = joins.salted_join(fact_df, dim_df, "key", "line")
    assert_rows_equal(joined, to_tuples(fact_df.join(dim_df, "key")))
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect()) < 2400
    )


def test_sql_quartile_blocks_stay_small_with_hashed_ids(large, tmp_path):
    keys = large.range(60_000).selectExpr("md5(string(id)) AS key", "id % 3 AS n")
    exprs_by_table = {
        "customers": "key, '', '', NULL, '', ''",
        "orders": "key, key, '2025-01-01', 'Shipped', 0",
        "order_items": "key, key, '', n, 1, 0",
        "products": "key, '', '', '', 1, 1",
    }
    for table, exprs in exprs_by_table.items():
        expr_fields = zip(exprs.split(", "), SCHEMAS[table])
        columns = (
            F.expr(expr).cast(field.dataType).alias(field.name)
            for expr, field in expr_fields
        )
        keys.select(*columns).write.parquet(str(tmp_path / f"shop_{table}.parquet"))
    ctes = (
        (sql_reports.CORE_REPORT_SQL / "rfm_segments.sql")
        .read_text()
        .rpartition("\nSELECT")[0]
    )
    sizes_sql = f"{ctes} SELECT count(*) AS n FROM blocked GROUP BY measure, block ORDER BY n DESC"
    console = sql_reports.SqlConsole(large, str(tmp_path))
    assert console.query(sizes_sql, {"as_of": date(2026, 1, 1)}).first().n < 300


def test_top_n_per_group_applies_limit_before_shuffle(large, golden_store):
    top_products = products.top_products_per_category_month(
        read_shop(large, golden_store)
    )
    for df in (top_products, feed.latest_events(read_order_feed(large, golden_store))):
        assert re.search("WindowGroupLimit.*Partial", get_final_plan(df))


def test_aqe_splits_skewed_product_and_order_joins(configured, sample_store):
    session = configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
        }
    )
    shop = read_shop(session, sample_store)
    bucket = pmod(F.hash("order_item_id"), 3)
    skewed_keys = {
        key: when(bucket == n, value).otherwise(col(key))
        for n, (key, value) in enumerate(
            [("product_id", "P00003"), ("order_id", "O000010")]
        )
    }
    items = shop.order_items.withColumns(skewed_keys).repartition(6)
    report = revenue.revenue_by_category(replace(shop, order_items=items))
    report.collect()
    assert get_final_plan(report).count("Join(skew=true)") == 2


def test_status_history_with_distributed_sort_matches_sql(scattered, awkward_store):
    history = feed.order_status_history(read_order_feed(scattered, awkward_store), 4)
    assert_matches_sql(history, "order_status_history", awkward_store)
