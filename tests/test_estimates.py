"""Test that approximate results stay within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_rows_equal, to_tuples, run_duckdb
from tests.stores import make_shop
from tillwise import Shop, read_shop
from tillwise.queries import customers, dashboard, load_duckdb_sql, products, revenue
from tillwise.reports import estimates
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder

ORDER_VALUES_SQL = f"""
    SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(value), 0) AS value
    FROM ({load_duckdb_sql("sold")}) WHERE order_date IS NOT NULL GROUP BY order_id, month
"""
MONTHLY_REVENUE_SQL = (
    f"SELECT month, sum(value) FROM ({ORDER_VALUES_SQL}) GROUP BY month"
)


@pytest.fixture(params=["sample_store", "awkward_store", "empty_store"])
def store(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_tolerance_for_all_subtotals(spark, store):
    exact_sql = f"""
        SELECT month, region, category, count(*), count(DISTINCT customer_id)
        FROM ({load_duckdb_sql("shown")}) GROUP BY CUBE (month, region, category) HAVING count(*) > 0
    """
    expected = {row[:4]: row[4] for row in to_tuples(run_duckdb(exact_sql, store))}
    actual = {
        row[:4]: row[4] for row in to_tuples(dashboard.approx_buyers_cube(spark, store))
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_order_value_quantiles_are_within_rank_error(spark, store):
    exact_sql = f"""
        SELECT month, list(round(value, 2)::DOUBLE ORDER BY value) FROM ({ORDER_VALUES_SQL}) GROUP BY 1
    """
    values_by_month = dict(to_tuples(run_duckdb(exact_sql, store)))
    actual = to_tuples(revenue.approx_order_value_quantiles(spark, store))
    assert {row[:2] for row in actual} == {
        (month, len(values)) for month, values in values_by_month.items()
    }
    for month, n_orders, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(values_by_month[month], 1)
                if math.isclose(value, estimate)
            ]
            assert any(
                abs(rank - probability * n_orders) <= 0.001 * n_orders + 1
                for rank in ranks
            )


def test_best_sellers_include_frequent_and_exclude_rare_products(spark, store):
    exact_sql = f"""
        SELECT strftime(order_date, '%Y-%m') AS month, product_id,
               sum(count(*)) OVER (PARTITION BY month)::BIGINT, count(*)
        FROM ({load_duckdb_sql("sold")}) WHERE order_date IS NOT NULL AND product_id IS NOT NULL
        GROUP BY month, product_id
    """
    expected = {row[:3]: row[3] for row in to_tuples(run_duckdb(exact_sql, store))}
    actual = {
        row[:3]: row[3] for row in to_tuples(products.approx_best_sellers(spark, store))
    }
    assert {
        key for key, n_lines in expected.items() if n_lines >= 0.005 * key[2]
    } <= set(actual)
    for key, n_lines in actual.items():
        assert expected[key] >= 0.0025 * key[2] >= abs(n_lines - expected[key])


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    shop = make_shop(spark, orders=[("O1", "C1", "2025-01-01", "Shipped", 0)])
    line_id = col("id")
    product_id = when(line_id % 200 == 0, "just enough").when(
        line_id % 500 == 1, "too rare"
    )
    items_df = spark.range(0, 200_000, numPartitions=6).select(
        lit("O1").alias("order_id"),
        product_id.otherwise(line_id.cast("string")).alias("product_id"),
    )
    best_sellers_df = estimates.approx_best_sellers(
        Shop(shop.customers, shop.products, shop.orders, items_df)
    )
    assert to_tuples(best_sellers_df) == [
        ("2025-01", "just enough", 200_000, pytest.approx(1000, abs=250))
    ]


def test_approx_rfm_scores_preserve_ties_and_approximate_quartiles(spark, store):
    actual = to_tuples(customers.approx_rfm_scores(spark, store))
    segments_sql = load_duckdb_sql("rfm_segments")
    exact_sql = (
        f"SELECT customer_id, recency_days, frequency, monetary FROM ({segments_sql})"
    )
    assert_rows_equal(run_duckdb(exact_sql, store), [row[:4] for row in actual])
    for col_index, sign in ((1, -1), (2, 1), (3, 1)):
        scored_values = sorted(
            (
                -math.inf if row[col_index] is None else sign * row[col_index],
                row[col_index + 3],
            )
            for row in actual
        )
        metric_values = [value for value, _ in scored_values]
        scores = [score for _, score in scored_values]
        assert scores == sorted(scores) and len(set(scored_values)) == len(
            set(metric_values)
        )
        for value, score in set(scored_values):
            assert bisect_left(metric_values, value) <= score * len(actual) / 4 + 1
            assert (
                bisect_right(metric_values, value) >= (score - 1) * len(actual) / 4 - 1
            )


def test_stored_cut_points_score_new_buyers(spark, golden_store, tmp_path):
    customers.approx_rfm_scores(spark, golden_store, str(tmp_path), date(2026, 1, 1))
    new_buyers_df = create_literal_df(
        spark,
        [(1, 9, Decimal(1000)), (None, 1, None)],
        "recency_days bigint, frequency bigint, monetary decimal(12,2)",
    )
    cut_points_df = TableFolder(spark, str(tmp_path)).read("cut_points")
    scored_rows = to_tuples(estimates.score_by_cut_points(new_buyers_df, cut_points_df))
    assert [row[3:] for row in scored_rows] == [(4, 4, 4), (1, 1, 1)]


def test_full_sample_returns_exact_revenue(spark, awkward_store):
    actual = estimates.sampled_revenue_estimate(
        read_shop(spark, awkward_store), rate=1.0
    )
    exact_revenue = dict(to_tuples(run_duckdb(MONTHLY_REVENUE_SQL, awkward_store)))
    assert_rows_equal(
        actual,
        [
            (month, n, n, exact_revenue.get(month, 0), 0)
            for month, n, *_ in to_tuples(actual)
        ],
    )


def test_sampled_revenue_error_is_consistent_with_reported_standard_error(
    spark, sample_store
):
    exact_revenue = dict(to_tuples(run_duckdb(MONTHLY_REVENUE_SQL, sample_store)))
    actual = to_tuples(revenue.sampled_revenue_estimate(spark, sample_store))
    assert {row[0] for row in actual} == set(exact_revenue)
    assert sum(row[2] for row in actual) == pytest.approx(
        sum(row[1] for row in actual) / 10, rel=0.1
    )
    z_scores = [
        (estimate - exact_revenue[month]) / std_error
        for month, _, _, estimate, std_error in actual
    ]
    assert 0.5 < math.sqrt(sum(z**2 for z in z_scores) / len(z_scores)) < 1.7
