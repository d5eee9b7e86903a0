"""Compare the standard reports and the dashboard with hand-calculated expected values."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, to_tuples
from tests.stores import GOLDEN_TABLES, make_shop
from tillwise import SalesFilter
from tillwise.reports import (
    buyers,
    cleanup,
    cohorts,
    products,
    quality,
    revenue,
    rfm,
    slices,
)
from tillwise.sources.literals import create_literal_df


def make_shop_with_updated_row(spark, table, key, **overrides):
    """Build the golden shop with the given column values overridden in one row."""
    shop = make_shop(spark, **GOLDEN_TABLES)
    columns = shop.tables()[table].columns
    rows = [
        tuple((dict(zip(columns, row)) | overrides).values()) if row[0] == key else row
        for row in GOLDEN_TABLES[table]
    ]
    return make_shop(spark, **GOLDEN_TABLES | {table: rows})


def test_growth_is_relative_to_previous_month_with_sales(golden):
    monthly = revenue.monthly_revenue_growth(golden)
    expected = [
        ("2024-01", 199.19, None, None),
        ("2024-02", 130.00, 199.19, -34.74),
        ("2024-04", 200.30, 130.00, 54.08),
        ("2025-01", 100.00, 200.30, -50.07),
    ]
    assert_rows_equal(monthly, expected, ordered=True)
    flags = revenue.monthly_trend_flags(monthly, peak_months=[1]).select(
        "is_peak", "is_growing"
    )
    assert to_tuples(flags) == [
        (True, True),
        (False, False),
        (False, True),
        (True, False),
    ]


def test_growth_is_null_when_previous_revenue_is_zero(spark):
    items = [
        (*item[:5], 1 if item[1] in ("O01", "O04") else 0)
        for item in GOLDEN_TABLES["order_items"]
    ]
    monthly = revenue.monthly_revenue_growth(
        make_shop(spark, **GOLDEN_TABLES | {"order_items": items})
    )
    assert to_tuples(monthly)[1] == ("2024-02", 150, 0, None)


def test_top_products_count_completed_orders_only(golden):
    top = products.top_products_by_revenue(golden).drop(
        "product_name", "category", "sub_category"
    )
    expected = [("SKU1", 3, 4, 360), ("SKU3", 2, 5, 220), ("SKU2", 3, 5, 49.49)]
    assert_rows_equal(top, expected, ordered=True)


@pytest.mark.parametrize(
    ("discount_cost", "profits"), [(True, (144, 88)), (False, (120, 70))]
)
def test_margin_ranking_breaks_ties_by_id_and_excludes_unsold(
    golden, discount_cost, profits
):
    top = products.top_products_by_margin(golden, k=2, discount_cost=discount_cost)
    expected = [("SKU1", 40, profits[0]), ("SKU3", 40, profits[1])]
    assert (
        to_tuples(top.select("product_id", "margin_pct", "total_gross_profit"))
        == expected
    )


def test_zero_price_product_has_null_margin_and_ranks_last(spark):
    top = products.top_products_by_margin(
        make_shop_with_updated_row(spark, "products", "SKU1", price=0)
    )
    assert to_tuples(top.select("product_id", "margin_pct"))[-1] == ("SKU1", None)


def test_revenue_by_region_rounds_half_up(golden):
    expected = [
        ("West", 2, 4, 419.60, 83.92),
        ("South", 1, 1, 170.00, 170.00),
        ("East", 2, 2, 39.90, 19.95),
    ]
    assert_rows_equal(revenue.revenue_by_region(golden), expected, ordered=True)


def test_multi_category_order_counts_in_each_category(golden):
    expected = [
        ("Electronics", 3, 4, 360, 57.19),
        ("Sports", 2, 5, 220, 34.95),
        ("Apparel", 3, 5, 49.49, 7.86),
    ]
    assert_rows_equal(revenue.revenue_by_category(golden), expected, ordered=True)


def test_frequency_quartiles_break_ties_by_id(golden):
    segments = rfm.rfm_segments(golden, date(2026, 1, 1)).drop(
        "name", "region", "segment"
    )
    expected = [
        ("C1", 363, 3, 339.60, 4, 4, 4, 12, "Champions"),
        ("C5", 611, 1, 170.00, 3, 3, 3, 9, "Loyal"),
        ("C2", 700, 1, 80.00, 1, 1, 2, 4, "Needs Attention"),
        ("C3", 639, 1, 30.30, 2, 1, 1, 4, "Needs Attention"),
        ("C4", 717, 1, 9.60, 1, 2, 1, 4, "Lost"),
    ]
    assert_rows_equal(segments, expected)


def test_recency_reference_date_defaults_to_day_after_last_order(golden):
    assert rfm.rfm_measures(golden).agg(F.min("recency_days")).first()[0] == 1


def test_all_score_combinations_are_labelled(spark):
    scores = create_literal_df(
        spark, product(range(1, 5), repeat=3), "r int, f int, m int"
    )
    labels = to_tuples(scores.toDF(*rfm.SCORES).select(rfm.rfm_label()))
    assert Counter(label for (label,) in labels) == {
        "Champions": 4,
        "Loyal": 12,
        "Recent": 8,
        "Potential Loyalist": 12,
        "At Risk": 12,
        "Lost": 4,
        "Needs Attention": 12,
    }


def test_retention_can_exceed_100_percent_and_excludes_out_of_range_periods(golden):
    expected = [
        ("2024-01", 1, 0, 1, 100),
        ("2024-01", 1, 1, 2, 200),
        ("2024-01", 1, 3, 1, 100),
        ("2024-04", 1, 0, 1, 100),
        ("2024-04", 1, 1, 1, 100),
    ]
    assert_rows_equal(cohorts.cohort_retention(golden), expected, ordered=True)


def test_retention_relative_to_signups(golden):
    expected = [
        ("2024-01", 3, 0, 1, 33.3),
        ("2024-01", 3, 1, 2, 66.7),
        ("2024-04", 2, 0, 1, 50),
        ("2024-04", 2, 1, 1, 50),
    ]
    assert_rows_equal(
        cohorts.cohort_retention(golden, 1, "signups"), expected, ordered=True
    )


def test_order_without_items_counts_as_repeat_purchase(golden):
    assert_rows_equal(buyers.repeat_purchase_rate(golden), [(5, 2, 40, 1.6, 3)])
    assert to_tuples(buyers.order_frequency_distribution(golden)) == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
    assert to_tuples(buyers.order_frequency_distribution(golden, max_orders=2)) == [
        (1, 3),
        (2, 1),
    ]


def test_dashboard_rounds_line_items_and_reports_round_totals(golden):
    assert_rows_equal(
        slices.slice_kpis(slices.sales_slice(golden)), [(629.50, 7, 89.93, 5)]
    )
    assert_rows_equal(
        revenue.revenue_overview(revenue.monthly_revenue_growth(golden)), [(4, 629.49)]
    )


def test_sales_filter_has_inclusive_dates_and_applies_per_line_item(golden):
    sales_filter = SalesFilter(date(2024, 1, 10), "2024-01-15", categories=["Apparel"])
    assert_rows_equal(
        slices.slice_kpis(slices.sales_slice(golden, sales_filter)),
        [(19.20, 2, 9.60, 2)],
    )


@pytest.mark.parametrize("region", ["Midwest", "O'Hare", "West') OR ('1' = '1", None])
def test_kpis_are_zero_when_filter_matches_no_sales(golden, region):
    lines = slices.sales_slice(golden, SalesFilter(regions=[region]))
    assert_rows_equal(slices.slice_kpis(lines), [(0, 0, 0, 0)])


def test_sales_filter_requires_non_empty_lists():
    with pytest.raises(ValueError, match="categories"):
        SalesFilter(categories=[])
    with pytest.raises(TypeError):
        SalesFilter(regions="West")


def test_null_region_is_reported_and_grouped_separately(spark):
    shop = make_shop_with_updated_row(spark, "customers", "C2", region=None)
    nulls = quality.null_violations(shop).filter("null_count > 0")
    assert_rows_equal(nulls, [("customers", "region", 6, 1, "C2")])
    assert (None, 1, 1, 80, 80) in to_tuples(revenue.revenue_by_region(shop))


def test_orphan_product_key_is_reported_and_excluded_from_dashboard(spark):
    items = [*GOLDEN_TABLES["order_items"], ("I12", "O01", "SKU9", 1, 5, 0)]
    shop = make_shop(spark, **GOLDEN_TABLES | {"order_items": items})
    orphans = quality.orphan_keys(shop).filter("orphan_rows > 0")
    assert_rows_equal(orphans, [("order_items.product_id", 12, 0, 1, 1)])
    assert ("2024-01", 204.19, 1, 5, 199.20, 0.01) in to_tuples(
        quality.revenue_reconciliation(shop)
    )


def test_renumbered_keys_can_exceed_padding_width(golden):
    keys = to_tuples(cleanup.renumber_orders(golden, "N%", 1).orderBy("position"))
    assert keys[:2] == [("O01", 1, "N%1"), ("O04", 2, "N%2")]
    assert keys[-1] == ("O08", 11, "N%11")


def test_accounts_are_linked_transitively_across_match_keys(spark):
    # Synthetic customer data.
    customers = [
        ("C4", "Åsa", "a@example.com", "2024-01-01"),
        ("C3", "Bo", " A@Example.com ", "2024-02-02"),
        ("C2", " BO", "none@shop.example", "2024-02-02"),
        ("C1", "Bo", "none@shop.example", "2024-03-03"),
        ("C5", "", "", "2024-03-03"),
        ("C6", " ", "", "2024-03-03"),
    ]
    shop = make_shop(spark, customers=[(*row, None, None) for row in customers])
    linked = [(key, "C2", 3) for key in ("C2", "C3", "C4")]
    unlinked = [(key, key, 1) for key in ("C1", "C5", "C6")]
    assert_rows_equal(cleanup.linked_customer_accounts(shop), linked + unlinked)
