"""Tests of queries against hand-computed results, using synthetic data with ties and nulls."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_rows_equal, to_tuples
from tests.stores import make_event, make_shop, write_store
from tillwise.cli import named_queries
from tillwise.reports import campaigns, changes, cleanup

STORE = {
    "customers": [
        ("A", "Ann", "a@example.com", "2025-09-10", "Coast", "Gold"),
        ("B", "Bo", "b@example.com", "2025-09-30", "Lakes", "Saver"),
        ("C", "Cy", "c@example.com", "2025-11-15", "Coast", "Saver"),
        ("D", None, None, None, None, None),
    ],
    "products": [
        ("P1", "Lamp", "Gadgets", "Lights", 20, 5),
        ("P2", "Lamp", "Homeware", "Lights", 20, 5),
        ("P3", None, "Wardrobe", "Hats", 9, 5),
        ("P4", "Bag", None, "Bags", 5, 1),
    ],
    "orders": [
        ("O1", "A", "2025-06-30", "Delivered", 0),
        ("O2", "A", "2025-09-10", "Shipped", 0),
        ("O3", "B", "2025-06-30", "Delivered", 0),
        ("O4", "B", "2025-11-01", "Delivered", 0),
        ("O5", "C", "2025-12-01", "Shipped", 0),
        ("O6", "D", "2025-12-01", "Shipped", 0),
        ("O7", "A", "2025-09-10", "Shipped", 0),
        ("O8", None, "2024-12-24", "Delivered", 0),
        ("O9", "C", None, "Delivered", 0),
        ("OX", "nobody", "2025-07-01", "Cancelled", 0),
    ],
    "order_items": [
        ("I01", "O1", "P1", 1, 10.10, 0.05),
        ("I02", "O1", "P2", 1, 10.10, 0.05),
        ("I03", "O2", "P1", 1, 20, 0),
        ("I04", "O2", "P2", 1, 20, 0),
        ("I05", "O3", "P1", 2, 14.80, 0),
        ("I06", "O3", "P2", 1, 29.60, 0),
        ("I07", "O3", "P3", None, 9, 0),
        ("I08", "O4", "P4", 1, 5, 0),
        ("I09", "O5", "P1", 1, 100, 0),
        ("I10", "O6", "P3", None, 9, 0),
        ("I11", "O8", "P1", 1, 50, 0),
        ("I12", "OX", "P2", 1, 20, 0),
    ],
    "saved_filters": [
        (1, None, None, None, None),
        (2, None, None, [], None),
        (3, "2025-12-31", "2025-01-01", None, None),
        (4, "2025-06-30", "2025-06-30", ["Lakes", None, "Lakes"], None),
    ],
    "export_lines": [
        (9, "orders", "a.csv", 1, "O1,,,,"),
        (8, "orders", "a.csv", 2, "O1,C1,,,"),
        (7, "orders", "b.csv", 2, '"O1","C1",,,""'),
        (6, "orders", "b.csv", 3, "O2,,no date,,"),
        (5, "orders", "b.csv", 4, "O2,,,,"),
        (4, "orders", "b.csv", 5, "O2,,"),
        (3, "orders", "b.csv", 6, ",,,,"),
        (2, "orders", "b.csv", 7, ",,,,"),
    ],
    "order_feed": [
        make_event(5, "O1", "Delivered", 3),
        make_event(4, "O1", "Shipped", 3),
        make_event(3, "O1", "Processing", 2, delay=99),
        make_event(2, "O1", None, 1),
        *[make_event(1, "O1", "Processing", 0)] * 2,
    ],
}

MIDNIGHT = datetime(2026, 3, 1)
THREE = datetime(2026, 3, 1, 3)

# Recency, frequency and monetary values (RFM scores): A 113, 2, 59.19 (1, 3, 2); B 61, 2, 64.20 (2, 4, 3);
# C 31, 1, 100 (3, 1, 4); D 31, 1, null (4, 2, 1). The dashboard filter matches O1, O2 and O3.
EXPECTED = {
    "rfm_segment_summary": [
        ("Potential Loyalist", 2, 46, 1.5, 82.1),
        ("At Risk", 1, 113, 2, 59.2),
        ("Recent", 1, 31, 1, None),
    ],
    "rfm_segment_migration": [
        ("Needs Attention", "At Risk", 1, 50),
        ("Needs Attention", "Potential Loyalist", 1, 50),
        ("New", "Potential Loyalist", 1, 50),
        ("New", "Recent", 1, 50),
    ],
    "cohort_matrix": [("2025-09", 100, None, 100, *[None] * 9)],
    "signup_cohort_conversion": [
        ("2025-09", 0, 2, 1, 1, 50),
        ("2025-09", 1, 2, 0, 1, 0),
        ("2025-09", 2, 2, 1, 2, 50),
        ("2025-09", 3, 2, 0, 2, 0),
        ("2025-11", 0, 1, 0, 0, 0),
        ("2025-11", 1, 1, 1, 1, 100),
    ],
    "first_order_cohort_value": [
        ("2025-06", 0, 2, 2, 78.39, 39.20),
        ("2025-06", 3, 2, 1, 40, 59.20),
        ("2025-06", 5, 2, 1, 5, 61.70),
        ("2025-12", 0, 2, 2, 100, 50),
    ],
    "monthly_buyer_movement": [
        ("2025-06", 2, 2, 0, 0, 0, 0),
        ("2025-07", 0, 0, 0, 0, 2, 0),
        ("2025-08", 0, 0, 0, 0, 0, 0),
        ("2025-09", 1, 0, 0, 1, 0, 50),
        ("2025-10", 0, 0, 0, 0, 1, 50),
        ("2025-11", 1, 0, 0, 1, 0, 100),
        ("2025-12", 2, 2, 0, 0, 1, 50),
    ],
    "purchase_gaps": [("A", 2, 72, 72, 113, True), ("B", 2, 124, 124, 61, False)],
    "second_order_survival": [(31, 4, 0, 2, 1), (72, 2, 1, 0, 0.5), (124, 1, 1, 0, 0)],
    "saved_filter_kpis": [
        (1, False, 218.40, 4, 54.60, 3),
        (2, True, None, None, None, None),
        (3, False, 0, 0, 0, 0),
        (4, False, 59.20, 1, 59.20, 1),
    ],
    "slice_monthly_trend": [("2025-06", 78.40, 2), ("2025-09", 40, 1)],
    "slice_top_products": [
        ("Lamp", "Gadgets", 59.20),
        ("Lamp", "Homeware", 59.20),
        (None, "Wardrobe", None),
    ],
    "slice_revenue_by_region": [("Coast", 59.20, 2), ("Lakes", 59.20, 1)],
    "slice_revenue_by_category": [
        ("Gadgets", 59.20, 4, 3),
        ("Homeware", 59.20, 3, 3),
        ("Wardrobe", None, None, 1),
    ],
    "slice_rfm_distribution": [("Needs Attention", 2)],
    "follow_up_schedule": [
        ("A", 30, date(2025, 10, 10), False, True),
        ("A", 60, date(2025, 11, 9), False, True),
        ("A", 90, date(2025, 12, 9), False, True),
        ("B", 30, date(2025, 10, 30), False, False),
        ("B", 60, date(2025, 11, 29), False, True),
        ("B", 90, date(2025, 12, 29), False, True),
        ("C", 30, date(2025, 12, 15), False, True),
        ("C", 60, date(2025, 12, 31), True, True),
        ("C", 90, date(2025, 12, 31), True, True),
    ],
    "holiday_revenue_share": [
        (2024, "Gadgets", 50, 50, 100, None),
        (2025, "Gadgets", 159.20, 100, 62.81, 100),
        (2025, "Homeware", 59.20, 0, 0, None),
        (2025, "Wardrobe", 0, 0, None, None),
        (2025, None, 5, 5, 100, None),
    ],
    "product_pair_lift": [("P1", "P2", 3, 5, 3, 0.6, 1, 1.4)],
    "duplicate_keys": [("orders", "O1", 2, 1, 7), ("orders", "O2", 2, 2, 5)],
    "order_status_history": [
        ("O1", 1, "Processing", MIDNIGHT, THREE),
        ("O1", 2, "Shipped", THREE, THREE),
        ("O1", 3, "Delivered", THREE, None),
    ],
    "enforce_strict_schema": [
        ("customers", "D", "null_value", "name"),
        ("products", "P3", "null_value", "name"),
        ("products", "P4", "null_value", "category"),
        ("orders", "O6", "rejected_parent", "customer_id"),
        ("orders", "O8", "null_value", "customer_id"),
        ("orders", "O9", "null_value", "order_date"),
        ("orders", "OX", "unknown_parent", "customer_id"),
        ("order_items", "I07", "null_value", "quantity"),
        ("order_items", "I08", "rejected_parent", "product_id"),
        ("order_items", "I10", "null_value", "quantity"),
        ("order_items", "I11", "rejected_parent", "order_id"),
        ("order_items", "I12", "rejected_parent", "order_id"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    store_dir = write_store(tmp_path_factory.mktemp("worked"), **STORE)
    return lambda query: named_queries()[query](spark, store_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(run, query):
    is_ordered = query.startswith("slice_") or query == "rfm_segment_summary"
    assert_rows_equal(run(query), EXPECTED[query], ordered=is_ordered)


def test_rolling_active_buyers_uses_exact_30_and_90_day_windows(run):
    actual = {
        f"{day:%m-%d}": tuple(counts)
        for day, *counts in to_tuples(run("rolling_active_buyers"))
    }
    expected = {
        "06-30": (2, 2, 2),
        "07-29": (0, 2, 2),
        "07-30": (0, 0, 2),
        "09-10": (1, 1, 2),
    }
    expected |= {
        "09-27": (0, 1, 2),
        "09-28": (0, 1, 1),
        "11-30": (0, 1, 2),
        "12-01": (2, 2, 4),
    }
    assert len(actual) == 155 and expected.items() <= actual.items()


def test_sales_cube_counts_distinct_orders_and_buyers_at_each_level(run):
    cube_rows = to_tuples(run("sales_cube"))
    assert len(cube_rows) == 32
    assert set(cube_rows) >= {
        (None, None, None, 218.40, 8, 4, 3),
        (None, "Coast", None, 159.20, 5, 3, 2),
        (None, None, "Wardrobe", 0, 0, 1, 1),
        ("2025-06", None, "Gadgets", 39.20, 3, 2, 2),
        ("2025-06", "Coast", "Gadgets", 9.60, 1, 1, 1),
    }


def test_win_back_audience_deduplicates_emails_and_excludes_missing_ones(spark):
    lapsed_emails = {
        "W1": " Jo@Example.com",
        "W2": "jo@example.com",
        "W3": None,
        "W4": "none@shop.example",
    }
    recent_emails = dict.fromkeys(["X1", "X2", "X3", "X4"], "x@example.com")
    orders = [
        (f"{key}{suffix}", key, "2025-01-01", "Shipped", 0)
        for key in lapsed_emails
        for suffix in "ab"
    ]
    orders += [(key, key, "2025-12-01", "Shipped", 0) for key in recent_emails]
    shop = make_shop(
        spark,
        customers=[
            (key, "", email, None, "", "")
            for key, email in (lapsed_emails | recent_emails).items()
        ],
        orders=orders,
        order_items=[
            (key, key, "P", 1, 99 if key in recent_emails else 1, 0)
            for key, *_ in orders
        ],
    )
    audience_df = campaigns.win_back_audience(shop, date(2026, 1, 1))
    assert_rows_equal(audience_df, [("jo@example.com", "W1", "At Risk", 365, 2)])


def test_revenue_change_splits_into_volume_price_assortment_and_discount(spark):
    orders = [
        (f"O{month}", "C", f"2025-0{month}-09", "Shipped", 0) for month in (1, 2, 4)
    ]
    lines = [("O1", None, 1, 4, 0), ("O1", None, 2, 3, 0), ("O1", "stopped", 1, 7, 0)]
    lines += [
        ("O2", None, 5, 4, 0.1),
        ("O2", "new", 1, 2, 0),
        ("O2", "new", None, 2, 0),
    ]
    lines += [("O4", None, 1, 4, 0)]
    shop = make_shop(
        spark,
        orders=orders,
        order_items=[(f"I{n}", *line) for n, line in enumerate(lines)],
    )
    expected = [
        ("2025-02", 3, 6.67, 3.33, -5, -2),
        ("2025-03", -20, 0, 0, -22, 2),
        ("2025-04", 4, 0, 0, 4, 0),
    ]
    assert_rows_equal(changes.revenue_change_drivers(shop), expected)


def test_product_labels_use_full_unicode_title_case(spark):
    expected_labels = {
        "ßETA x": "Sseta Glas",
        "ǆeM": "ǅem Glas",
        " ﬁNE": "Fine Glas",
        " ": None,
    }
    shop = make_shop(
        spark, products=[(name, name, "", "Glass", 1, 1) for name in expected_labels]
    )
    assert_rows_equal(cleanup.product_labels(shop), expected_labels.items())
