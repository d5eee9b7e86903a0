"""Tests for materialized CTEs shared between the SQL reports of a run."""

from dataclasses import replace
from datetime import date

import pytest

from tests.comparing import assert_rows_equal, to_tuples
from tests.counters import counted
from tests.stores import (
    GOLDEN_TABLES,
    TABLES_WITH_DUPLICATES,
    make_high_volume_tables,
    write_files,
    write_store,
)
from tillwise import read_shop, scratch
from tillwise.plans import sql_reports
from tillwise.reports import products, revenue, rfm
from tillwise.sources.files import Location
from tillwise.sources.tables import TableFolder

AS_OF = date(2026, 1, 1)


def run_core_reports(spark, store_dir: str, output_dir) -> TableFolder:
    parameters = {"as_of": AS_OF, "top_n": 3}
    return sql_reports.run_sql_reports(
        spark, store_dir, sql_reports.CORE_REPORT_SQL, str(output_dir), parameters
    )


def test_core_reports_share_order_items_join(scattered, tmp_path):
    store_dir = write_store(tmp_path / "store", **make_high_volume_tables(orders=3000))
    with counted(scattered) as metrics:
        run_core_reports(scattered, store_dir, tmp_path / "out")
    assert 0 < metrics["rows_shuffled"] < 10.5 * 3000
    assert 0 < metrics["rows_read"] < 10.5 * 3000


def test_core_reports_match_dataframe_reports_on_duplicate_and_null_keys(
    scattered, tmp_path
):
    store_dir = write_store(tmp_path / "store", **TABLES_WITH_DUPLICATES)
    results = run_core_reports(scattered, store_dir, tmp_path / "out")
    shop = read_shop(scattered, store_dir)
    # A duplicated customer is ranked once but appears twice in the report.
    ranked_df = rfm.rfm_segments(
        replace(shop, customers=shop.customers.distinct()), AS_OF
    )
    for name, expected_df in {
        "monthly_revenue_growth": revenue.monthly_revenue_growth(shop),
        "revenue_by_region": revenue.revenue_by_region(shop),
        "revenue_by_category": revenue.revenue_by_category(shop),
        "top_products_by_revenue": products.top_products_by_revenue(shop, 3),
        "top_products_by_margin": products.top_products_by_margin(shop, 3),
        "rfm_segments": ranked_df.join(
            shop.customers.select("customer_id"), "customer_id"
        ),
    }.items():
        assert_rows_equal(results.read(name), to_tuples(expected_df))


def test_materialized_cte_is_shared_only_when_definitions_match(
    spark, golden_store, tmp_path
):
    def build_report_sql(status: str, separator: str = " ") -> str:
        return f"""
            -- old AS /* materialized */ (
            WITH chosen AS (SELECT * FROM orders WHERE status = {status}),{separator}
            sized AS /* materialized */ (SELECT count(order_id) AS n, ')' AS text FROM chosen -- )
            ) SELECT n, text, 'a AS /* materialized */ (' AS mark FROM sized;"""

    files = {
        "first.sql": build_report_sql(":status"),
        "again.sql": build_report_sql(":status", " -- it's the same\n"),
        "other.sql": build_report_sql("'Returned'"),
        "spaced.sql": build_report_sql("'Returned '"),
    }
    sql_dir = write_files(tmp_path / "sql", files)
    output_dir = str(tmp_path / "out")
    scratch_dir = Location(spark, scratch.get_application_folder(spark))
    entries_before = scratch_dir.children("*")
    with counted(spark) as metrics:
        results = sql_reports.run_sql_reports(
            spark, golden_store, sql_dir, output_dir, {"status": "Shipped"}
        )
    for name, expected_count in {
        "first": 2,
        "again": 2,
        "other": 1,
        "spaced": 0,
    }.items():
        assert_rows_equal(
            results.read(name), [(expected_count, ")", "a AS /* materialized */ (")]
        )
    assert metrics["rows_read"] <= 2 * len(GOLDEN_TABLES["orders"]) + len(files)
    assert scratch_dir.children("*") == entries_before


@pytest.mark.parametrize("column", ["no_such_column", "int(status)", "(status"])
def test_materialized_cte_error_includes_file_name(
    spark, golden_store, tmp_path, column
):
    statement = (
        f"WITH step AS /* materialized */ (SELECT {column} AS x FROM orders) TABLE step"
    )
    sql_dir = write_files(
        tmp_path / "sql", {"fine.sql": "TABLE orders", "wrong.sql": statement}
    )
    with pytest.raises(sql_reports.ReportError, match="wrong.sql"):
        sql_reports.run_sql_reports(spark, golden_store, sql_dir, str(tmp_path / "out"))
    assert not TableFolder(spark, str(tmp_path / "out")).names
