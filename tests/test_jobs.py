"""Tests for batch job outputs, result caching and recovery after a failure."""

import re
import shutil
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples
from tests.counters import counted
from tests.stores import (
    GOLDEN_TABLES,
    TABLES_WITH_DUPLICATES,
    make_arrow_table,
    make_high_volume_tables,
    csv_text,
    make_event,
    make_df,
    write_files,
    write_store,
)
from tillwise import SalesFilter, read_shop
from tillwise.cli import main
from tillwise.functions.money import cast_decimals_to_double
from tillwise.plans import (
    analysis,
    dashboard,
    export_to_reports,
    layout,
    load,
    sql_reports,
    upsert,
)
from tillwise.plans.strict import enforce_strict_schema
from tillwise.queries import jobs
from tillwise.sources.store import SchemaError, read_order_feed
from tillwise.sources.tables import TableFolder

AS_OF = date(2026, 1, 1)

EXPORT_FILES = {
    "orders.csv": csv_text("orders", "O1,C1,2024-03-02,Shipped,2"),
    "order_items.csv": csv_text("order_items", "I1,O1,P1,2,10,0.5"),
}

REPEAT_REPORTS = (
    "repeat_purchase_rate",
    "repeat_buyer_split",
    "order_frequency_distribution",
)


def test_analysis_reports_match_reference_sql(spark, awkward_store, tmp_path):
    analysis.run_analysis(spark, awkward_store, str(tmp_path), AS_OF)
    reports = TableFolder(spark, str(tmp_path))
    assert len(reports.names) == 13
    for name in reports.names:
        assert_matches_sql(
            cast_decimals_to_double(reports.read(name)), name, awkward_store
        )
    totals = to_tuples(reports.read("rfm_segments").select("rfm_total"))
    assert totals == sorted(totals, reverse=True)


def test_repeat_purchase_reports_share_one_orders_scan(spark, tmp_path):
    tables = make_high_volume_tables(orders=3000) | {
        "order_items": make_high_volume_tables(orders=6)["order_items"]
    }
    store = write_store(tmp_path / "store", **tables)
    with counted(spark) as metrics:
        analysis.run_analysis(spark, store, str(tmp_path / "reports"), AS_OF)
    # The other scans are for order totals, products, categories and cohorts.
    assert 0 < metrics["rows_read"] < 5.5 * len(tables["orders"])


@pytest.mark.parametrize(
    "tables", [TABLES_WITH_DUPLICATES, {}], ids=["repeating", "empty"]
)
def test_repeat_purchase_reports_handle_duplicates_nulls_and_empty_tables(
    spark, tmp_path, tables
):
    store = write_store(tmp_path / "store", **tables)
    reports = TableFolder(spark, str(tmp_path / "reports"))
    analysis.publish_reports(read_shop(spark, store), reports, AS_OF, REPEAT_REPORTS)
    for name in REPEAT_REPORTS:
        assert_matches_sql(cast_decimals_to_double(reports.read(name)), name, store)


def test_analysis_raises_schema_error_on_missing_column(spark, tmp_path):
    store = write_store(tmp_path / "store", **GOLDEN_TABLES)
    orders = make_arrow_table("orders", GOLDEN_TABLES["orders"]).drop_columns("status")
    pq.write_table(orders, f"{store}/shop_orders.parquet")
    with pytest.raises(SchemaError, match="orders.status"):
        analysis.run_analysis(spark, store, str(tmp_path / "reports"))


def test_core_sql_reports_match_reference_sql(spark, awkward_store, tmp_path):
    parameters = {"as_of": AS_OF, "top_n": 10}
    results = sql_reports.run_sql_reports(
        spark, awkward_store, sql_reports.CORE_REPORT_SQL, str(tmp_path), parameters
    )
    assert results.names == sorted(analysis.CORE_REPORTS)
    for name in results.names:
        assert_matches_sql(
            cast_decimals_to_double(results.read(name)), name, awkward_store
        )


def test_sql_console_binds_parameters_and_rejects_ddl_and_dml(spark, golden_store):
    console = sql_reports.SqlConsole(spark, golden_store)
    statement = "SELECT count(*) FROM customers WHERE region = :region; -- by region"
    assert to_tuples(console.query(statement, {"region": "West"})) == [(2,)]
    assert to_tuples(console.query(statement, {"region": "x' OR '1' = '1"})) == [(0,)]
    assert to_tuples(console.query("SELECT 'a; --b'")) == [("a; --b",)]
    for command in (
        "DROP VIEW orders",
        "WITH o AS (TABLE orders) INSERT INTO orders TABLE o",
    ):
        with pytest.raises(ParseException):
            console.query(command)
    assert not spark.catalog.tableExists("orders")


def test_sqlite_mode_supports_sqlite_date_functions(spark, golden_store):
    console = sql_reports.SqlConsole(spark, golden_store, sqlite=True)
    statement = """
        SELECT strftime('%Y-%m', order_date) AS month,
               strftime('day %j, %Y%m%d', max(order_date)) AS last_day,
               CAST(julianday('2024-03-01') - julianday(max(order_date)) AS INTEGER) AS days,
               strftime('%d', max(order_date)) - strftime('%d', min(order_date)) AS span,
               count(*) / sum(shipping_cost * 0) AS undefined
        FROM orders WHERE order_date < '2024-03-01'
        GROUP BY strftime('%Y-%m', order_date) ORDER BY month;
    """
    assert to_tuples(console.query(statement)) == [
        ("2024-01", "day 015, 20240115", 46, 5, None),
        ("2024-02", "day 060, 20240229", 1, 28, None),
    ]
    assert to_tuples(console.query("SELECT julianday('2000-01-01 12:00')")) == [
        (2451545,)
    ]
    with pytest.raises(Exception, match="Unsupported strftime layout %w"):
        console.query("SELECT strftime('%w', order_date) FROM orders").collect()
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize("column", ["no_such_column", "int(status)"])
def test_failed_sql_report_names_file_and_publishes_nothing(
    spark, golden_store, tmp_path, column
):
    statement = f"SELECT {column} FROM orders"
    sql_dir = write_files(
        tmp_path / "sql", {"fine.sql": "TABLE orders", "wrong.sql": statement}
    )
    with pytest.raises(sql_reports.ReportError, match="wrong.sql"):
        sql_reports.run_sql_reports(spark, golden_store, sql_dir, str(tmp_path / "out"))
    assert not TableFolder(spark, str(tmp_path / "out")).names


def test_dashboard_reuses_unexpired_result_for_same_filter(
    spark, golden_store, tmp_path
):
    def refresh(*regions: str, **options) -> TableFolder:
        sales_filter = SalesFilter(regions=regions)
        return dashboard.refresh_dashboard(
            spark, golden_store, str(tmp_path), sales_filter, **options
        )

    first_result = refresh("West", "East")
    assert_rows_equal(first_result.read("kpi"), [(459.50, 6, 76.58, 4)])
    filter_values_df = (
        first_result.read("selection").filter("dimension != 'category'").select("value")
    )
    assert_rows_equal(
        filter_values_df, zip(["2024-01-10", "2025-01-03", "East", "West"])
    )
    assert refresh("East", "West", "East").notes == first_result.notes
    assert refresh("East", "West", max_age=timedelta(0)).notes != first_result.notes
    assert_rows_equal(refresh("South").read("kpi"), [(170, 1, 170, 1)])


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "export", EXPORT_FILES)
    output = str(tmp_path / "run")

    def run_with_failing_reports_stage() -> None:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(export_to_reports, "publish_reports", None)
            export_to_reports.run_export_to_reports(spark, source, output)

    run_with_failing_reports_stage()
    assert export_to_reports.run_export_to_reports(spark, source, output) == ["reports"]
    assert export_to_reports.run_export_to_reports(spark, source, output) == []
    reports = TableFolder(spark, f"{output}/reports")
    assert reports.names == sorted(analysis.CORE_REPORTS)
    assert_rows_equal(
        reports.read("monthly_revenue_growth"), [("2024-03", 10, None, None)]
    )
    write_files(Path(source), {"orders-2.csv": csv_text("orders", "O2,,,,")})
    run_with_failing_reports_stage()
    assert ("orders", 2) in to_tuples(
        TableFolder(spark, f"{output}/checks").read("table_row_counts")
    )


def test_rerun_on_archived_export_writes_no_new_files(spark, awkward_store, tmp_path):
    jobs.export_to_reports_run(spark, awkward_store, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    rerun_df = jobs.export_to_reports_run(spark, awkward_store, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    assert_matches_sql(rerun_df, "export_to_reports_run", awkward_store)


def test_strict_schema_keeps_or_quarantines_each_row_exactly_once(
    spark, awkward_store, tmp_path
):
    shop = read_shop(spark, awkward_store)
    store = str(tmp_path)
    enforce_strict_schema(shop, store)
    catalog = TableFolder(spark, store)
    for name, df in shop.tables().items():
        quarantine_df = catalog.read(f"quarantine_{name}").drop("reason", "column_name")
        assert_rows_equal(catalog.read(name).union(quarantine_df), to_tuples(df))
    assert enforce_strict_schema(read_shop(spark, store), store).isEmpty()


def test_core_sql_reports_run_from_zipped_package(golden_store, tmp_path):
    archive = shutil.make_archive(
        str(tmp_path / "package"), "zip", Path(__file__).parents[1], "tillwise"
    )
    script = (
        f"import sys; sys.path.insert(0, {archive!r})\n"
        "import tillwise.cli; assert '.zip' in tillwise.__file__\n"
        f"tillwise.cli.main(['--master', 'local[2]', 'query', 'sql_report_run', {golden_store!r}])"
    )
    assert b"rfm_segments" in subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path
    )


def test_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_store, tmp_path
):
    store = str(tmp_path)
    feed_df = read_order_feed(spark, awkward_store)
    layout.write_clustered(read_shop(spark, awkward_store), store)
    for batch_df in (
        feed_df.filter("event_id >= 200"),
        feed_df.filter("event_id < 300"),
    ):
        upsert.upsert_orders(batch_df, store)
    merged_df = cast_decimals_to_double(upsert.read_merged_orders(spark, store))
    assert_matches_sql(merged_df, "upsert_orders_from_feed", awkward_store)
    paths_before = TableFolder(spark, store).folders("orders")
    upsert.upsert_orders(feed_df, store)
    assert TableFolder(spark, store).folders("orders") == paths_before


def months_rewritten(paths_before: list[str], paths_after: list[str]) -> set[str]:
    return {path.rpartition("=")[2] for path in set(paths_before) ^ set(paths_after)}


def test_order_date_change_moves_items_and_rewrites_only_affected_partitions(
    spark, golden, tmp_path
):
    store = str(tmp_path)
    layout.write_clustered(golden, store)
    paths_before = TableFolder(spark, store).folders("order_items")
    event = make_event(
        1, "O01", "Shipped", 0, day="2024-04-09", lines=[("N1", "SKU1", 1, 5, 0), None]
    )
    upsert.upsert_orders(make_df(spark, "order_feed", [event]), store)
    paths_after = TableFolder(spark, store).folders("order_items")
    assert months_rewritten(paths_before, paths_after) == {"2024-01", "2024-04"}
    items_df = read_shop(spark, store).order_items.filter("order_id = 'O01'")
    assert_rows_equal(items_df, [("N1", "O01", "SKU1", 1, 5, 0, "2024-04")])


def test_full_reload_resets_applied_event_state(spark, golden, tmp_path):
    store = str(tmp_path)
    events_df = make_df(spark, "order_feed", [make_event(1, "O01", "Returned", 0)])
    for _ in range(2):
        load.load_tables(golden, store)
        layout.write_clustered(read_shop(spark, store), store)
        upsert.upsert_orders(events_df, store)
    order_df = read_shop(spark, store).orders.filter("order_id = 'O01'")
    assert to_tuples(order_df.select("status")) == [("Returned",)]


def test_incremental_refresh_handles_order_moving_between_months(
    spark, golden, tmp_path
):
    output = str(tmp_path)
    line_items = [("N1", "SKU1", 1, 5, 0)]
    events = [
        make_event(1, "O08", "Shipped", 0, day="2025-06-01", lines=line_items),
        make_event(2, "O08", "Shipped", 1, day="2024-02-01", lines=line_items),
    ]
    upsert.write_monthly_revenue(golden, output)
    paths_before = TableFolder(spark, output).folders("monthly_revenue")
    for received_events in (events[:1], events, events):
        upsert.refresh_changed_months(
            golden, make_df(spark, "order_feed", received_events), output
        )
    catalog = TableFolder(spark, output)
    assert months_rewritten(paths_before, catalog.folders("monthly_revenue")) == {
        "2024-02",
        "2025-01",
    }
    expected = {
        "2024-01": 199.19,
        "2024-02": 135,
        "2024-03": 0,
        "2024-04": 200.30,
        "2024-05": 0,
    }
    assert_rows_equal(catalog.read("monthly_revenue"), expected.items())


def test_cli_loads_and_queries_store(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    output = str(tmp_path / "saved")
    main(["load", write_files(tmp_path / "export", EXPORT_FILES), store, "--strict"])
    main(["query", "monthly_revenue_growth", store, "--save", output])
    capsys.readouterr()
    main(["show", output, "monthly_revenue_growth"])
    assert "2024-03" in capsys.readouterr().out
    main(
        [
            "sql",
            store,
            "SELECT quantity * :factor FROM order_items",
            "--param",
            "factor=4321",
        ]
    )
    assert "8642" in capsys.readouterr().out
    source_with_duplicates = write_files(
        tmp_path / "export", {"orders-2.csv": EXPORT_FILES["orders.csv"]}
    )
    with pytest.raises(SystemExit, match="orders 'O1'"):
        main(["load", source_with_duplicates, store, "--strict"])
    with pytest.raises(SystemExit, match="takes no seed"):
        main(["query", "monthly_revenue_growth", store, "--seed", "1"])


def test_every_named_query_is_listed_and_documented(capsys):
    main(["list"])
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    names = [line.partition(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert "rfm_segments" in names
    assert [name for name in names if f"| `{name}` |" not in docs_text] == []


def test_cli_updates_and_exports_store(spark, golden_store, tmp_path, capsys):
    store, feed_dir, sink_dir, export_dir = (
        str(tmp_path / name) for name in ("store", "feed", "live", "csv")
    )
    make_df(spark, "order_feed", [make_event(1, "O08", "Returned", 0)]).write.parquet(
        feed_dir
    )
    main(["stream", "monthly-revenue", feed_dir, sink_dir, "--store", golden_store])
    assert TableFolder(spark, sink_dir).read("monthly_revenue").count() == 3
    main(["cluster", golden_store, store])
    main(["upsert", feed_dir, store])
    capsys.readouterr()
    main(
        [
            "dashboard",
            store,
            str(tmp_path / "page"),
            "--region",
            "West",
            "--start",
            "2024-02-01",
        ]
    )
    assert re.search(r"kpi\| +all\| *130.00\|", capsys.readouterr().out)
    main(["export", store, export_dir])
    assert f"orders {export_dir}/orders/" in capsys.readouterr().out
