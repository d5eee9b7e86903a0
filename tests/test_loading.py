"""Tests for CSV reading, validation, loading and export. The invalid records are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_rows_equal, to_tuples
from tests.counters import counted
from tests.stores import (
    EDGE_CASE_TEXTS,
    GOLDEN_TABLES,
    TABLES_WITH_DUPLICATES,
    csv_text,
    make_df,
    make_shop,
    write_files,
    write_store,
)
from tillwise import read_shop
from tillwise.cli import main
from tillwise.model import SCHEMAS
from tillwise.plans import exports, layout, load
from tillwise.queries.campaigns import win_back_audience
from tillwise.reports import quality
from tillwise.sources import csv_files, csv_records
from tillwise.sources.csv_headers import CsvHeaderIndex
from tillwise.sources.tables import TableFolder, WriteError

EXPECTED_REJECT_REASONS = {
    ("orders", "O1,C1,2024-02-29,Shipped,-0.5"): None,
    ("orders", '"O2","a ""b"", c\\",,"",0000000000009999999999.99'): None,
    ("orders", "O3,C1,2025-02-29,Shipped,1"): "bad_value",
    ("orders", "O3,,,,"): None,
    ("orders", '"O1",,,,'): "repeated_key",
    ("orders", "O1 ,,,,"): None,
    ("orders", "O4,C1,2025-1-01,,"): "bad_value",
    ("orders", "O5,,,,1.005"): "bad_value",
    ("orders", 'O6,,,,"12,50"'): "bad_value",
    ("orders", "O7,,,,10000000000"): "bad_value",
    ("orders", "O8,,,, 1"): "bad_value",
    ("orders", '"",,not a date,,'): "missing_key",
    ("orders", ",,,"): "malformed",
    ("orders", "O9,,,,,"): "malformed",
    ("orders", 'O9,"open,,,'): "malformed",
    ("orders", 'O9,"a"b,,,'): "malformed",
    ("orders", 'O9,a"b,,,'): "malformed",
    ("orders", " "): "malformed",
    ("orders", 'O10,"' + 'long ""text"" ' * 20_000 + '",,,'): None,
    ("order_items", "O1,O1,P1,-2147483648,1,9.9999"): None,
    ("order_items", "I2,O1,P1,2147483648,1,0"): "bad_value",
    ("order_items", "I3,O1,P1,1.0,1,0"): "bad_value",
    ("order_items", "I4,O1,P1,1,1,10"): "bad_value",
}

EXPORT_FILES = {
    "customers.csv": "\ufeff"
    + csv_text("customers", 'C1," Al, ""Bo"" ",,2024-01-05,West,'),
    "products/part-0.csv": "id,name\nP1,Lamp,,,9.90,5\n",
    "orders-2.csv": csv_text("orders", "O1,C1,2024-03-02,Shipped,2", "O2,C9,,,"),
    "orders-1.csv": csv_text("orders", "", "bad", "O1,C1,2024-03-01,,1").replace(
        "\n", "\r\n"
    ),
    "notes.txt": "not a table",
}


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(tmp_path / "export", EXPORT_FILES)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def test_validation_assigns_first_matching_reject_reason(spark):
    lines = [
        (n, table, "f.csv", n + 2, text)
        for n, (table, text) in enumerate(EXPECTED_REJECT_REASONS)
    ]
    validated_df = csv_records.validate_records(make_df(spark, "export_lines", lines))
    actual = to_tuples(validated_df.select("table_name", "line_text", "reason"))
    assert {
        (table, text): reason for table, text, reason in actual
    } == EXPECTED_REJECT_REASONS


def test_line_numbers_are_preserved_across_input_splits(configured, tmp_path):
    session = configured({"spark.sql.files.maxPartitionBytes": "700"})
    text = csv_text("orders", *(f"{n},,,," for n in range(2, 500)))
    source_dir = write_files(tmp_path, {"a/orders.csv": text, "b/orders.csv": text})
    lines_df = csv_files.read_checked_lines(session, source_dir).select(
        "line_no", "record_key"
    )
    assert_rows_equal(
        lines_df, [(1, "order_id"), *((n, str(n)) for n in range(2, 500))] * 2
    )


def test_restore_export_preserves_line_order_across_part_files(scattered, tmp_path):
    lines = [(-n, "orders", "a/b é.csv", n, f"line {n}") for n in range(1, 300)]
    archived_df = make_df(scattered, "export_lines", lines).repartition(3)
    csv_files.restore_export(archived_df, str(tmp_path / "files"))
    assert len(list(tmp_path.rglob("part-*"))) > 1
    restored_df = csv_files.read_checked_lines(scattered, str(tmp_path / "files"))
    assert_rows_equal(
        restored_df.select(archived_df.columns[1:]), [line[1:] for line in lines]
    )


def test_load_overwrites_store_and_reports_rejected_input(
    spark, golden, source, store, caplog
):
    load.load_tables(golden, store)
    expected_summary = [
        ("customers", 1, 0, 1, 2, 0),
        ("products", 1, 0, 1, 2, 9.9),
        ("orders", 4, 2, 2, 4, 1),
        ("order_items", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(load.load_csv_export(spark, source, store), expected_summary)
    shop = read_shop(spark, store, verify=True)
    catalog = TableFolder(spark, store)
    assert_rows_equal(
        shop.customers, [("C1", ' Al, "Bo" ', None, date(2024, 1, 5), "West", None)]
    )
    assert_rows_equal(
        shop.orders,
        [("O1", "C1", date(2024, 3, 1), None, 1), ("O2", "C9", *[None] * 3)],
    )
    expected_quarantine = [
        ("orders", "orders-1.csv", 3, "bad", "malformed"),
        ("orders", "orders-2.csv", 2, "O1,C1,2024-03-02,Shipped,2", "repeated_key"),
    ]
    assert_rows_equal(catalog.read("quarantine").drop("line_id"), expected_quarantine)
    header_faults_df = catalog.read("header_faults").drop("declared")
    assert_rows_equal(header_faults_df, [("products", "part-0.csv", "id,name")])
    assert_rows_equal(catalog.read("skipped_files"), [("export", "notes.txt", 1)])
    assert "part-0.csv" in caplog.text and "notes.txt" in caplog.text


@pytest.mark.parametrize(
    "job", [load.load_csv_export, load.append_csv_export, load.load_csv_by_header]
)
def test_load_without_recognized_files_leaves_store_unchanged(
    spark, golden, store, tmp_path, job
):
    load.load_tables(golden, store)
    source = write_files(
        tmp_path / "odd", {"Products.csv": csv_text("products", "P1,,,,,")}
    )
    with pytest.raises(load.LoadRefused, match="Products.csv"):
        job(spark, source, store)
    assert_rows_equal(read_shop(spark, store).products, to_tuples(golden.products))


def test_append_accumulates_quarantined_records_without_duplicates(
    spark, store, tmp_path
):
    source_a, source_b = (
        write_files(
            tmp_path / key,
            {"orders.csv": csv_text("orders", f"{key},,,,", f"bad {key}")},
        )
        for key in ("A", "B")
    )
    for source in (source_a, source_b, source_a):
        load.append_csv_export(spark, source, store)
    quarantine_df = TableFolder(spark, store).read("quarantine")
    assert_rows_equal(quarantine_df.select("line_text"), [("bad A",), ("bad B",)])


def test_load_by_header_maps_columns_per_file(spark, store, tmp_path):
    files = {
        "products [1].csv": '\ufeffCOST,"Price",product_id,name\r\n5,9,P1,"two\nlines"\r\n',
        "products-2.csv": "product_id,price\nP2,1\n\nP3,1%\nP4\nP5,1,2\nP1,3\n",
        "products-3.csv": 'product_id,note\nP6,"a\nb"\nP7,\n',
        "products-4.csv": "product_id,name,NAME\nP8,a,b\n",
        "orders.csv": "status\n",
        "notes.txt": "hello\nthere\n",
    }
    main(["load", write_files(tmp_path / "a folder", files), store, "--by-header"])
    catalog = TableFolder(spark, store)
    expected_products = [
        ("P1", "two\nlines", None, None, 9, 5),
        ("P2", None, None, None, 1, None),
    ]
    assert_rows_equal(catalog.read("products"), expected_products)
    reasons = ["bad_value", "malformed", "malformed", "repeated_key"]
    assert_rows_equal(
        catalog.read("quarantine").select("line_no", "reason"), enumerate(reasons, 3)
    )
    rejected_counts = {
        "unknown_column": 2,
        "repeated_column": 1,
        "no_key_column": 0,
        "unknown_table": 1,
    }
    assert_rows_equal(
        catalog.read("refused_files").select("reason", "records"),
        rejected_counts.items(),
    )


def test_reordered_records_use_minimal_quoting_unless_quarantined(
    spark, store, tmp_path
):
    files = {"products.csv": '\nname,product_id\nplain,P1\n"a, ""b""",P2\nagain,P1\n'}
    source = write_files(tmp_path / "csv", files)
    records_df = csv_records.filter_data_records(
        CsvHeaderIndex(spark, source).checked_lines()
    )
    expected_lines = ["P1,plain,,,,", 'P2,"a, ""b""",,,,', "P1,again,,,,"]
    assert_rows_equal(records_df.select("line_text"), zip(expected_lines))
    load.load_csv_by_header(spark, source, store)
    quarantine_df = TableFolder(spark, store).read("quarantine")
    assert_rows_equal(
        quarantine_df.select("line_text"), [('"P1","again","","","",""',)]
    )


def test_load_by_header_does_not_rescan_for_each_statistic(spark, store, tmp_path):
    records = [f"I{n},O{n},P1,1,2,0" for n in range(2000)]
    source = write_files(
        tmp_path / "csv", {"order_items.csv": csv_text("order_items", *records)}
    )
    with counted(spark) as metrics:
        profile_df = load.load_csv_by_header(spark, source, store)
    assert 0 < metrics["rows_read"] < 6.5 * len(records)
    with counted(spark) as metrics:
        profile_df.collect()
    # One scan for each of the three ID columns, plus one for all numeric columns and their totals.
    assert metrics["rows_read"] == 4 * len(records)


def test_column_profile_handles_duplicate_keys_nulls_and_empty_strings(spark):
    blank_rows = [("", "", None, None, "", "West")]
    shop = make_shop(
        spark,
        **TABLES_WITH_DUPLICATES
        | {
            "customers": TABLES_WITH_DUPLICATES["customers"] + blank_rows,
            "products": [],
        },
    )
    expected = []
    for table, df in shop.tables().items():
        for column, values in df.toArrow().to_pydict().items():
            non_null = [value for value in values if value is not None]
            char_count = (
                sum(map(len, non_null)) if dict(df.dtypes)[column] == "string" else None
            )
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(set(non_null)),
                    char_count,
                )
            )
    assert_rows_equal(quality.column_profile(shop), expected)
    for table, column, total in quality.column_totals(shop).collect():
        assert total == sum(
            filter(None, shop.tables()[table].toArrow()[column].to_pylist())
        )


def test_record_counts_include_tables_with_all_records_rejected(
    scattered, store, tmp_path
):
    files = {
        "customers.csv": "customer_id\n",
        "products.csv": "product_id,price\n,1\nP1,cheap\n",
        "orders.csv": "order_id\nO1\nO1\nO2\n",
        "order_items.csv": "order_item_id\nI1\n",
    }
    load.load_csv_by_header(scattered, write_files(tmp_path / "csv", files), store)
    catalog = TableFolder(scattered, store)
    expected_counts = [
        ("products", 2, 2, 0),
        ("orders", 3, 1, 0),
        ("order_items", 1, 0, 0),
    ]
    assert_rows_equal(catalog.read("record_counts"), expected_counts)
    reasons = [
        ("products", "missing_key"),
        ("products", "bad_value"),
        ("orders", "repeated_key"),
    ]
    assert_rows_equal(
        catalog.read("quarantine").select("table_name", "reason"), reasons
    )


def test_quarantine_write_failure_leaves_store_unchanged(
    spark, golden, source, store, monkeypatch
):
    load.load_tables(golden, store)
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("string").alias("reason")
    )
    monkeypatch.setattr(csv_records, "quarantined", lambda records: failing_df)
    with pytest.raises(WriteError, match="quarantine"):
        load.load_csv_export(spark, source, store)
    assert_rows_equal(read_shop(spark, store).orders, to_tuples(golden.orders))


def test_strict_load_with_duplicate_key_leaves_store_unchanged(
    spark, golden, source, store
):
    load.load_tables(golden, store)
    with pytest.raises(load.LoadRefused, match="orders 'O1'"):
        load.load_csv_export(spark, source, store, strict=True)
    assert_rows_equal(read_shop(spark, store).orders, to_tuples(golden.orders))


def test_append_creates_missing_tables_and_is_idempotent(spark, source, store):
    first_run, second_run = (
        to_tuples(load.append_csv_export(spark, source, store)) for _ in range(2)
    )
    row_counts = {"customers": 1, "products": 1, "orders": 2, "order_items": 0}
    assert set(first_run) == {(table, 0, n, 0, n) for table, n in row_counts.items()}
    assert set(second_run) == {(table, n, 0, n, n) for table, n in row_counts.items()}


def test_load_tables_enforces_unique_keys_in_every_mode(spark, golden, store):
    incoming_shop = make_shop(spark, orders=[("O99", None, None, None, None)])
    with pytest.raises(load.LoadRefused, match="O01"):
        load.load_tables(
            make_shop(spark, orders=GOLDEN_TABLES["orders"][:1] * 2), store
        )
    assert ("orders", 11) in to_tuples(load.load_tables(golden, store, "create"))
    assert ("orders", 11) in to_tuples(load.load_tables(incoming_shop, store, "create"))
    assert ("orders", 12) in to_tuples(load.load_tables(incoming_shop, store, "append"))
    with pytest.raises(load.LoadRefused, match="O99"):
        load.load_tables(incoming_shop, store, "append")


def test_clustered_store_rejects_appends(spark, golden, source, store):
    layout.write_clustered(golden, store)
    with pytest.raises(load.LoadRefused, match="clustered"):
        load.append_csv_export(spark, source, store)


def test_plain_file_store_rejects_loads_that_would_shadow_existing_rows(
    spark, source, tmp_path
):
    plain_store = write_store(tmp_path / "plain", **GOLDEN_TABLES)
    with pytest.raises(load.LoadRefused, match="plain files"):
        load.append_csv_export(spark, source, plain_store)
    with pytest.raises(load.LoadRefused, match="plain files"):
        load.load_tables(make_shop(spark), plain_store, "create")
    assert read_shop(spark, plain_store).orders.count() == len(GOLDEN_TABLES["orders"])


def test_csv_export_round_trips_edge_case_strings(spark, golden, store):
    customers = [
        (f"{x}{n}", x, x, None, None, x) for n, x in enumerate(EDGE_CASE_TEXTS)
    ]
    exports.export_tables_csv(golden, store)
    edge_case_shop = make_shop(spark, **GOLDEN_TABLES | {"customers": customers})
    exported_shop = exports.export_tables_csv(edge_case_shop, store)
    assert_rows_equal(
        exported_shop.customers, [[value or None for value in row] for row in customers]
    )
    assert_rows_equal(exported_shop.order_items, GOLDEN_TABLES["order_items"])

    def read_orders_csv(subdir: str):
        return spark.read.csv(f"{store}/{subdir}", SCHEMAS["orders"], header=True)

    assert_rows_equal(read_orders_csv("preview_orders"), to_tuples(golden.orders)[:5])
    assert_rows_equal(read_orders_csv("orders"), to_tuples(golden.orders))
    assert len(TableFolder(spark, store).superseded()) == 1


def test_win_back_audience_export_is_idempotent(spark, sample_store, store):
    for _ in range(2):
        audience_df = win_back_audience(spark, sample_store, store)
    written_df = spark.read.csv(f"{store}/win_back_audience", header=True)
    assert_rows_equal(
        written_df.select("email", "rfm_segment"),
        to_tuples(audience_df.select("email", "rfm_segment")),
    )


@pytest.mark.parametrize("options", [[], ["--trusted"]])
def test_load_ignores_superseded_export(spark, golden, store, tmp_path, options):
    export_dir = str(tmp_path / "csv")
    orders = [("O01", "C9", date(2025, 5, 5), "Returned", 1)]
    exports.export_tables_csv(golden, export_dir)
    exports.export_tables_csv(make_shop(spark, orders=orders), export_dir)
    main(["load", export_dir, store, *options])
    assert_rows_equal(read_shop(spark, store).orders, orders)


def test_trusted_csv_read_fails_on_malformed_record(spark, tmp_path):
    files = {f"{table}.csv": csv_text(table) for table in SCHEMAS}
    files["products.csv"] = csv_text("products", 'P1,"two\nlines",,,1,2')
    files["orders.csv"] = csv_text("orders", "O1,C1,not-a-date,Shipped,0")
    shop = csv_files.read_csv_tables(spark, write_files(tmp_path, files))
    assert_rows_equal(shop.products, [("P1", "two\nlines", None, None, 1, 2)])
    with pytest.raises(Exception, match="orders.csv"):
        shop.orders.collect()
