"""Command-line interface. See ``python -m tillwise --help``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries, scratch
from tillwise.model import ORDER_FEED_SCHEMA, SCHEMAS
from tillwise.plans import (
    analysis,
    dashboard,
    exports,
    layout,
    load,
    sql_reports,
    strict,
    upsert,
)
from tillwise.plans.export_to_reports import run_export_to_reports
from tillwise.reports.quality import table_row_counts
from tillwise.reports.slices import SalesFilter
from tillwise.session import build_session
from tillwise.sources.csv_files import read_csv_tables
from tillwise.sources.store import SchemaError, read_shop
from tillwise.sources.tables import TableFolder
from tillwise.streaming import archive, csv_ingest, fulfilment, ledger, shipments
from tillwise.streaming.runner import Pace

STREAMS = {
    "csv-ingest": csv_ingest.start_csv_ingest,
    "feed-archive": archive.start_feed_archive,
    "order-state": fulfilment.start_order_state,
    "unshipped-alerts": fulfilment.start_unshipped_alerts,
    "monthly-revenue": ledger.start_monthly_revenue,
    "buyer-measures": ledger.start_buyer_measures,
    "region-daily-kpis": shipments.start_region_daily_kpis,
    "trending-products": shipments.start_trending_products,
}

Arguments = argparse.Namespace


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``tillwise.queries`` functions that accept ``store_dir``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            is_defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and _accepts_parameter(function, "store_dir")
            ):
                queries_by_name[name] = function
    return queries_by_name


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_sales_filter(args: Arguments) -> SalesFilter | None:
    filter_values = (args.start, args.end, args.region, args.category)
    return SalesFilter(*filter_values) if any(filter_values) else None


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a store."""
    query = named_queries()[args.name]
    options = {
        "output_dir": args.output,
        "as_of": args.as_of,
        "seed": args.seed,
        "selection": _build_sales_filter(args),
    }
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := [
        name for name in query_kwargs if not _accepts_parameter(query, name)
    ]:
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    result_df = query(spark, args.store, **query_kwargs)
    return (
        TableFolder(spark, args.save).save(args.name, result_df)
        if args.save
        else result_df
    )


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a table that a job has published."""
    return TableFolder(spark, args.folder).read(args.table)


def _tables(spark: SparkSession, args: Arguments) -> None:
    """List each published table's data folders and the superseded folders that can be expired."""
    catalog = TableFolder(spark, args.folder)
    for table in catalog.names:
        print(table, *catalog.folders(table))
    for folder in catalog.superseded():
        print("(superseded)", folder)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of CSV files into a store."""
    if args.by_header and (args.trusted or args.append):
        raise SystemExit("--by-header replaces the store, and goes only with --strict")
    if args.trusted:
        mode = "append" if args.append else "replace"
        return load.load_tables(read_csv_tables(spark, args.source), args.store, mode)
    if args.append:
        return load.append_csv_export(spark, args.source, args.store)
    load_csv = load.load_csv_by_header if args.by_header else load.load_csv_export
    return load_csv(spark, args.source, args.store, strict=args.strict)


def _cluster(spark: SparkSession, args: Arguments) -> DataFrame:
    """Partition a store's orders and items by month, optionally bucketing by order ID."""
    shop = read_shop(spark, args.store)
    if args.buckets is None:
        return layout.summarize_month_partitions(
            layout.write_clustered(shop, args.output)
        )
    return layout.reconcile_month_partitions(
        layout.write_bucketed(shop, args.output, args.buckets)
    )


def _enforce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a store, dropping rows with nulls or foreign key violations."""
    return strict.enforce_strict_schema(read_shop(spark, args.store), args.output)


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert order changes from Parquet files into a clustered store."""
    upsert.upsert_orders(
        spark.read.schema(ORDER_FEED_SCHEMA).parquet(args.feed), args.store
    )
    return table_row_counts(read_shop(spark, args.store))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a store's tables as CSV files, and print their folders."""
    exports.export_tables_csv(read_shop(spark, args.store), args.folder)
    for table in SCHEMAS:
        print(table, f"{args.folder}/{table}/")
    _tables(spark, args)


def _analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all standard reports and show the key findings."""
    return analysis.run_analysis(spark, args.store, args.output, args.as_of)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the dashboard panels for a sales filter."""
    sales_filter = _build_sales_filter(args) or SalesFilter()
    panels = dashboard.refresh_dashboard(spark, args.store, args.output, sales_filter)
    return dashboard.union_panels(panels)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one SQL query on a store."""
    console = sql_reports.SqlConsole(spark, args.store, sqlite=args.sqlite)
    return console.query(args.statement, dict(args.param))


def _sql_reports(spark: SparkSession, args: Arguments) -> None:
    """Run a folder of SQL files on a store and write each result."""
    results = sql_reports.run_sql_reports(
        spark, args.store, args.sql, args.output, dict(args.param), sqlite=args.sqlite
    )
    print(*results.names, sep="\n")


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the load, validation and report stages on a CSV export, skipping completed stages."""
    stages = run_export_to_reports(spark, args.source, args.output, args.as_of)
    print("Ran:", ", ".join(stages) or "nothing")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job on a watched folder."""
    start_job, options = STREAMS[args.job], {}
    if _accepts_parameter(start_job, "shop"):
        if not args.store:
            raise SystemExit(f"{args.job} needs --store")
        options["shop"] = read_shop(spark, args.store)
    trigger = Pace(args.interval, args.max_batch_bytes)
    start_job(spark, args.source, args.output, trigger, **options).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Sales analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        choice_providers = {"name": named_queries, "job": lambda: STREAMS}
        for positional in positionals:
            choices = (
                choice_providers[positional]()
                if positional in choice_providers
                else None
            )
            command_parser.add_argument(
                positional, metavar=positional.upper(), choices=choices
            )
        return command_parser

    query_parser = add_command("query", _query, "name", "store")
    query_parser.add_argument(
        "--output", help="folder for the tables that the query writes"
    )
    query_parser.add_argument(
        "--save", help="folder in which to publish the result itself"
    )
    query_parser.add_argument("--seed", type=int)
    add_command("tables", _tables, "folder")
    add_command("show", _show, "folder", "table")
    load_parser = add_command("load", _load, "source", "store")
    load_parser.add_argument(
        "--trusted",
        action="store_true",
        help="allow line breaks in values; fail on any fault",
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--append", action="store_true", help="add to the tables")
    mode_group.add_argument(
        "--strict", action="store_true", help="refuse the load if a key repeats"
    )
    load_parser.add_argument(
        "--by-header", action="store_true", help="match columns by their names"
    )
    cluster_parser = add_command("cluster", _cluster, "store", "output")
    cluster_parser.add_argument(
        "--buckets", type=int, help="join orders and items without a shuffle"
    )
    add_command("enforce", _enforce, "store", "output")
    add_command("upsert", _upsert, "feed", "store")
    add_command("export", _export, "store", "folder")
    analyse_parser = add_command("analyse", _analyse, "store", "output")
    dashboard_parser = add_command("dashboard", _dashboard, "store", "output")
    sql_parser = add_command("sql", _sql, "store", "statement")
    sql_reports_parser = add_command(
        "sql-reports", _sql_reports, "store", "sql", "output"
    )
    run_parser = add_command("run", _run, "source", "output")
    stream_parser = add_command("stream", _stream, "job", "source", "output")
    stream_parser.epilog = f"JOB is one of: {', '.join(STREAMS)}"
    stream_parser.add_argument(
        "--store", help="the store that the job starts from or looks up"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, such as every "5 minutes"'
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="split a backlog into batches"
    )

    for subparser in (query_parser, analyse_parser, run_parser):
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="the day to measure from"
        )
    for subparser in (query_parser, dashboard_parser):
        subparser.add_argument("--start", type=date.fromisoformat)
        subparser.add_argument("--end", type=date.fromisoformat)
        subparser.add_argument("--region", action="append")
        subparser.add_argument("--category", action="append")
    for subparser in (sql_parser, sql_reports_parser):
        subparser.add_argument(
            "--param", action="append", type=_parameter, default=[], metavar="N=V"
        )
        subparser.add_argument(
            "--sqlite", action="store_true", help="offer strftime and julianday"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print its result and clean up its scratch files."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch.scope(spark):
        try:
            result_df = args.run(spark, args)
        except (load.LoadRefused, SchemaError, sql_reports.ReportError) as error:
            raise SystemExit(str(error)) from error
        if result_df is not None:
            result_df.show(args.rows, truncate=60)
