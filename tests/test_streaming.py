"""Tests that streaming results do not depend on batching, restarts, duplicates or late events."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit

from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples
from tests.stores import FEED_START, make_arrow_table, make_event
from tillwise import read_shop
from tillwise.functions.money import cast_decimals_to_double
from tillwise.queries import streams
from tillwise.sources.store import read_export_lines, read_order_feed
from tillwise.sources.tables import TableFolder
from tillwise.streaming import archive, csv_ingest, fulfilment, ledger, pages, shipments
from tillwise.streaming.replay import replay_export, replay_feed
from tillwise.streaming.runner import Pace


def read_delays(spark, output_dir):
    return archive.summarize_feed_delays(archive.read_feed_archive(spark, output_dir))


JOBS = {
    "stream_csv_ingest": (csv_ingest.start_csv_ingest, csv_ingest.read_ingest_counts),
    "stream_feed_archive": (archive.start_feed_archive, read_delays),
    "stream_order_state": (fulfilment.start_order_state, fulfilment.read_order_state),
    "stream_unshipped_alerts": (
        fulfilment.start_unshipped_alerts,
        fulfilment.read_unshipped_alerts,
    ),
    "stream_trending_products": (
        shipments.start_trending_products,
        shipments.read_trending_products,
    ),
}
JOBS_WITH_SHOP = {
    "stream_monthly_revenue": (
        ledger.start_monthly_revenue,
        ledger.read_monthly_revenue,
    ),
    "stream_customer_rfm_measures": (
        ledger.start_buyer_measures,
        ledger.read_buyer_measures,
    ),
    "stream_region_daily_kpis": (
        shipments.start_region_daily_kpis,
        shipments.read_region_daily_kpis,
    ),
}


def stopping_after_each_batch(start):
    """Wrap a job to simulate a crash: delete its last commit and restart to reprocess the batch."""

    def run_and_restart(spark, source_dir, output_dir):
        query = start(spark, source_dir, output_dir)
        query.awaitTermination()
        commits_dir = Path(output_dir, "_checkpoint", "commits")
        batch_id = query.lastProgress.batchId
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink()
        return start(spark, source_dir, output_dir)

    return run_and_restart


def taking_one_file_per_batch(start):
    return partial(start, pace=Pace(max_batch_bytes=1))


RUN_MODES = {
    "interrupted": (stopping_after_each_batch, 4),
    "file by file": (taking_one_file_per_batch, 1),
}


@pytest.fixture(scope="module")
def replayed(spark, scattered, awkward_store, background, tmp_path_factory):
    shop = read_shop(spark, awkward_store)
    bound_jobs = {
        name: (partial(start, shop=shop), read)
        for name, (start, read) in JOBS_WITH_SHOP.items()
    }

    def run_job(name, start, read, run_mode, output_dir):
        wrap_start, num_deliveries = RUN_MODES[run_mode]
        if name == "stream_csv_ingest":
            replay = replay_export
            source_df = read_export_lines(spark, awkward_store)
        else:
            replay = replay_feed
            source_df = read_order_feed(scattered, awkward_store)
        replay(source_df, wrap_start(start), output_dir, num_deliveries)
        num_batches = len(
            list(Path(output_dir, "_checkpoint", "commits").glob("[0-9]*"))
        )
        return cast_decimals_to_double(read(spark, output_dir)).toArrow(), num_batches

    return {
        (name, run_mode): background.submit(
            run_job, name, *job, run_mode, str(tmp_path_factory.mktemp(name))
        )
        for run_mode in RUN_MODES
        for name, job in (JOBS | bound_jobs).items()
    }


@pytest.mark.parametrize("job", JOBS | JOBS_WITH_SHOP)
@pytest.mark.parametrize("manner", RUN_MODES)
def test_reprocessed_and_small_batches_do_not_change_results(
    replayed, awkward_store, job, manner
):
    actual, num_batches = replayed[job, manner].result()
    assert num_batches >= 3
    assert_matches_sql(actual, job, awkward_store)


@pytest.mark.parametrize(
    "job", ["stream_region_daily_kpis", "stream_trending_products"]
)
def test_shipment_jobs_handle_files_in_reverse_order(
    spark, awkward_store, tmp_path, job
):
    events = pq.read_table(f"{awkward_store}/order_feed.parquet")
    events = events.sort_by([("received_at", "descending")])
    feed = FeedHarness(spark, tmp_path, start=None)
    for n in range(3):
        # Overlap the files so that some duplicates arrive in different batches.
        pq.write_table(
            events.slice(n * len(events) // 3, len(events) // 2),
            feed.inbox / f"{n}.parquet",
        )
        os.utime(feed.inbox / f"{n}.parquet", (10**9 + n,) * 2)
    start, read = (JOBS | JOBS_WITH_SHOP)[job]
    options = {"shop": read_shop(spark, awkward_store)} if job in JOBS_WITH_SHOP else {}
    taking_one_file_per_batch(start)(
        spark, str(feed.inbox), feed.output, **options
    ).awaitTermination()
    assert_matches_sql(
        cast_decimals_to_double(read(spark, feed.output)), job, awkward_store
    )
    if options:
        expected_late_df = read_order_feed(spark, awkward_store).filter(
            "received_at > event_time + INTERVAL 24 HOURS"
        )
        actual_late_df = TableFolder(spark, feed.output).read("late_events")
        assert_rows_equal(
            actual_late_df.select("event_id"),
            to_tuples(expected_late_df.select("event_id").distinct()),
        )


@pytest.mark.parametrize("job", ["stream_order_state", "stream_csv_ingest"])
def test_named_stream_resumes_from_existing_output_dir(
    spark, awkward_store, tmp_path, job
):
    output_dir, (start, _) = str(tmp_path), JOBS[job]
    if job == "stream_csv_ingest":
        replay_export(
            read_export_lines(spark, awkward_store).filter("file_name < 'o'"),
            start,
            output_dir,
            1,
        )
    else:
        replay_feed(
            read_order_feed(spark, awkward_store).filter("event_id < 200"),
            start,
            output_dir,
            1,
        )
    for _ in range(2):
        assert_matches_sql(
            getattr(streams, job)(spark, awkward_store, output_dir), job, awkward_store
        )
    assert len(list(tmp_path.glob("_inbox/*"))) == 3


class FeedHarness:
    """Writes test events to a source directory and runs a streaming job after each delivery."""

    def __init__(self, spark, base_dir: Path, start):
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()
        self._run = lambda: start(
            spark, str(self.inbox), self.output
        ).awaitTermination()

    def drop(self, *events: tuple) -> None:
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("order_feed", events), self.inbox / f".{file_name}"
        )
        (self.inbox / f".{file_name}").rename(self.inbox / file_name)

    def deliver(self, *events: tuple) -> None:
        self.drop(*events)
        self._run()


def test_archive_deduplicates_event_redelivered_months_later(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, archive.start_feed_archive)
    first_event = make_event(
        1, "O1", "Processing", 0, lines=[("I1", "P1", 1, 2, 0), None]
    )
    feed.deliver(first_event, first_event, make_event(2, "O1", "Shipped", 5000))
    feed.deliver(first_event, make_event(3, "O2", None, 1, delay=24.001))
    archived_df = archive.read_feed_archive(spark, feed.output)
    assert_rows_equal(
        archived_df.select("event_id", "late"), [(1, False), (2, False), (3, True)]
    )
    first_event_df = archived_df.filter("event_id = 1").drop("late", "event_day")
    assert to_tuples(first_event_df) == to_tuples(
        make_arrow_table("order_feed", [first_event])
    )


def test_return_reverses_revenue_and_stale_event_is_ignored(spark, golden, tmp_path):
    feed = FeedHarness(
        spark, tmp_path, partial(ledger.start_monthly_revenue, shop=golden)
    )
    order = {"day": "2025-01-03", "lines": [("I09", "SKU1", 1, 100, 0)]}
    feed.deliver(make_event(1, "O08", "Returned", 10, **order))
    feed.deliver(make_event(2, "O08", "Delivered", 5, delay=9000, **order))
    expected = [("2024-01", 199.19, 2), ("2024-02", 130, 2), ("2024-04", 200.30, 2)]
    assert_rows_equal(ledger.read_monthly_revenue(spark, feed.output), expected)


def test_buyer_is_removed_when_only_order_is_reassigned(spark, golden, tmp_path):
    feed = FeedHarness(
        spark, tmp_path, partial(ledger.start_buyer_measures, shop=golden)
    )
    lines = [("I05", "SKU2", 1, 1, 0)]
    feed.deliver(
        make_event(1, "O04", "Shipped", 0, customer="C2", day="2024-01-15", lines=lines)
    )
    measures_df = ledger.read_buyer_measures(spark, feed.output).drop("last_order_date")
    assert_rows_equal(
        measures_df,
        [("C1", 3, 339.60), ("C2", 2, 81), ("C3", 1, 30.30), ("C5", 1, 170)],
    )


def test_small_batch_does_not_scan_or_rewrite_full_history(
    spark, awkward_store, tmp_path
):
    shop = read_shop(spark, awkward_store)
    feed = FeedHarness(spark, tmp_path, partial(ledger.start_buyer_measures, shop=shop))
    feed.deliver()
    catalog = TableFolder(spark, feed.output)
    before = catalog.read("buyer_measures").filter("customer_id = 'C0'").first()
    for table, keys in {"ledger": ["O0", "new"], "buyer_days": ["C0"]}.items():
        affected_keys_df = spark.range(1).select(explode(lit(keys)).alias("key"))
        key_pages_df = pages.with_hashed_page(
            affected_keys_df, "key", catalog.notes["pages"]
        )
        affected_partitions = {f"page={row.page}" for row in key_pages_df.collect()}
        # Corrupt all other page partitions so that the batch fails if it reads any of them.
        for path in Path(feed.output, table).rglob("*.parquet"):
            if path.parent.name not in affected_partitions:
                path.write_bytes(b"made-up damage")
    order = {"customer": "C0", "day": "2027-01-01", "lines": [("I", "P", 1, 1, 0)]}
    feed.deliver(
        make_event(1, "O0", "Returned", 0, **order),
        make_event(2, "new", "Shipped", 0, **order),
    )
    after = (
        ledger.read_buyer_measures(spark, feed.output)
        .filter("customer_id = 'C0'")
        .first()
    )
    assert (after.frequency, after.last_order_date.year) == (before.frequency, 2027)
    assert set(catalog.folders("ledger")) < set(
        TableFolder(spark, feed.output).folders("ledger")
    )


def test_page_compaction_does_not_change_results(
    spark, awkward_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(pages, "MAX_PAGE_LAYERS", 2)
    output_dir = str(tmp_path)
    shop = read_shop(spark, awkward_store)
    start = partial(ledger.start_buyer_measures, shop=shop)
    replay_feed(read_order_feed(spark, awkward_store), start, output_dir, deliveries=3)
    measures_df = cast_decimals_to_double(ledger.read_buyer_measures(spark, output_dir))
    assert_matches_sql(measures_df, "stream_customer_rfm_measures", awkward_store)
    assert len(TableFolder(spark, output_dir).folders("ledger")) <= 2 * ledger.MIN_PAGES


def test_unshipped_alert_fires_once_after_allowed_lateness(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, fulfilment.start_unshipped_alerts)
    feed.deliver(
        make_event(1, "stalled", "Processing", 0),
        make_event(2, "just in time", "Processing", 0),
        make_event(3, "young", "Processing", 96),
    )
    assert fulfilment.read_unshipped_alerts(spark, feed.output).isEmpty()
    feed.deliver(
        make_event(4, "just in time", "Shipped", 72, delay=24),
        make_event(5, "young", None, 97),
    )
    feed.deliver(
        make_event(6, "stalled", "Shipped", 120),
        make_event(7, "just in time", "Processing", 121),
    )
    placed_at = FEED_START.replace(tzinfo=None)
    alerts_df = TableFolder(spark, feed.output).read("alerts")
    assert_rows_equal(
        alerts_df, [("stalled", placed_at, placed_at + timedelta(hours=72))]
    )


def test_failed_batch_is_reprocessed_on_restart(spark, golden, tmp_path, monkeypatch):
    feed = FeedHarness(
        spark, tmp_path, partial(shipments.start_region_daily_kpis, shop=golden)
    )
    lines = [("I1", "P1", 1, 10.10, 0.05)]
    on_time_event, late_event = (
        make_event(n, "O1", "Shipped", 1, delay=24 * n, lines=lines) for n in (1, 2)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableFolder, "publish", None)
        feed.deliver(on_time_event, late_event)
    feed.deliver(on_time_event, late_event)
    kpis_df = shipments.read_region_daily_kpis(spark, feed.output)
    assert_rows_equal(kpis_df, [(FEED_START.date(), "West", 1, 1, 9.60)])
    assert_rows_equal(
        TableFolder(spark, feed.output).read("late_events").select("event_id"), [(2,)]
    )


def test_deduplicates_across_batches_without_stateful_operators(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, shipments.start_trending_products)
    first_event, later_event = (
        make_event(n, "O1", "Shipped", 480 * n, lines=[("I1", f"P{n}", 3, 1, 0)])
        for n in (0, 1)
    )
    feed.deliver(first_event, first_event)
    feed.deliver(first_event, later_event)
    feed.drop(later_event)
    query = shipments.start_trending_products(spark, str(feed.inbox), feed.output)
    query.awaitTermination()
    ranking_df = shipments.read_trending_products(spark, feed.output).drop(
        "window_start"
    )
    assert_rows_equal(ranking_df, [(1, "P0", 3), (1, "P1", 3)] * shipments.TREND_DAYS)
    assert not query.lastProgress.stateOperators


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, start=None)
    trigger = Pace(interval="100 milliseconds", max_batch_bytes=10**6)
    query = fulfilment.start_order_state(spark, str(feed.inbox), feed.output, trigger)
    try:
        for event in (
            make_event(2, "O1", "Delivered", 2),
            make_event(1, "O1", "Processing", 0),
        ):
            feed.drop(event)
            query.processAllAvailable()
    finally:
        query.stop()
    state_df = fulfilment.read_order_state(spark, feed.output)
    assert_rows_equal(
        state_df.select("status", "seconds_to_deliver"), [("Delivered", 7200)]
    )
