"""Resumable pipeline: load a raw CSV export, run quality checks and publish the core reports."""

from datetime import date

from pyspark.sql import SparkSession

from tillwise.operators.frames import content_digest
from tillwise.plans.analysis import CORE_REPORTS, publish_reports
from tillwise.plans.load import load_csv_export
from tillwise.reports import quality
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite

# Stages in execution order. Each publishes to a subdirectory of the same name.
STAGES = ("store", "checks", "reports")


def run_export_to_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: date | None = None,
    source_id: str | None = None,
) -> list[str]:
    """Run the stages that have not yet completed for this input, and return their names.

    Each stage commits its input fingerprint atomically with its tables, so it is never marked
    complete without them. The input is identified by its file paths, sizes and modification times,
    or by a ``source_id`` for files that are downloaded again on each run.
    """
    store_dir = f"{output_dir}/store"

    def run_load(folder: TableFolder, **notes) -> None:
        load_csv_export(spark, source_dir, folder.root, **notes)

    def run_checks(folder: TableFolder, **notes) -> None:
        shop = read_shop(spark, store_dir)
        folder.publish(
            TableWrite("table_row_counts", quality.table_row_counts(shop)),
            TableWrite("null_violations", quality.null_violations(shop)),
            TableWrite("orphan_keys", quality.orphan_keys(shop)),
            **notes,
        )

    def run_reports(folder: TableFolder, **notes) -> None:
        publish_reports(
            read_shop(spark, store_dir), folder, as_of, CORE_REPORTS, **notes
        )

    source_key = source_id or _fingerprint(spark, source_dir)
    steps = (
        (run_load, source_key),
        (run_checks, source_key),
        (run_reports, f"{source_key} as of {as_of}"),
    )
    executed_stages = []
    for stage, (run_stage, fingerprint) in zip(STAGES, steps, strict=True):
        folder = TableFolder(spark, f"{output_dir}/{stage}")
        if folder.notes.get("finished_for") != fingerprint:
            run_stage(folder, finished_for=fingerprint)
            executed_stages.append(stage)
    return executed_stages


def _fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash file metadata, not contents, to detect added, removed, resized or rewritten files."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return content_digest(files.select("path", "length", "modificationTime"))
