"""Exactly-once ingestion of incoming CSV files into typed landing tables.

Records are validated individually, so duplicate keys are not rejected. Invalid records go to
``quarantine``, and files that match no table are listed in ``skipped_files``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillwise.model import SCHEMAS
from tillwise.operators.frames import union_by_name
from tillwise.sources import csv_records
from tillwise.sources.csv_files import validate_lines, with_file_metadata
from tillwise.sources.tables import TableFolder, TableWrite
from tillwise.streaming.runner import Pace, start_publishing, create_stream_reader

_REJECTION_REASONS = (
    csv_records.MALFORMED,
    csv_records.MISSING_KEY,
    csv_records.BAD_VALUE,
)


def start_csv_ingest(
    spark: SparkSession, source_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append valid records from incoming files, with their file name, to the four tables."""
    text = with_file_metadata(create_stream_reader(spark, pace).text(source_dir))
    return start_publishing(spark, text, output_dir, pace, _ingest_batch)


def _ingest_batch(tables: TableFolder, text: DataFrame) -> Iterator[TableWrite]:
    lines = validate_lines(text, tables.spark)
    records = csv_records.filter_data_records(lines)
    for table in SCHEMAS:
        yield TableWrite(
            table,
            csv_records.parse_accepted_records(records, table, "file_name"),
            append=True,
        )
    yield TableWrite("quarantine", csv_records.quarantined(records), append=True)
    yield TableWrite("skipped_files", csv_records.skipped_files(lines), append=True)


def read_ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-file counts of ingested records and of quarantined records by reason."""
    tables = TableFolder(spark, output_dir)
    schema = "table_name string, file_name string, reason string"
    ingested_dfs = (
        tables.read_or_empty(table, schema).select(
            lit(table).alias("table_name"), "file_name"
        )
        for table in SCHEMAS
    )
    records = union_by_name([tables.read_or_empty("quarantine", schema), *ingested_dfs])
    return records.groupBy("table_name", "file_name").agg(
        count_if(col("reason").isNull()).alias("landed"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in _REJECTION_REASONS
        ),
    )
