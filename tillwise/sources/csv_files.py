"""Read and write directories of CSV files with header rows.

A file is mapped to a table by its name prefix (``orders.csv``, ``orders-00003.csv``), falling
back to its directory name (``orders/part-0.csv``). The loaders report any unmatched file. A large
file may also be split into part files under ``table_name=<table>/file_name=<name>/``, ordered by
name.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillwise.functions.columns import first_match
from tillwise.model import SCHEMAS, Shop
from tillwise.scratch import materialize
from tillwise.session import map_concurrently, enable_adaptive_execution
from tillwise.sources.csv_records import check_lines
from tillwise.sources.files import Location
from tillwise.sources.tables import NULL_PARTITION, SUPERSEDED

# RFC 4180 with no trimming, so that any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "2000000",
}

# External files may use any line ending.
READ_OPTIONS = {key: value for key, value in CSV_OPTIONS.items() if key != "lineSep"}

_PART_FILE_PATTERN = r"/table_name=[^/]*/file_name=([^/]*)/[^/]*\z"


def write_csv_folders(
    root: str, tables: Mapping[str, DataFrame], partition_by: str | None = None
) -> None:
    """Export each table to ``<root>/<table>`` as standard CSV files with headers.

    Output is staged and replaces the previous export only after all tables are written. That export
    is archived under ``<root>/_superseded``, which Spark and Hadoop readers skip.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{root}/_incoming-{run_id}"
    archive_dir = f"{root}/{SUPERSEDED}/{run_id}"

    def write_table(table: str) -> None:
        writer = tables[table].write.options(**CSV_OPTIONS)
        writer.save(f"{staging_dir}/{table}", "csv", partitionBy=partition_by)

    try:
        map_concurrently(spark, write_table, tables)
        for table in tables:
            if (previous_export := Location(spark, f"{root}/{table}")).exists():
                Location(spark, archive_dir).make_folder()
                previous_export.move_to(f"{archive_dir}/{table}")
            Location(spark, f"{staging_dir}/{table}").move_to(f"{root}/{table}")
    finally:
        Location(spark, staging_dir).delete()


def read_csv_tables(spark: SparkSession, source_dir: str) -> Shop:
    """Read trusted CSV files with the declared schemas; a bad record or header fails the scan.

    Values may contain line breaks. For files that need validation, see ``plans.load``.
    """

    def read_table(table: str) -> DataFrame:
        names = Location(spark, source_dir).children(f"{table}*")
        if not names:
            raise FileNotFoundError(f"No CSV files for {table} in {source_dir}")
        paths = [f"{source_dir}/{name}" for name in names]
        return spark.read.load(paths, "csv", SCHEMAS[table], **READ_OPTIONS)

    return Shop(**{table: read_table(table) for table in SCHEMAS})


def with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text source with its table, path and block offset."""
    path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")

    # This is evaluated for every line, so use only cheap string functions.
    def get_dir_name(levels_up: int) -> Column:
        return substring_index(substring_index(path, "/", -1 - levels_up), "/", 1)

    prefix_cases = [(file_name.startswith(table), table) for table in SCHEMAS]
    path_cases = [(path.contains(f"/table_name={table}/"), table) for table in SCHEMAS]
    partition_case = (get_dir_name(1).contains("="), get_dir_name(2))
    return raw_lines.select(
        first_match(
            [*prefix_cases, *path_cases, partition_case], default=get_dir_name(1)
        ).alias("table_name"),
        path.alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def validate_lines(
    source_lines: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Validate the output of ``with_file_metadata``, and add ``file_name`` and ``line_no``.

    Lines within a file block get consecutive IDs as they are read. After materialization, the
    cumulative line counts of a file's blocks convert those IDs to line numbers. The text is never
    shuffled, and a large file is read by many tasks.
    """
    lines_with_ids = source_lines.withColumn("line_id", monotonically_increasing_id())
    lines = materialize(check_lines(lines_with_ids), spark)
    is_part = col("path").rlike(_PART_FILE_PATTERN)
    file_key = when(is_part, regexp_replace("path", r"[^/]+\z", "")).otherwise(
        col("path")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy(file_key).orderBy("path", "block")
    )
    original_name = _percent_decode(
        _percent_decode(regexp_extract("path", _PART_FILE_PATTERN, 1))
    )
    file_name = (
        when(~is_part, _percent_decode(substring_index("path", "/", -1)))
        .when(original_name != NULL_PARTITION, original_name)
        .otherwise("")
    )
    blocks = materialize(
        lines.groupBy("table_name", "path", "block")
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .withColumns({"file_name": file_name, "shift": running_count - col("last_id")})
    )
    return lines.join(blocks, ["table_name", "path", "block"]).select(
        "line_id",
        "table_name",
        "file_name",
        (col("line_id") + col("shift")).alias("line_no"),
        "line_text",
        "record_key",
        "reason",
    )


def read_lines_with_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read all lines under a directory and apply ``with_file_metadata``."""
    enable_adaptive_execution(spark)
    return with_file_metadata(spark.read.text(source_dir, recursiveFileLookup=True))


def read_checked_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all lines under a directory, with line numbers and validation results."""
    return validate_lines(read_lines_with_metadata(spark, source_dir))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def restore_export(lines: DataFrame, output_dir: str, num_deliveries: int = 1) -> None:
    """Restore archived ``model.EXPORT_LINES_SCHEMA`` rows as CSV part files in a new directory.

    Files are hash-partitioned into ``num_deliveries`` subdirectories. A file whose header was not
    archived starts with an empty line, so that its first record is not parsed as the header.
    """
    file_cols = ["table_name", "file_name"]
    header = F.min(when(col("line_no") == 1, col("line_text")))
    headers = lines.groupBy(*file_cols).agg(
        coalesce(header, lit("")).alias("line_text")
    )
    sort_cols = ["delivery", *file_cols, "line_no", "line_id"]
    (
        lines.filter(col("line_no") > 1)
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("delivery", pmod(F.hash(*file_cols), num_deliveries))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("delivery", *file_cols, "line_text")
        .write.partitionBy("delivery", *file_cols)
        .text(output_dir)
    )
