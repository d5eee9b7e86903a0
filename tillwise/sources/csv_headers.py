"""Read CSV files with columns in any order, resolving them by name from each file's header.

Name matching ignores ASCII case, and declared columns missing from a file are null. Values may
contain line breaks. Files with the same layout are read together, and their records are rewritten
in schema order, so that ``csv_records`` can validate them like any others.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    shiftleft,
    spark_partition_id,
    transform,
    when,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.model import SCHEMAS, primary_key
from tillwise.operators.frames import union_by_name
from tillwise.session import fork, enable_adaptive_execution
from tillwise.sources.csv_files import (
    READ_OPTIONS,
    validate_lines,
    read_lines_with_metadata,
)
from tillwise.sources.csv_records import split_fields
from tillwise.sources.files import escape_glob
from tillwise.sources.literals import create_literal_df

# File-level rejection reasons, in order of precedence.
UNKNOWN_TABLE = "unknown_table"
NO_KEY_COLUMN = "no_key_column"
UNKNOWN_COLUMN = "unknown_column"
REPEATED_COLUMN = "repeated_column"

_LOCATED_LINE_SCHEMA = "table_name string, path string, block long, line_text string"
_REJECTED_FILE_SCHEMA = "table_name string, path string, header string, reason string"

# Read the header as a record, so that it is line 1 as in the other loaders.
_RAW_OPTIONS = READ_OPTIONS | {
    "header": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misfit",
}


class CsvHeaderIndex:
    """An index of a directory's files by header layout, with rejected files in ``refusals``.

    Collects one header per file to the driver, comparable in size to Spark's own file listing.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._layouts: dict[tuple, list[str]] = defaultdict(list)
        self.refusals: list[tuple[str, str, str, str]] = []
        enable_adaptive_execution(spark)
        for table, path, header in sorted(
            _read_header_lines(spark, source_dir).collect()
        ):
            columns = tuple(next(csv.reader([header.encode().lower().decode()])))
            if reason := _get_header_rejection_reason(table, columns):
                self.refusals.append((table, path, header, reason))
            else:
                self._layouts[table, columns].append(path)

    @property
    def any_accepted(self) -> bool:
        return bool(self._layouts)

    def checked_lines(self) -> DataFrame:
        """Run ``csv_files.validate_lines`` on the accepted files, with one line per record."""
        layout_dfs = (
            self._in_declared_order(*layout, paths)
            for layout, paths in self._layouts.items()
        )
        return validate_lines(
            union_by_name(
                [create_literal_df(self._spark, [], _LOCATED_LINE_SCHEMA), *layout_dfs]
            )
        )

    def refused_files(self) -> DataFrame:
        """Return each rejected file with its ``header``, ``reason`` and number of ``records``."""
        rejected = create_literal_df(self._spark, self.refusals, _REJECTED_FILE_SCHEMA)
        if not self.refusals:
            return rejected.withColumn("records", lit(0).cast("long"))
        records = self._read([path for _, path, _, _ in self.refusals], ["field"])
        counts = records.groupBy("path").agg((count("*") - 1).alias("records"))
        return (
            rejected.join(counts, "path", "left")
            .select(*rejected.columns, "records")
            .fillna(0)
        )

    def _read(self, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in [*columns, "misfit"])
        escaped_paths = [escape_glob(unquote(path)) for path in paths]
        records = self._spark.read.load(escaped_paths, "csv", schema, **_RAW_OPTIONS)
        return records.withColumn("path", col("_metadata.file_path"))

    def _in_declared_order(
        self, table: str, columns: Sequence[str], paths: list[str]
    ) -> DataFrame:
        fields = (
            _field(name) if name in columns else lit("")
            for name in SCHEMAS[table].names
        )
        # Collapse a record with the wrong field count into a single field, which matches no schema.
        line = when(col("misfit").isNull(), concat_ws(",", *fields)).otherwise(
            _quote_field("misfit")
        )
        return self._read(paths, columns).select(
            lit(table).alias("table_name"),
            "path",
            lit(0).alias("block"),
            line.alias("line_text"),
        )


def fully_quoted_line() -> Column:
    """Return the text of a ``checked_lines`` row with every field quoted."""
    return array_join(transform(split_fields(), _quote_field), ",")


def _read_header_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each file's table, path and first non-empty line.

    Setting the file open cost to the maximum partition size stops files from sharing a partition.
    A file's first line is then its partition's first row, so no sort or aggregation is needed.
    """
    session = fork(spark)
    max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = read_lines_with_metadata(session, source_dir).filter(
        "block = 0 and line_text != ''"
    )
    first_id = shiftleft(spark_partition_id().cast("long"), 33)
    return lines.filter(monotonically_increasing_id() == first_id).drop("block")


def _get_header_rejection_reason(table: str, columns: Sequence[str]) -> str | None:
    if table not in SCHEMAS:
        return UNKNOWN_TABLE
    if primary_key(table) not in columns:
        return NO_KEY_COLUMN
    if not set(columns) <= set(SCHEMAS[table].names):
        return UNKNOWN_COLUMN
    return REPEATED_COLUMN if len(set(columns)) < len(columns) else None


def _field(name: str) -> Column:
    """Format a CSV field, quoting only when needed, as unquoted lines are far cheaper to split."""
    value = coalesce(name, lit(""))
    return when(
        value.contains(",") | value.contains('"'), _quote_field(name)
    ).otherwise(value)


def _quote_field(value: ColumnOrName) -> Column:
    escaped = replace(coalesce(value, lit("")), lit('"'), lit('""'))
    return concat(lit('"'), escaped, lit('"'))
