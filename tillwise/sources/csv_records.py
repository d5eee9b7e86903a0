"""Strict parsing of CSV lines against the declared schemas.

Spark's CSV reader is lenient: it accepts malformed quotes, rounds excess decimal places and reads
``"12,50"`` as 1250. A loader must reject such records with a reason, so lines are split and
validated here with column expressions instead.

A record is one line. A field may be in double quotes, with inner quotes doubled. Nothing is
trimmed, a backslash is a literal character, and an empty field is null. Input lines have the
columns of ``model.EXPORT_LINES_SCHEMA``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from tillwise.functions.columns import first_match
from tillwise.model import SCHEMAS
from tillwise.scratch import materialize

# Record-level rejection reasons, in order of precedence.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
REPEATED_KEY = "repeated_key"
KEY_TAKEN = "key_taken"

KEY_COLUMNS = ["table_name", "record_key"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line_col: str = "line_text") -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    text = col(line_col)
    raw = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted = transform(
        raw, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_LINE_PATTERN), unquoted
    )


def _pattern_for_type(kind: DataType) -> str:
    """Return the regex that values of a non-string data type must match."""
    if isinstance(kind, DateType):
        return r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(kind, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{1,{kind.scale}}})?"
    return r"-?[0-9]+"


def _is_parseable(text: Column, kind: DataType) -> Column:
    return (text == "") | (
        text.rlike(rf"\A{_pattern_for_type(kind)}\z") & text.try_cast(kind).isNotNull()
    )


def _rejection_reason(fields: Column, schema: StructType) -> Column:
    type_checks = (
        _is_parseable(fields[index], column.dataType)
        for index, column in enumerate(schema)
        if not isinstance(column.dataType, StringType)
    )
    return (
        when(~array_size(fields).eqNullSafe(len(schema)), MALFORMED)
        .when(fields[0] == "", MISSING_KEY)
        .when(~reduce(and_, type_checks), BAD_VALUE)
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate each line independently, adding ``record_key`` and a rejection ``reason``.

    The reason is null for valid lines and for lines that belong to no known table.
    """
    table = col("table_name")
    fields = col("fields")
    reason = first_match(
        (table == name, _rejection_reason(fields, SCHEMAS[name])) for name in SCHEMAS
    )
    return (
        lines.withColumn("fields", split_fields())
        .withColumns({"record_key": fields[0], "reason": reason})
        .drop("fields")
    )


def filter_data_records(lines: DataFrame) -> DataFrame:
    """Keep the lines of the four known tables, excluding headers and empty lines."""
    return lines.filter(
        _is_known_table() & (col("line_no") > 1) & (col("line_text") != "")
    )


def _is_known_table() -> Column:
    return col("table_name").isin(*SCHEMAS)


def skipped_files(lines: DataFrame) -> DataFrame:
    """Return the files that match no known table, with their directory and line count."""
    files = lines.filter(~_is_known_table()).groupBy(
        col("table_name").alias("folder"), "file_name"
    )
    return files.agg(count("*").alias("lines"))


def header_faults(lines: DataFrame) -> DataFrame:
    """Return the files whose header does not exactly match the schema's columns."""
    expected = first_match(
        (col("table_name") == name, ",".join(schema.names))
        for name, schema in SCHEMAS.items()
    )
    is_mismatch = ~split_fields().eqNullSafe(split(expected, ","))
    return lines.filter(_is_known_table() & (col("line_no") == 1) & is_mismatch).select(
        "table_name",
        "file_name",
        col("line_text").alias("header"),
        expected.alias("declared"),
    )


def reject_duplicate_keys(records: DataFrame) -> DataFrame:
    """Reject all but the first valid record for each key, ordered by file name and line number.

    ``records`` is scanned three times and should be materialized. The first pass shuffles only key
    hashes, and only records that share a hash are then compared by key and position.
    """
    position = struct("file_name", "line_no", "line_id")
    valid = records.filter(col("reason").isNull()).withColumn(
        "key_hash", xxhash64(*KEY_COLUMNS)
    )
    duplicate_hashes = materialize(
        valid.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    duplicates = materialize(
        valid.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min(position)["line_id"].alias("first_line"), count("*").alias("records")
        )
        .filter(col("records") > 1)
        .drop("records")
    )
    reason = coalesce("reason", when(col("line_id") != col("first_line"), REPEATED_KEY))
    return (
        records.join(duplicates, KEY_COLUMNS, "left")
        .withColumn("reason", reason)
        .drop("first_line")
    )


def reject_existing_keys(records: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Reject otherwise valid records whose key is already in ``existing_keys``."""
    valid = records.filter(col("reason").isNull())
    conflicting_keys = materialize(existing_keys.join(valid, KEY_COLUMNS, "left_semi"))
    return (
        records.join(
            conflicting_keys.withColumn("clash", lit(KEY_TAKEN)), KEY_COLUMNS, "left"
        )
        .withColumn("reason", coalesce("reason", "clash"))
        .drop("clash")
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Return every data record with the ``reason``, if any, that a full load would reject it."""
    return reject_duplicate_keys(materialize(check_lines(filter_data_records(lines))))


def parse_accepted_records(
    records: DataFrame, table: str, *extra_cols: str
) -> DataFrame:
    """Parse a table's accepted records into its schema, followed by any ``extra_cols``."""
    fields = col("fields")
    typed_cols = (
        when(fields[index] != "", fields[index])
        .try_cast(column.dataType)
        .alias(column.name)
        for index, column in enumerate(SCHEMAS[table])
    )
    return (
        records.filter((col("table_name") == table) & col("reason").isNull())
        .withColumn("fields", split_fields())
        .select(*typed_cols, *extra_cols)
    )


def quarantined(records: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text, source position and rejection reason."""
    return records.filter(col("reason").isNotNull()).select(
        "line_id", "table_name", "file_name", "line_no", "line_text", "reason"
    )


def duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return duplicated keys. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    has_key = coalesce("reason", lit(BAD_VALUE)) == BAD_VALUE
    # Group on the validation result so that each line is split once; a filter would be pushed down.
    return (
        check_lines(filter_data_records(lines))
        .groupBy("table_name", when(has_key, split_fields()).alias("fields"))
        .agg(count("*").alias("copies"), F.min("line_id").alias("line_id"))
        .groupBy("table_name", col("fields")[0].alias("record_key"))
        .agg(
            F.sum("copies").alias("occurrences"),
            count("fields").alias("versions"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter((col("occurrences") > 1) & (col("versions") > 0))
    )
