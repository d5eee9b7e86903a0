"""Row numbers, running totals, ntiles and medians over tables of any size.

A window without a partition key sorts every row in one task. These operators instead sort into
range partitions and materialize the result, so that partition boundaries cannot change between
passes. One summary row per partition is then enough to compute each partition's offset.

Every sort order must end in a unique key. That makes the result deterministic, and lets a heavily
skewed value spread over many partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    split,
    when,
)

from tillwise.functions.columns import ColumnOrName, as_column, first_match
from tillwise.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33
_ROW_ID = "_row_id"


class _SortedRows:
    """Materialized, sorted range partitions, each with its row count and an optional column sum."""

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        sum_col: str | None = None,
    ):
        with_row_id = rows.orderBy(*order_by).withColumn(
            _ROW_ID, monotonically_increasing_id()
        )
        self.rows = materialize(with_row_id)
        self.range = shiftright(_ROW_ID, _ROW_BITS).cast("int")
        partition_stats = self.rows.groupBy(self.range.alias("range")).agg(
            count("*").alias("size"), F.sum(sum_col or lit(0)).alias("sum")
        )
        self._types = dict(partition_stats.dtypes)
        self._ranges = {row["range"]: row for row in partition_stats.collect()}

    def overall(self, measure: str):
        """Return the total ``size`` or ``sum`` across all partitions."""
        return sum(row[measure] or 0 for row in self._ranges.values())

    def earlier(self, measure: str) -> Column:
        """Return the cumulative ``size`` or ``sum`` of the partitions preceding the row's own."""
        values = [0] * (max(self._ranges, default=0) + 1)
        for partition_id, row in self._ranges.items():
            values[partition_id] = row[measure] or 0
        offsets = ",".join(map(str, accumulate(values, initial=0)))
        return split(lit(offsets), ",").cast(f"array<{self._types[measure]}>")[
            self.range
        ]

    def position(self) -> Column:
        return self.earlier("size") + col(_ROW_ID).bitwiseAND(2**_ROW_BITS - 1) + 1


def with_position(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in the given sort order."""
    partitions = _SortedRows(rows, order_by)
    return partitions.rows.withColumn("position", partitions.position()).drop(_ROW_ID)


def with_running_total(
    rows: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``position`` and the ``running_total`` and ``grand_total`` of ``value_col``."""
    partitions = _SortedRows(rows, order_by, value_col)
    running_window = (
        Window.partitionBy(partitions.range)
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_running_total = coalesce(F.sum(value_col).over(running_window), lit(0))
    new_cols = {
        "position": partitions.position(),
        "running_total": partitions.earlier("sum") + local_running_total,
        "grand_total": lit(partitions.overall("sum")),
    }
    return partitions.rows.withColumns(new_cols).drop(_ROW_ID)


def group_spans(ranked: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``first_position`` and ``group_size``.

    The positions in ``ranked`` must come from a sort order that starts with ``group_col``.
    """
    spans = ranked.groupBy(group_col).agg(
        F.min("position").alias("first_position"), count("*").alias("group_size")
    )
    return materialize(spans)


def global_ntile(
    rows: DataFrame, measure: ColumnOrName, key: str, tiles: int
) -> Column:
    """Return an expression on ``rows`` equal to ``ntile(tiles)`` ordered by ``(measure, key)``.

    The measure must be numeric, and nulls sort first. A distributed sort of just these two columns
    finds the last row of every tile. Each row is then assigned a tile by comparing it with those
    few boundary rows, which needs no join. ``rows`` is scanned here and again by the caller, so it
    should be cheap to read.
    """
    value = as_column(measure)
    # The double resolves most comparisons and is far cheaper to compare than a wide decimal.
    order_by = [col("value").cast("double"), "value", key]
    partitions = _SortedRows(rows.select(value.alias("value"), key), order_by)
    end_positions = _tile_ends(partitions.overall("size"), tiles)
    boundaries = partitions.rows.filter(
        partitions.position().isin(*end_positions)
    ).collect()
    boundaries.sort(key=lambda row: row[_ROW_ID])
    conditions = (
        _sorts_at_or_before(value, col(key), row["value"], row[key])
        for row in boundaries
    )
    return first_match(zip(conditions, range(1, tiles)), default=tiles).cast("long")


def _tile_ends(num_rows: int, tiles: int) -> Iterable[int]:
    """Return the last position of each non-empty tile before the final one, larger tiles first."""
    base_size, remainder = divmod(num_rows, tiles)
    return (
        tile * base_size + min(tile, remainder)
        for tile in range(1, min(tiles, num_rows + 1))
    )


def _sorts_at_or_before(value: Column, key: Column, last_value, last_key) -> Column:
    """Return whether ``(value, key)`` sorts at or before ``(last_value, last_key)``."""
    if last_value is None:
        return value.isNull() & (key <= last_key)
    return (
        value.isNull()
        | (value < last_value)
        | ((value == last_value) & (key <= last_key))
    )


def group_medians(
    rows: DataFrame, group_col: str, medians: Mapping[str, str]
) -> DataFrame:
    """Compute exact medians per group; ``medians`` maps each output column to its input column.

    Spark's ``median`` holds a whole group in memory. Here equal values are counted first, and a
    spillable window scans only a group's distinct values. That suits counts and rounded figures,
    whose cardinality stays low regardless of the number of rows.
    """
    value_counts = (
        rows.select(
            group_col, posexplode(array(*medians.values())).alias("measure", "value")
        )
        .filter(col("value").isNotNull())
        .groupBy(group_col, "measure", "value")
        .count()
    )
    window = Window.partitionBy(group_col, "measure")
    running_count = F.sum("count").over(window.orderBy("value"))
    is_middle = (
        F.sum("count")
        .over(window)
        .between(2 * (running_count - col("count")), 2 * running_count)
    )
    middle_values = value_counts.withColumn("in_middle", is_middle).filter("in_middle")
    return middle_values.groupBy(group_col).agg(
        *(
            avg(when(col("measure") == index, col("value"))).alias(name)
            for index, name in enumerate(medians)
        )
    )


def top_k(rows: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``, nulls last, breaking ties by ``key``."""
    return rows.orderBy(desc_nulls_last(measure), key).limit(k)


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], measure: str, key: str, k: int
) -> DataFrame:
    """Return the ``top_k`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so a large group sends at most ``k``
    rows per task.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(measure), key)
    ranked = rows.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )
    return ranked.withColumn("position", col("position").cast("long"))
