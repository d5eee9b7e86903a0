"""Sharding along a Hilbert curve, so that a filter on any of several columns skips most files.

Each dimension is quantised by rank, each grid cell is mapped to its Hilbert index, and the rows are
range-sorted by that index and split into contiguous shards. Only built-in functions are used.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    expr,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.llm.corpus import stored, unique_column_name
from tillwise.llm.expressions import null_to_empty
from tillwise.operators.ranking import with_running_total
from tillwise.session import map_concurrently

BalanceStrategy = Literal["bytes", "rows"]

_ID_BYTES = 8
_MAX_BITS = 10


def document_size_bytes(text: ColumnOrName = "text") -> Column:
    """Return the size in bytes of a document's id plus its UTF-8 text."""
    return octet_length(null_to_empty(text)).cast("long") + _ID_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnOrName],
    n_shards: int,
    balance_by: BalanceStrategy = "bytes",
    size: ColumnOrName | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and a zero-based, gapless ``slot`` within it.

    When balancing by ``rows``, shard row counts differ by at most one. When balancing by ``bytes``,
    each shard's total ``size`` (positive; defaults to ``document_size_bytes``) is within one row of
    the mean. With few or very large rows, some shards stay empty.

    A dimension is any sortable expression. It is ordered nulls first and bucketed into ``2 ** bits``
    cells of roughly equal row count. Rows within a cell are ordered by ``doc_id``, so a skewed cell
    can span many tasks and shards. Null ids sort first, and each duplicate row gets its own slot.
    """
    if n_shards < 1 or balance_by not in ("bytes", "rows"):
        raise ValueError("Ask for at least one shard, under the law 'bytes' or 'rows'")
    if not (1 <= bits <= _MAX_BITS and 1 <= bits * len(dimensions) <= 63):
        raise ValueError(
            f"A dimension takes 1 to {_MAX_BITS} bits, and all together 1 to 63"
        )
    weight = (
        lit(1)
        if balance_by == "rows"
        else document_size_bytes() if size is None else as_column(size)
    )
    row_col = unique_column_name(docs, "row")
    axes = {f"axis_{i}": as_column(dimension) for i, dimension in enumerate(dimensions)}
    rows = docs.select(
        struct("*").alias(row_col),
        weight.cast("long").alias("weight"),
        *(axis.alias(name) for name, axis in axes.items()),
    )

    point_counts = stored(rows.groupBy(*axes).count())
    cells = map_concurrently(
        docs.sparkSession, lambda axis: _quantise(point_counts, axis, bits), axes
    )
    rows = rows.select(
        row_col, "weight", hilbert_index(cells, bits).alias("curve_index")
    )
    sort_keys = ["curve_index", col(row_col)["doc_id"], "weight"]
    rows = with_running_total(rows, sort_keys, "weight")

    # Assign each row to the shard whose range of cumulative weight contains the row's midpoint.
    doubled_midpoint = expr("cast(2 * running_total - weight as decimal(20))")
    shard = call_function(
        "div", doubled_midpoint * n_shards, 2 * col("grand_total").cast("long")
    )
    rows = rows.withColumn("shard", shard.cast("int"))
    shard_offsets = stored(rows.groupBy("shard").agg(F.min("position").alias("first")))
    slot = (col("position") - col("first")).alias("slot")
    assignment_col = unique_column_name(docs, "place")
    assigned = rows.join(shard_offsets, "shard").select(
        f"{row_col}.*", struct("curve_index", "shard", slot).alias(assignment_col)
    )
    new_columns = {
        name: col(assignment_col)[name] for name in ("curve_index", "shard", "slot")
    }
    return assigned.withColumns(new_columns).drop(assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new path as Parquet, partitioned by shard.

    Each file covers a contiguous curve range, so its column statistics are tight in every dimension.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Bits are read most significant first, axis by axis. Each one inverts or swaps the lower bits, and
    together they form the index in Gray code (Skilling, "Programming the Hilbert curve", 2004).
    """

    def process_bit(state: Column, step: Column) -> Column:
        point = state["point"]
        axis = step["axis"]
        low_mask = step["bit"] - 1
        is_set = point[axis].bitwiseAND(step["bit"]) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def transform_coordinate(coordinate: Column, i: Column) -> Column:
            flip_mask = when(is_set & (i == 0), low_mask).when(
                ~is_set & i.isin(0, axis), swap_mask
            )
            return coordinate.bitwiseXOR(flip_mask.otherwise(0))

        index_bit = (state["index"] % 2).bitwiseXOR(is_set.cast("long"))
        index = 2 * state["index"] + index_bit
        return struct(
            transform(point, transform_coordinate).alias("point"), index.alias("index")
        )

    steps = (
        struct(lit(1 << level).alias("bit"), lit(axis).alias("axis"))
        for level in reversed(range(bits))
        for axis in range(len(cells))
    )
    point = array(*(cell.cast("int") for cell in cells))
    initial_state = struct(point.alias("point"), lit(0).cast("long").alias("index"))
    return aggregate(
        array(*steps), initial_state, process_bit, lambda state: state["index"]
    )


def _quantise(point_counts: DataFrame, axis: str, bits: int) -> Column:
    """Map each value to a cell by scaling its exact mid-rank among all rows to ``2 ** bits``.

    Only each cell's lower bound is collected to the driver.
    """
    value_counts = point_counts.groupBy(axis).agg(F.sum("count").alias("count"))
    cell = expr(f"(2 * running_total - count) * {2 ** (bits - 1)} div grand_total")
    ranked = with_running_total(value_counts, [axis], "count").filter(
        col(axis).isNotNull()
    )
    lower_bounds = sorted(ranked.groupBy(cell.alias("cell")).agg(F.min(axis)).collect())

    def build_binary_search(bounds: list) -> Column:
        if len(bounds) == 1:
            return lit(bounds[0][0])
        lower = bounds[: len(bounds) // 2]
        upper = bounds[len(bounds) // 2 :]
        return when(
            col(axis) >= lit(upper[0][1]), build_binary_search(upper)
        ).otherwise(build_binary_search(lower))

    return build_binary_search([(0, None), *lower_bounds])
