"""Bin-pack document pieces into as few training sequences as possible.

A sequence fits at most two pieces longer than a third of its capacity, so placing those is a
matching problem, which is solved greedily. Shorter pieces are then placed by best-fit decreasing.

Pieces are hash-partitioned into pools of a few thousand, and each pool is packed by one task. Every
pool has the corpus's length distribution, so partitioning wastes about half a sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.functions.columns import total
from tillwise.llm.corpus import unique_column_name

_POOL_DOCUMENTS = 4096
_POOL_TEXT_BYTES = 16 * 2**20
_SEQUENCE_BITS = 24


def compute_pool_count(docs: DataFrame) -> int:
    """Return the number of pools needed to stay within the per-task document and text size limits."""
    row_count, text_bytes = docs.agg(count("*"), total(octet_length("text"))).first()
    return max(
        1,
        math.ceil(row_count / _POOL_DOCUMENTS),
        math.ceil(text_bytes / _POOL_TEXT_BYTES),
    )


def pack_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, laying pieces out contiguously from 0.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` and ``salt`` from ``tokens.token_pieces``. The
    salt is dropped, and other columns, such as the token ids, pass through. Every row is placed once,
    including duplicates and rows with a null id. Length ties are broken by id for determinism. A
    length outside 1 to ``capacity`` raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = unique_column_name(pieces, "pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequences, offsets = place(table["length"].to_pylist(), capacity)
        sequence_ids = (table[pool_col][0].as_py() << _SEQUENCE_BITS) + sequences
        table = table.drop_columns(pool_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return table.append_column("offset", [offsets])

    placement_cols = (
        lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")
    )
    pool_id = pmod(xxhash64("doc_id", "piece", "salt"), lit(pools))
    pooled = pieces.withColumn(pool_col, pool_id).drop("salt")
    return pooled.groupBy(pool_col).applyInArrow(
        pack_pool, pooled.select("*", *placement_cols).drop(pool_col).schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and its ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return each piece's zero-based sequence index and offset."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_lengths: list[int] = []

    def append_piece(piece: int, sequence: int) -> int:
        """Append a piece to an existing sequence or the next new one; return its remaining capacity."""
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        sequences[piece], offsets[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[piece]
        return capacity - sequence_lengths[sequence]

    sorted_indices = sorted(range(len(lengths)), key=lengths.__getitem__)
    n_small = bisect_right(sorted_indices, capacity // 3, key=lengths.__getitem__)
    small = sorted_indices[:n_small]
    large = sorted_indices[n_small:]

    while large:
        sequence = len(sequence_lengths)
        remaining_capacity = append_piece(large.pop(), sequence)
        if n_fitting := bisect_right(
            large, remaining_capacity, key=lengths.__getitem__
        ):
            append_piece(large.pop(n_fitting - 1), sequence)

    free_space = sorted(
        (capacity - used, sequence) for sequence, used in enumerate(sequence_lengths)
    )
    for piece in reversed(small):
        best_fit = bisect_left(free_space, (lengths[piece], 0))
        sequence = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(sequence_lengths)
        )
        insort(free_space, (append_piece(piece, sequence), sequence))
    return sequences, offsets
