"""Deterministic random sampling.

Every random number is a hash of a seed and a row's key. Unlike ``rand()``, results do not depend
on input ordering or partitioning, and are stable across task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillwise.functions.columns import ColumnOrName, first_match, is_true
from tillwise.operators.ranking import group_spans, with_position
from tillwise.scratch import ScratchTable

DEFAULT_SEED = 42

# Weighted sampling starts with 2**14 buckets, then splits the selected buckets into 2**8
# sub-buckets each until none of the selected ones exceeds MAX_BUCKET_ROWS.
MAX_BUCKET_ROWS = 20_000
_FIRST_BUCKET_BITS = 14
_FURTHER_BUCKET_BITS = 8

_MANTISSA_BITS = 53


def _hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    bits = shiftrightunsigned(_hash(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def weighted_choice(
    key: ColumnOrName, weights: Mapping[object, float], seed: int
) -> Column:
    """Choose a value from ``weights`` for each key, with probability proportional to its weight."""
    if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive")
    *leading, last = [value for value, weight in weights.items() if weight]
    draw = uniform(seed, "choice", key) * sum(weights.values())
    bounds = accumulate(weights[value] for value in leading)
    return first_match(
        ((draw < bound, value) for bound, value in zip(bounds, leading)), last
    )


def random_flag(
    key: ColumnOrName, rate: float, seed: int, eligible: Column | None = None
) -> Column:
    """Return a non-null flag that is true with probability ``rate`` for each eligible key."""
    if not 0 <= rate <= 1:
        raise ValueError("rate must be from 0 to 1")
    is_sampled = uniform(seed, "flag", key) < rate
    return is_sampled if eligible is None else is_true(eligible) & is_sampled


def weighted_sample(
    rows: DataFrame, key: str, weight: Column, n_draws: int, seed: int
) -> DataFrame:
    """Sample rows with replacement, each with probability proportional to its positive weight.

    Returns ``draw_no``, the unique key and the ``weight``. Rows are hashed into buckets. Each draw
    selects a bucket by total weight, then successive sub-buckets until they are small enough.
    Only rows in the selected buckets are shuffled, regardless of input size.
    """
    key_hash = _hash(seed, "bucket", key)
    candidates = rows.select(key, weight.alias("weight")).filter(col("weight") > 0)
    draws = rows.sparkSession.range(1, n_draws + 1).toDF("draw_no")
    partition_cols = []
    for bits in range(_FIRST_BUCKET_BITS, 64, _FURTHER_BUCKET_BITS):
        bucket_col = f"bucket_{bits}"
        candidates = candidates.withColumn(
            bucket_col, shiftrightunsigned(key_hash, 64 - bits)
        )
        buckets = candidates.groupBy(*partition_cols, bucket_col).agg(
            F.sum("weight").alias("weight"), F.count("*").alias("size")
        )
        selected = ScratchTable(
            _draw_by_inverse_cdf(buckets, bucket_col, draws, partition_cols, seed),
            largest=F.max("size"),
        )
        draws = selected.rows
        partition_cols = [bucket_col]
        candidates = candidates.join(draws, bucket_col, "left_semi")
        if (selected.metrics["largest"] or 0) <= MAX_BUCKET_ROWS:
            break
    return _draw_by_inverse_cdf(candidates, key, draws, partition_cols, seed).select(
        "draw_no", key, "weight"
    )


def _draw_by_inverse_cdf(
    options: DataFrame,
    key: str,
    draws: DataFrame,
    partition_cols: Sequence[str],
    seed: int,
) -> DataFrame:
    """Match each draw to the option whose CDF interval contains the draw's uniform value."""
    window = Window.partitionBy(*partition_cols)
    preceding_weight = F.sum("weight").over(window.orderBy(key)) - col("weight")
    lower_bounds = options.select(
        *partition_cols,
        (
            preceding_weight.cast("double")
            / F.sum("weight").over(window).cast("double")
        ).alias("point"),
        struct("*").alias("option"),
    )
    points = draws.select(
        *partition_cols, uniform(seed, key, "draw_no").alias("point"), "draw_no"
    )
    forward_fill_window = window.orderBy("point", "draw_no", "option").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        lower_bounds.unionByName(points, allowMissingColumns=True)
        .withColumn(
            "option", F.last("option", ignorenulls=True).over(forward_fill_window)
        )
        .filter(col("draw_no").isNotNull() & col("option").isNotNull())
        .select("draw_no", "option.*")
    )


def sample_per_row(
    rows: DataFrame,
    key: str,
    members: DataFrame,
    member_key: str,
    count: int,
    seed: int,
) -> DataFrame:
    """Sample ``count`` members of each row's pool without replacement, or all if there are fewer.

    Both inputs must have a ``pool`` column. Returns the row's key, a 1-based ``slot`` and the
    member's key. Members are indexed once and rows sample indices, so the cost is linear in the
    number of rows plus members.
    """
    indexed_members = with_position(
        members.select("pool", member_key).filter(col("pool").isNotNull()),
        ["pool", member_key],
    )
    pool_size = col("group_size")
    # Each draw is an index into the members not selected by earlier draws.
    draws = transform(
        array_repeat(pool_size, least(pool_size, lit(count)).cast("int")),
        lambda size, i: pmod(_hash(seed, "pool", key, i), size - i),
    )
    offset = aggregate(
        reverse(F.slice("draws", 1, col("turn"))),
        col("draw"),
        lambda index, prev_draw: index + (index >= prev_draw).cast("long"),
    )
    return (
        rows.join(group_spans(indexed_members, "pool"), "pool")
        .withColumn("draws", draws)
        .select(
            key, "first_position", "draws", posexplode("draws").alias("turn", "draw")
        )
        .select(key, "turn", (col("first_position") + offset).alias("position"))
        .join(indexed_members, "position")
        .select(key, (col("turn") + 1).cast("long").alias("slot"), member_key)
    )
