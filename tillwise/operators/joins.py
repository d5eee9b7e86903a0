"""A salted join that splits skewed keys by their exact row counts.

Spark splits a skewed key by its compressed size in bytes. Narrow rows that repeat the key compress
so well that it is split too coarsely or not at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwise.scratch import ScratchTable

ROWS_PER_TASK = 100_000


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join on ``key``, with at most about ``ROWS_PER_TASK`` rows of any one key per task.

    ``right`` must have one row per key. Rows of ``left`` are salted by hashing column ``salt_by``.
    """
    num_salts = left.groupBy(key).agg(ceil(count("*") / ROWS_PER_TASK).alias("salts"))
    skewed_keys = ScratchTable(num_salts.filter(col("salts") > 1), keys=count(key))
    if not skewed_keys.metrics["keys"]:
        return left.join(right, key)
    num_salts = coalesce("salts", lit(1))
    salted = left.join(skewed_keys.rows, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = right.join(skewed_keys.rows, key, "left").withColumn("salt", all_salts)
    return salted.join(replicated, [key, "salt"]).drop("salt", "salts")
