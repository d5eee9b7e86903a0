"""Utilities for combining and comparing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def content_digest(df: DataFrame) -> str:
    """Return a row count and checksum string that is independent of row order and partitioning."""
    row_hash = xxhash64(*df.columns).cast("decimal(28)")
    count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count} rows, digest {checksum}"
