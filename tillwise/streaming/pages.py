"""Partitioned state tables for streaming lookups, so a batch touches only the partitions it needs."""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillwise.sources.tables import TableFolder, TableWrite

PAGE = "page"

# A partition is compacted once it has accumulated this many writes.
MAX_PAGE_LAYERS = 24


@dataclass(frozen=True)
class PagedTable:
    """A table partitioned by the string column ``page``, such as a day or a hash bucket.

    A batch reads the partitions it needs and appends its rows to them as a new delta layer.
    ``merge`` reduces rows from several layers to their current state.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def add(self, tables: TableFolder, rows: DataFrame) -> TableWrite:
        """Return a write that appends ``rows`` and compacts partitions with too many layers."""
        folders = tables.folders(self.name) if self.name in tables else []
        layer_counts = Counter(folder.rpartition("=")[2] for folder in folders)
        pages_to_compact = [
            page for page, count in layer_counts.items() if count >= MAX_PAGE_LAYERS
        ]
        if pages_to_compact:
            rows = self.merge(
                tables.read(self.name, pages_to_compact).unionByName(rows)
            )
        return TableWrite(
            self.name,
            rows.hint("rebalance", PAGE),
            partition_by=PAGE,
            partitions=pages_to_compact,
        )


def with_hashed_page(rows: DataFrame, key: str, pages: int) -> DataFrame:
    """Add the ``page`` partition column by hashing ``key`` into ``pages`` buckets."""
    return rows.withColumn(PAGE, pmod(xxhash64(key), lit(pages)).cast("string"))
