"""Parquet directories bucketed by a key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. The tables registered here are external and can be
recreated from the directories at any time, so a store needs no persistent metastore.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.files import Location


class Buckets(NamedTuple):
    """A bucketing spec: rows are hashed on ``key`` into ``number`` buckets."""

    key: str
    number: int

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed files to a new directory."""
        table_name = f"tillwise_{uuid.uuid4().hex}"
        writer.bucketBy(self.number, self.key).saveAsTable(
            table_name, path=Location(spark, path).uri
        )
        spark.sql(f"DROP TABLE {table_name}")

    def read(
        self, spark: SparkSession, partitions: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read partition directories, each named ``<column>=<value>``, as one bucketed table."""
        uris = [Location(spark, path).uri for path in partitions]
        table_name = f"tillwise_{hashlib.sha256(repr(uris).encode()).hexdigest()[:32]}"
        base_path, _, first_partition = uris[0].rpartition("/")
        partition_col = first_partition.partition("=")[0]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_col}) CLUSTERED BY ({self.key}) INTO {self.number} BUCKETS"
            f" LOCATION {_sql_string_literal(base_path)}"
        )
        partition_clauses = (
            f"PARTITION ({partition_col} = {_sql_string_literal(unquote(uri.rpartition('=')[2]))})"
            f" LOCATION {_sql_string_literal(uri)}"
            for uri in uris
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
        return spark.table(table_name).select(*schema.names)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
