"""Atomic multi-table commits, so that readers never see a partial write.

Spark's overwrite mode deletes a table before writing the new one, and cannot update two tables
atomically. Here every write goes to a new folder, and a small manifest file, written last, records
which folders are current::

    <root>/<table>/table_version=<number>-<random>/[<column>=<value>/]part-*
    <root>/_manifests/<number>.json

An interrupted job leaves the previous manifest in effect and can safely be rerun. Nothing is ever
deleted or overwritten. A root supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tillwise.session import map_concurrently
from tillwise.sources.buckets import Buckets
from tillwise.sources.files import Location
from tillwise.sources.literals import create_literal_df

# An upserted table is compacted once it has accumulated this many writes.
MAX_UPSERT_LAYERS = 32

# A manifest lists at most this many appends to a table, and points to an earlier manifest for the
# rest. It would otherwise grow with every micro-batch.
MAX_LISTED_APPENDS = 256

# Spark's folder name for a partition value that is null or empty.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# CSV exports have no manifest, so they move the folders they replace here.
SUPERSEDED = "_superseded"

_VERSION = "table_version"


class WriteError(RuntimeError):
    """Raised when computing or writing the rows of ``table`` fails. Nothing is published."""

    def __init__(self, table: str):
        super().__init__(f"Could not write table {table!r}")
        self.table = table


@dataclass(frozen=True)
class TableWrite:
    """A write to one table. It overwrites the table unless one of these is set:

    * ``append``: append the rows, unpartitioned.
    * ``partitions``: overwrite only these partitions of the ``partition_by`` column, and append
      to any others.
    * ``upsert_key``: upsert on this key. Rows matching the SQL condition ``delete_when`` delete
      the existing rows with their key. Only the changed rows are written.

    A partitioned table may also have ``buckets``, which every write to it must specify identically.
    """

    table: str
    rows: DataFrame
    append: bool = False
    partition_by: str | None = None
    partitions: Collection | None = None
    buckets: Buckets | None = None
    upsert_key: str | None = None
    delete_when: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if sum(map(bool, (self.append, self.partition_by, self.upsert_key))) > 1:
            raise ValueError(
                "A write takes only one of append, partition_by and upsert_key"
            )
        if self.buckets and not self.partition_by:
            raise ValueError("Buckets need partition_by")


class TableFolder:
    """Catalog of the tables published under one root, as of the latest manifest when opened.

    ``notes`` holds small JSON metadata values committed together with the tables, such as the
    last micro-batch ID. Changes to it are committed by the next ``publish``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = f"{self.root}/_manifests"
        self._number, self._tables, self.notes = 0, {}, {}
        if latest_file := Location(spark, self._manifests).last_child("*.json"):
            self._adopt(self._read_manifest(int(latest_file.removesuffix(".json"))))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the folders that hold a table's current data files, for external readers."""
        entries = [self._entry(table)]
        while previous_number := entries[0]["continues"]:
            entries.insert(0, self._read_manifest(previous_number)["tables"][table])
        return [
            f"{self.root}/{table}/{folder}"
            for entry in entries
            for folder in entry["folders"]
        ]

    def buckets(self, table: str) -> Buckets | None:
        """Return a table's bucket spec, or ``None`` if it is not bucketed."""
        buckets = self._entry(table).get("buckets")
        return Buckets(*buckets) if buckets else None

    def superseded(self) -> list[str]:
        """Return the unreferenced folders left by older writes and exports, and by failed writes.

        Storage lifecycle rules can expire them once no reader or writer is using them.
        """
        superseded_dir = f"{self.root}/{SUPERSEDED}"
        unreferenced = [
            f"{superseded_dir}/{export}"
            for export in Location(self.spark, superseded_dir).children("*")
        ]
        for table in Location(self.spark, self.root).children("*"):
            table_dir = f"{self.root}/{table}/"
            active_folders = self.folders(table) if table in self else []
            active_versions = {
                folder.removeprefix(table_dir).split("/")[0]
                for folder in active_folders
            }
            versions = Location(self.spark, table_dir).children(f"{_VERSION}=*")
            unreferenced += [
                table_dir + version
                for version in versions
                if version not in active_versions
            ]
        return unreferenced

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table's current rows, optionally pruned to the given partition values."""
        entry = self._entry(table)
        folders = self.folders(table)
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        if not entry["upsert_key"]:
            return self._scan(table, folders)
        rows = self._scan(table, folders[:1])
        if delta_folders := folders[1:]:
            latest_changes = (
                self._scan(table, delta_folders, _VERSION)
                .groupBy(entry["upsert_key"])
                .agg(max_by(struct(*rows.columns), _VERSION).alias("row"))
            )
            rows = _upsert(rows, latest_changes.select("row.*"), entry["upsert_key"])
        return _exclude_rows(rows, entry["delete_when"])

    def read_or_empty(
        self, table: str, schema: StructType | str, partitions: Collection | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table is missing."""
        if table in self:
            return self.read(table, partitions)
        return create_literal_df(self.spark, [], schema)

    def publish(self, *writes: TableWrite, **notes) -> None:
        """Run the writes concurrently, then commit them and the notes atomically."""
        number = self._number + 1
        version = f"{_VERSION}={number:010d}-{uuid.uuid4().hex[:8]}"
        entries = map_concurrently(
            self.spark, lambda write: self._run(write, version), writes
        )
        manifest = {
            "number": number,
            "tables": self._tables
            | {write.table: entry for write, entry in zip(writes, entries)},
            "notes": self.notes | notes,
        }
        temp_file = Location(self.spark, f"{self._manifests}/{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(manifest))
        temp_file.move_to(self._manifest_path(number))
        self._adopt(manifest)

    def prepare(self, *writes: TableWrite) -> None:
        """Run the writes concurrently now, staging them for the next ``publish`` to commit."""
        version = f"{_VERSION}={self._number + 1:010d}-{uuid.uuid4().hex[:8]}"
        entries = map_concurrently(
            self.spark, lambda write: self._run(write, version), writes
        )
        self._tables = self._tables | {
            write.table: entry for write, entry in zip(writes, entries)
        }

    def start_over(self) -> None:
        """Reset the catalog so that the next ``publish`` omits all existing tables and notes."""
        self._tables, self.notes = {}, {}

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.publish(TableWrite(table, rows))
        return self.read(table)

    def _manifest_path(self, number: int) -> str:
        return f"{self._manifests}/{number:010d}.json"

    def _read_manifest(self, number: int) -> dict:
        return json.loads(Location(self.spark, self._manifest_path(number)).read_text())

    def _adopt(self, manifest: dict) -> None:
        self._number, self._tables = manifest["number"], manifest["tables"]
        self.notes = manifest["notes"]

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"No table {table!r} is published in {self.root}")
        return self._tables[table]

    def _scan(self, table: str, folders: list[str], *extra_columns: str) -> DataFrame:
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return create_literal_df(self.spark, [], schema)
        if buckets := self.buckets(table):
            return buckets.read(self.spark, folders, schema)
        reader = self.spark.read.options(
            basePath=f"{self.root}/{table}", **entry["options"]
        )
        columns = ["`" + name.replace("`", "``") + "`" for name in schema.names]
        return reader.load(folders, entry["format"], schema).select(
            *columns, *extra_columns
        )

    def _run(self, write: TableWrite, version: str) -> dict:
        """Write the data files and return the table's next manifest entry."""
        retained_folders, previous_number = self._kept_by(write)
        if write.upsert_key and len(retained_folders) >= MAX_UPSERT_LAYERS:
            compacted = _upsert(self.read(write.table), write.rows, write.upsert_key)
            write = replace(write, rows=_exclude_rows(compacted, write.delete_when))
            retained_folders = []
        target = f"{self.root}/{write.table}/{version}"
        writer = write.rows.write.format(write.format).options(**write.options)
        try:
            if write.buckets:
                write.buckets.save(
                    self.spark, writer.partitionBy(write.partition_by), target
                )
            else:
                writer.save(target, partitionBy=write.partition_by)
        except (PySparkException, Py4JJavaError) as error:
            raise WriteError(write.table) from error
        new_folders = [version]
        if write.partition_by:
            written_partitions = Location(self.spark, target).children(
                f"{write.partition_by}=*"
            )
            new_folders = [f"{version}/{partition}" for partition in written_partitions]
        return {
            "folders": retained_folders + new_folders,
            "continues": previous_number,
            "schema": write.rows.schema.jsonValue(),
            "format": write.format,
            "options": dict(write.options),
            "buckets": write.buckets,
            "upsert_key": write.upsert_key,
            "delete_when": write.delete_when,
        }

    def _kept_by(self, write: TableWrite) -> tuple[list[str], int | None]:
        """Return the folders a write retains and the number of any manifest listing older ones."""
        entry = self._tables.get(write.table, {"folders": [], "continues": None})
        if write.append and len(entry["folders"]) >= MAX_LISTED_APPENDS:
            return [], self._number
        if write.append or write.upsert_key:
            return entry["folders"], entry["continues"]
        if write.partitions is None:
            return [], None
        overwritten = set(_filter_partition_folders(entry["folders"], write.partitions))
        return [
            folder for folder in entry["folders"] if folder not in overwritten
        ], None


def _filter_partition_folders(folders: list[str], partitions: Collection) -> list[str]:
    """Return the folders whose partition value is in ``partitions``."""
    partition_values = set(map(_format_partition_value, partitions))
    return [
        folder
        for folder in folders
        if unquote(folder.rpartition("=")[2]) in partition_values
    ]


def _format_partition_value(value: object) -> str:
    if value is None or value == "":
        return NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)


def _upsert(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return changes.unionByName(rows.join(changes, key, "left_anti"))


def _exclude_rows(rows: DataFrame, condition: str | None) -> DataFrame:
    return rows.filter(f"({condition}) IS NOT TRUE") if condition else rows
