"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also
has accurate size statistics, so Spark broadcasts it only when it is under the broadcast threshold
and otherwise uses a shuffle join, in which skewed keys can be split.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwise.session import is_local
from tillwise.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def get_application_folder(spark: SparkSession) -> str:
    """Return the application's scratch directory, created on first use and deleted on exit."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    key = (context.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            parent = (
                checkpoint_dir.rstrip("/")
                if checkpoint_dir
                else f"file://{tempfile.gettempdir()}"
            )
            app_dir = f"{parent}/tillwise-{uuid.uuid4().hex}"
            Location(spark, app_dir).make_temporary_folder()
            _application_folders[key] = app_dir
        return _application_folders[key]


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing ``scope`` or else on application exit."""
    return f"{_scope.get() or get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the ``with`` block when it exits."""
    scope_dir = new_folder(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Location(spark, scope_dir).delete()


class ScratchTable:
    """A DataFrame computed once and written to scratch storage.

    ``rows`` reads it back, using ``spark`` if provided. Aggregates passed by keyword are observed
    during the write, without a second pass, and exposed in ``metrics``.
    """

    def __init__(
        self, source: DataFrame, spark: SparkSession | None = None, **metrics: Column
    ):
        self._spark = spark or source.sparkSession
        self._folder = new_folder(self._spark, "rows")
        observation = Observation()
        if metrics:
            source = source.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        source.write.parquet(self._folder)
        self.metrics = observation.get if metrics else {}
        self.rows = self._spark.read.schema(source.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's files early. ``rows`` cannot be read afterwards."""
        Location(self._spark, self._folder).delete()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly compute ``rows`` and return a DataFrame that reads the stored result."""
    return ScratchTable(rows, spark).rows
