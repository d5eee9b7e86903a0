"""Helpers for running per-text functions on the executors as Arrow UDFs."""

import io
import zipfile
from collections.abc import Callable, Collection, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.scratch import get_application_folder
from tillwise.session import apply_defaults
from tillwise.sources.files import Location

# An odd constant with well-distributed bits, used to combine and mix hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PACKAGE = "tillwise"
_prepared_app_ids: set[str] = set()


def text_udf(
    spark: SparkSession,
    func: Callable[..., object],
    return_type: str,
    preprocess: Callable[[pa.Array], Iterable] | None = None,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each text's UTF-8 bytes (empty for null).

    If given, ``preprocess`` maps each batch to one value per text, which ``func`` receives instead.
    """
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text) for text in (preprocess or utf8)(texts)], arrow_type
        )

    return arrow_udf(process_batch, return_type)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def hash_all(items: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each item that is deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors in case they lack it."""
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _modules(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, module.read_bytes())
    archive_location = Location(
        spark, f"{get_application_folder(spark)}/{_PACKAGE}-modules.zip"
    )
    archive_location.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_location.uri)
    _prepared_app_ids.add(sc.applicationId)


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
