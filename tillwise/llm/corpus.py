"""Corpus readers, plus checkpointing and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, wraps
from inspect import signature

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillwise.scratch import ScratchTable, new_folder, scope
from tillwise.session import enable_adaptive_execution
from tillwise.sources.files import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    enable_adaptive_execution(spark)
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    enable_adaptive_execution(spark)
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    Otherwise those files remain until garbage collection, and a job needs disk space for all of its
    steps at once.
    """
    return stored_table(df).rows


def stored_table(df: DataFrame) -> ScratchTable:
    """Checkpoint ``df`` like ``stored``, but return a table handle that can be discarded early."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return ScratchTable(df)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to checkpoint its result and delete its intermediate tables.

    These can be as large as the corpus, and would otherwise accumulate until the application ends.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = signature(operator).bind(*args, **kwargs).args[0].sparkSession
        return _write_result(
            spark, partial(operator, *args, **kwargs), new_folder(spark, "rows")
        )

    return wrapper


def run_stages(
    docs: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages to ``docs`` in order, writing each result as Parquet and reading it back.

    After each write, the stage's intermediate tables and the previous result are deleted, so the
    largest stage determines peak disk usage. The source table of ``docs`` is never modified.
    """
    spark, previous_dir = docs.sparkSession, None
    for stage in stages:
        output_dir = new_folder(spark, "stage")
        docs = _write_result(spark, partial(stage, docs), output_dir)
        if previous_dir:
            Location(spark, previous_dir).delete()
        previous_dir = output_dir
    return docs


def _write_result(
    spark: SparkSession, build: Callable[[], DataFrame], output_dir: str
) -> DataFrame:
    with scope(spark):
        result_df = build()
        with _shuffle_cleanup_enabled(spark):
            result_df.write.parquet(output_dir)
    return spark.read.schema(result_df.schema).parquet(output_dir)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    enable_adaptive_execution(spark)
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    struct_name = unique_column_name(df, "record")
    df = df.withColumn(struct_name, struct_col)
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a single struct column to avoid column name collisions.

    ``join_keys`` maps columns of ``lookup_df`` to the expressions they must match, using null-safe
    equality. Return the joined DataFrame and the name of the struct column.
    """
    struct_name = unique_column_name(df, "facts")
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(struct_name))
    # Compute the join keys first, so that columns used only to derive them are not shuffled.
    key_names = {field: unique_column_name(df, f"key_{field}") for field in join_keys}
    keyed_df = df.withColumns(
        {key_names[field]: expr for field, expr in join_keys.items()}
    )
    conditions = [
        col(struct_name)[field].eqNullSafe(col(key_names[field])) for field in join_keys
    ]
    return (
        keyed_df.join(struct_df, conditions, "left").drop(*key_names.values()),
        struct_name,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
