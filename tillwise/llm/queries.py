"""The corpus operators as named queries: each takes ``(spark, corpus_dir)`` and reads a whole table.

Queries expressible in SQL have a DuckDB equivalent in ``sql/``, which the tests compare against.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tillwise.llm import settings
from tillwise.llm.classifier import QualityScorer
from tillwise.llm.corpus import read_documents, stored
from tillwise.llm.expressions import null_to_empty
from tillwise.llm.jaccard import jaccard_join
from tillwise.llm.mixing import Mixture
from tillwise.llm.packing import pack_pieces, compute_pool_count
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.pii import find_personal_data
from tillwise.llm.pii_spans import PII_FORMATS
from tillwise.llm.quality import apply_rules
from tillwise.llm.sharding import assign_shards, document_size_bytes
from tillwise.llm.tokens import token_pieces


def duckdb_sql(name: str) -> str:
    """Load a DuckDB query from ``sql/``. The query expects a view named ``documents``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, its failed rules, and whether it is too short or repetitive."""
    base_failed = expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return apply_rules(read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return the cleaned text with removal stats."""
    cleaned = remove_repeated_passages(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "shared_chars", "removed_chars", "removed_spans", "text"
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct links."""
    docs = read_documents(spark, corpus_dir)
    return jaccard_join(docs, settings.JOIN_SHINGLE_WORDS, settings.JOIN_THRESHOLD)


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the fixed-format spans."""
    kinds = [pii_format.kind for pii_format in PII_FORMATS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_personal_data(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how many words the default source mixture samples from each document."""
    docs = read_documents(spark, corpus_dir)
    return Mixture(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_SCALE, settings.MAX_EPOCHS
    ).ledger()


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, corpus_dir)
    pieces = token_pieces(docs, settings.VOCABULARY, settings.SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, settings.SEQUENCE_TOKENS, compute_pool_count(docs))


def hilbert_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes and clustered by source, language and size."""
    doc_metadata = read_documents(spark, corpus_dir).select(
        "doc_id",
        "source",
        "lang",
        document_size_bytes().alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    balance_by = "bytes"
    dimensions = ["source", "lang", "size"]
    return assign_shards(
        stored(doc_metadata), dimensions, settings.SHARDS, balance_by, "size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(balance_by).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a classifier on the corpus and return each document's score and ``kept`` flag."""
    docs = read_documents(spark, corpus_dir)
    return QualityScorer.fit(docs).score(docs).select("doc_id", "quality_score", "kept")
