"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns. See
the operator each stage calls for how it handles nulls, empty texts and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import settings
from tillwise.llm.corpus import read_documents, run_stages
from tillwise.llm.jaccard import drop_near_duplicates
from tillwise.llm.mixing import Mixture
from tillwise.llm.packing import pack_pieces, compute_pool_count
from tillwise.llm.pii import redact_personal_data
from tillwise.llm.quality import filter_passing_docs
from tillwise.llm.tokens import token_pieces


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_passing_docs(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    mixture = Mixture(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_SCALE, settings.MAX_EPOCHS
    )
    return mixture.documents(epoch_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents: one row per piece, with ``ids``, ``sequence_id`` and ``offset``."""
    pieces = token_pieces(docs, settings.VOCABULARY, settings.SEQUENCE_TOKENS)
    return pack_pieces(pieces, settings.SEQUENCE_TOKENS, compute_pool_count(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(read_documents(spark, sf_dir), stages)
