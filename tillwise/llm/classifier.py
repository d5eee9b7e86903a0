"""A weakly supervised quality classifier: a linear model on hashed features, with no manual labels.

``weak_labels`` combines the votes of heuristic labellers into a probability per document. A logistic
model learns those probabilities from hashed text features. It generalises beyond the labellers'
thresholds, and scoring takes a single scan with no shuffle.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task trains the
weights on its own shard of examples, and the updates are averaged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tillwise.llm.corpus import stored
from tillwise.llm.labellers import STANDARD_LABELLERS, Labeller, votes
from tillwise.llm.weak_labels import LabelModel
from tillwise.llm.workers import HASH_MULTIPLIER, hash_all, text_udf
from tillwise.scratch import scope

_FEATURE_BITS = 18

# Byte to character class: lowercase (plus non-ASCII), uppercase or digit. Others map to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")

_SHARD_ROWS = 2000
_MIXING_STEPS = 3
_UPDATES_PER_STEP = 6000
_LEARNING_RATE = 0.5
_ADAGRAD_INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class QualityScorer:
    """A model with hashed feature ``weights`` (2 MB) and the ``label_model`` used to train them."""

    weights: np.ndarray
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = STANDARD_LABELLERS,
        max_training_rows: int = 20_000,
        seed: int = 0,
    ) -> "QualityScorer":
        """Fit the label model on all rows, then train on a sample of up to ``max_training_rows``.

        Sampling is deterministic, using a hash of ``doc_id``. Rows with the same id, including
        null, are deduplicated to one example. An empty corpus yields a model that predicts 0.5.
        """
        label_model = LabelModel.fit(docs, labellers)
        keyed_df = docs.select(xxhash64(lit(seed), "doc_id").alias("key"), "text")
        sample_keys_df = (
            keyed_df.select("key").distinct().orderBy("key").limit(max_training_rows)
        )
        sample_size, max_key = sample_keys_df.agg(count("*"), F.max("key")).first()
        n_shards = math.ceil(sample_size / _SHARD_ROWS)

        sample_df = (
            keyed_df.filter(col("key") <= max_key)
            .groupBy("key")
            .agg(F.max("text").alias("text"))
        )
        features_udf = text_udf(
            docs.sparkSession, features, "struct<at array<int>, value array<float>>"
        )
        label_udf = text_udf(
            docs.sparkSession, partial(_weak_label, label_model), "double"
        )
        examples_df = sample_df.select(
            pmod("key", lit(max(n_shards, 1))).alias("shard"),
            "key",
            label_udf("text").alias("target"),
            features_udf("text").alias("features"),
        )
        with scope(docs.sparkSession):
            examples_df, weights = stored(examples_df), np.zeros(2**_FEATURE_BITS)
            for _ in range(_MIXING_STEPS if sample_size else 0):
                weights = weights + _sum_weight_updates(examples_df, weights) / n_shards
        return cls(weights, label_model)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``quality_score`` in [0, 1] and a ``kept`` flag for scores at or above the threshold.

        Scores depend only on the text, so every row is scored. Blank or null text scores 0.
        """
        score_udf = text_udf(
            docs.sparkSession, partial(_score_text, self.weights), "double"
        )
        scored_df = docs.withColumn("quality_score", score_udf("text"))
        return scored_df.withColumn("kept", col("quality_score") >= threshold)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed features from a text as sparse indices and values.

    There are three L2-normalized groups: words, character class trigrams, and word bigram
    frequencies within the text (bucketed by powers of two).
    """
    words = hash_all(text.lower().split())
    shape = _BYTE_SHAPE_TABLE.take(np.frombuffer(b" " + text + b" ", np.uint8))
    _, bigram_counts = np.unique(
        words[:-1] * HASH_MULTIPLIER + words[1:], return_counts=True
    )
    freq_buckets = np.repeat(np.frexp(bigram_counts)[1], bigram_counts).astype(
        np.uint64
    )

    indices, values = [], []
    for group in (
        words,
        shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:],
        freq_buckets << 24,
    ):
        hash_buckets = (group * HASH_MULTIPLIER >> (64 - _FEATURE_BITS)).astype(
            np.int32
        )
        group_indices, counts = np.unique(hash_buckets, return_counts=True)
        indices.append(group_indices)
        values.append(np.sqrt(counts / max(len(group), 1), dtype=np.float32))
    return np.concatenate(indices), np.concatenate(values)


def _weak_label(model: LabelModel, text: bytes) -> float:
    return model.posterior(np.array(votes(model.labellers, text)))


def _predict_probability(
    weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> float:
    return 0.5 + 0.5 * math.tanh(0.5 * (weights[indices] * values).sum())


def _score_text(weights: np.ndarray, text: bytes) -> float:
    return _predict_probability(weights, *features(text)) if text.strip() else 0.0


def _sum_weight_updates(examples_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(weights, shard)

    updates_df = examples_df.groupBy("shard").applyInArrow(
        train, "at long, change double"
    )
    # Sum as decimals so that the result does not depend on the order in which shards arrive.
    update_sum = (
        F.sum(col("change").cast("decimal(18,9)")).cast("double").alias("change")
    )
    by_feature = updates_df.groupBy("at").agg(update_sum).toArrow()
    total_updates = np.zeros_like(weights)
    total_updates[by_feature["at"].to_numpy()] = by_feature["change"].to_numpy()
    return total_updates


def _train_shard(initial_weights: np.ndarray, shard: pa.Table) -> pa.Table:
    """Run AdaGrad with cross-entropy loss on a shard's soft labels; return non-zero weight deltas."""
    shard = shard.sort_by("key")
    examples = [
        (row["at"].values.to_numpy(), row["value"].values.to_numpy(), target)
        for row, target in zip(shard["features"], shard["target"].to_pylist())
    ]
    weights = initial_weights.copy()
    grad_sq_sum = np.full_like(initial_weights, _ADAGRAD_INITIAL_ACCUMULATOR)
    for indices, values, target in examples * math.ceil(
        _UPDATES_PER_STEP / len(examples)
    ):
        gradient = (_predict_probability(weights, indices, values) - target) * values
        grad_sq_sum[indices] += gradient**2
        weights[indices] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices])
    changed_indices = np.flatnonzero(weights != initial_weights)
    return pa.table(
        {"at": changed_indices, "change": (weights - initial_weights)[changed_indices]}
    )
