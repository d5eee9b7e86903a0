"""Word shingles encoded as 64-bit integers that sort the corpus's rarest shingles first."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.corpus import stored_table
from tillwise.llm.words import word_hashes
from tillwise.llm.workers import HASH_MULTIPLIER, prepare_workers

_MAX_RARITY = 255

# Number of counters in each of the word and shingle tables, independent of corpus size.
_NUM_HASH_SLOTS = 2**20
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, counts binary"


@dataclass(frozen=True)
class ShingleOrder:
    """A total order on shingles of ``n`` words: by estimated frequency, then by hash.

    A similarity join returns the same result under any total order; this one keeps boilerplate and
    common phrases out of the prefixes. A shingle's rarity, in bits, is the sum of its word rarities,
    unless its own counter shows it to be more frequent. The two lookup tables take 2 MB.
    """

    n: int
    word_rarity: np.ndarray
    shingle_rarity: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, n: int) -> "ShingleOrder":
        """Estimate word and shingle frequencies with hashed counters in a single corpus scan."""
        prepare_workers(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            lambda batches: _count_shingles(batches, n), _STRIPE_SCHEMA
        )
        counts = np.zeros((_NUM_STRIPES, 2 * _NUM_HASH_SLOTS // _NUM_STRIPES), np.int64)
        # Materialising the sums frees the shuffle files, which hold every task's counters.
        totals = stored_table(
            partial_counts.repartition("stripe").mapInArrow(
                _sum_stripe_counts, _STRIPE_SCHEMA
            )
        )
        for stripe, sums in totals.rows.collect():
            counts[stripe] = np.frombuffer(sums, np.int64)
        totals.discard()
        word_counts, shingle_counts = counts.reshape(2, _NUM_HASH_SLOTS)

        def to_rarity(count: np.ndarray) -> np.ndarray:
            return (
                np.log2(max(word_counts.sum(), 1) / np.maximum(count, 1))
                .round()
                .astype(np.uint8)
            )

        # Most counters hold only noise from hash collisions between unrelated shingles.
        excess = shingle_counts - max(np.quantile(shingle_counts, 0.9), 1)
        return cls(
            n,
            to_rarity(word_counts),
            np.where(excess > 0, to_rarity(excess), _MAX_RARITY),
        )

    def sorted_set(self, text: bytes) -> np.ndarray:
        """Return the sorted distinct shingles: frequency in the high 8 bits, hash in the low 56."""
        return self.sorted_set_of(next(word_hashes(pa.array([text]))))

    def sorted_set_of(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``sorted_set``, but for precomputed word hashes."""
        shingles = _rolling_hash(hashes, self.n, HASH_MULTIPLIER)
        rarity_sums = _rolling_hash(
            self.word_rarity[_hashes_to_slots(hashes)].astype(np.uint64), self.n, 1
        )
        frequency = _MAX_RARITY - np.minimum(
            rarity_sums, self.shingle_rarity[_hashes_to_slots(shingles)]
        )
        ordered = np.sort(frequency << 56 | shingles >> 8)
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.int64) >> 16) & (_NUM_HASH_SLOTS - 1)


def _rolling_hash(values: np.ndarray, n: int, multiplier) -> np.ndarray:
    """Compute a polynomial hash per window of ``n`` values; shorter input forms a single window."""
    n = min(n, len(values))
    n_windows = len(values) - n + 1
    hashes = values[:n_windows]
    for offset in range(1, n):
        hashes = hashes * multiplier + values[offset : offset + n_windows]
    return hashes


def _count_shingles(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_HASH_SLOTS), np.int64)
    for batch in batches:
        for hashes in word_hashes(batch["text"]):
            np.add.at(counts[0], _hashes_to_slots(hashes), 1)
            # Fancy indexing increments each slot once per document, even if a shingle repeats.
            counts[1, _hashes_to_slots(_rolling_hash(hashes, n, HASH_MULTIPLIER))] += 1
    return _stripes_to_batches(dict(enumerate(counts.reshape(_NUM_STRIPES, -1))))


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            sums[stripe] += np.frombuffer(counts.as_buffer(), np.int64)
    return _stripes_to_batches(sums)


def _stripes_to_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for stripe, counts in stripes.items():
        if counts.any():
            yield pa.record_batch({"stripe": [stripe], "counts": [counts.tobytes()]})
