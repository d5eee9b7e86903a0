"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and a chunk starts at every word where
the hash is a local minimum. Boundaries depend only on nearby text, so a passage is chunked the same
way wherever it appears, and an insertion changes only the chunks it touches. Chunks are then matched
by digest: the shuffle carries 16 bytes per chunk, and map-side aggregation reduces even a passage
found in a third of the corpus to one row per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, explode, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.llm.corpus import (
    left_join_as_struct,
    stored,
    stores_result,
    with_struct_fields,
    with_text,
)
from tillwise.llm.workers import hash_all, text_udf, utf8

MIN_WORDS = 20

# A 16-bit gear hash: each byte shifts it by one bit, so it depends on the last 16 bytes.
_GEAR_HASH_TABLE = hash_all([bytes([byte]) for byte in range(256)]).astype(np.uint16)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

_RESULT_SCHEMA = """text string, shared_chars long, removed_chars long,
    removed_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class Chunks:
    """The chunks of a text. Chunk ``i`` covers words ``bounds[i]`` to ``bounds[i + 1]``, exclusive."""

    word_starts: np.ndarray
    word_ends: np.ndarray
    bounds: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, text: bytes, reach: int, min_words: int = MIN_WORDS) -> "Chunks":
        """Split at hash minima within ``reach`` words, about once every ``2 * reach + 1`` words.

        Text that repeats within that window has no unique minimum. If the repetition lasts at least
        ``min_words`` words, every tied minimum becomes a boundary, so that runs of any length match.
        """
        data = np.frombuffer(text, np.uint8)
        word_boundaries = np.flatnonzero(
            np.diff(_IS_SPACE.take(data), prepend=True, append=True)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]

        rolling_hash = _GEAR_HASH_TABLE.take(data)
        for shift in (1, 2, 4, 8):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        word_hashes = rolling_hash[starts]
        is_boundary = np.ones(len(starts), bool)
        is_tied = np.zeros(len(starts), bool)
        for distance in range(1, reach + 1):
            is_lower = word_hashes[distance:] < word_hashes[:-distance]
            is_boundary[distance:] &= is_lower
            is_boundary[:-distance] &= ~is_lower
            ties = word_hashes[distance:] == word_hashes[:-distance]
            is_tied[distance:] |= ties
            is_tied[:-distance] |= ties
        is_periodic = _long_run_mask(is_tied, min_words)
        if is_periodic.any():
            windows = sliding_window_view(
                np.pad(word_hashes, reach, "edge"), 2 * reach + 1
            )
            is_boundary |= is_periodic & (word_hashes == windows.min(axis=1))
        is_boundary[:1] = True

        bounds = np.append(np.flatnonzero(is_boundary), len(starts))
        spans = zip(starts[bounds[:-1]].tolist(), ends[bounds[1:] - 1].tolist())
        digests = hash_all([text[start:end] for start, end in spans])
        # Invert digests in periodic runs so they do not match the same word or two in isolation.
        np.invert(
            digests,
            out=digests,
            where=is_periodic[bounds[:-1]] & is_periodic[bounds[1:] - 1],
        )
        return cls(starts, ends, bounds, digests.view(np.int64))

    def runs(self, digests: np.ndarray, min_words: int) -> list[tuple[int, int]]:
        """Return byte spans of at least ``min_words`` words whose chunks all match ``digests``."""
        is_match = np.isin(self.digests, digests)
        run_bounds = self.bounds[
            np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        ]
        return [
            (self.word_starts[start], self.word_ends[stop - 1])
            for start, stop in zip(run_bounds[::2], run_bounds[1::2])
            if stop - start >= min_words
        ]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, reach: int = 2
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a smaller id.

    Single chunks can repeat by chance, so only runs of duplicate chunks with at least ``min_words``
    words count. Words at either end of a passage are kept if they share a chunk with other text.

    Adds ``removed_spans`` (code point offsets in the original text, end exclusive), ``removed_chars``
    and ``shared_chars``, which covers passages found in any other document, earlier or later. All
    rows are preserved, and null text stays null. Duplicates within a document or between rows with
    the same id are not removed. Rows with a null id are excluded from matching and left unchanged.
    """
    if min_words < 1 or reach < 1:
        raise ValueError("min_words and reach must be positive")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def deduplicate(
        texts: pa.Array, introduced: pa.Array, repeated: pa.Array
    ) -> pa.Array:
        return pa.array(
            _remove_repeated_chunks(texts, introduced, repeated, min_words, reach),
            arrow_type,
        )

    df, shared_col = left_join_as_struct(
        docs, _find_shared_chunks(docs, min_words, reach), {"doc_id": col("doc_id")}
    )
    df = with_struct_fields(
        df,
        deduplicate("text", col(shared_col)["introduced"], col(shared_col)["repeated"]),
    )
    return with_text(df.drop(shared_col), col("text"))


@stores_result
def _find_shared_chunks(docs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Return each document's shared digests, as ``introduced`` (first occurrence) or ``repeated``."""

    def compute_distinct_digests(text: bytes) -> np.ndarray:
        sorted_digests = np.sort(Chunks.of(text, reach, min_words).digests)
        return np.concatenate(
            [
                sorted_digests[:1],
                sorted_digests[1:][sorted_digests[1:] != sorted_digests[:-1]],
            ]
        )

    digests_udf = text_udf(docs.sparkSession, compute_distinct_digests, "array<long>")
    doc_digests = docs.where("doc_id is not null").select(
        "doc_id", digests_udf("text").alias("digests")
    )
    chunks = stored(doc_digests).select("doc_id", explode("digests").alias("digest"))

    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = stored(doc_id_ranges.where("first < last").drop("last"))
    is_first = col("doc_id") == col("first")
    return (
        chunks.join(shared_digests, "digest")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_first, col("digest"))).alias("introduced"),
            collect_set(when(~is_first, col("digest"))).alias("repeated"),
        )
    )


def _remove_repeated_chunks(
    texts: pa.Array,
    introduced: pa.Array,
    repeated: pa.Array,
    min_words: int,
    reach: int,
) -> Iterator[tuple]:
    for original, text, introduced_digests, repeated_digests in zip(
        texts, utf8(texts), introduced, repeated
    ):
        if not (text and repeated_digests.is_valid):
            yield text if original.is_valid else None, 0, 0, []
            continue
        chunks = Chunks.of(text, reach, min_words)
        shared_spans = chunks.runs(
            np.concatenate([introduced_digests.values, repeated_digests.values]),
            min_words,
        )
        shared_chars = sum(len(_decode(text[start:end])) for start, end in shared_spans)
        removed_spans = (
            chunks.runs(repeated_digests.values.to_numpy(), min_words)
            if shared_spans
            else []
        )

        # Segments alternate between kept and removed, starting and ending with a kept segment.
        offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
        segments = [_decode(text[start:end]) for start, end in pairwise(offsets)]
        char_ends = np.cumsum([len(segment) for segment in segments]).tolist()
        char_spans = list(zip(char_ends[::2], char_ends[1::2]))
        yield "".join(segments[::2]), shared_chars, sum(
            map(len, segments[1::2])
        ), char_spans


def _long_run_mask(flags: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the runs of at least ``min_length`` consecutive true flags."""
    mask = np.zeros(len(flags), bool)
    if np.count_nonzero(flags) >= min_length:
        runs = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, stop in runs[runs[:, 1] - runs[:, 0] >= min_length]:
            mask[start:stop] = True
    return mask


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")
