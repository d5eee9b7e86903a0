"""Vectorised tokenisation and word hashing for batches of text, with ASCII-only lowercasing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.workers import HASH_MULTIPLIER, hash_all, utf8

# The mask at index n keeps the first n bytes of a little-endian uint64.
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Keep chunks small: the intermediate arrays are about 20 times the size of the input text.
_BYTES_PER_CHUNK = 2**19


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into one or more chunks of whole texts, each small unless one text is large."""
    end_offsets = (
        pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy().cumsum()
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // _BYTES_PER_CHUNK)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


class WordIndex:
    """Dictionary-encoded words for a batch of texts.

    ``hashes`` and ``lengths`` hold the XXH3 hash and byte length of each distinct word. ``terms``
    holds each token's index into those arrays, and ``bounds`` holds the per-text offsets into
    ``terms``. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pa.array([text.lower() for text in utf8(texts)], pa.large_binary())
        tokens = pc.ascii_split_whitespace(lowercased.view(pa.large_string()))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary())
        self.hashes = hash_all(vocabulary.to_numpy(zero_copy_only=False))
        self.lengths = pc.binary_length(vocabulary).to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        terms = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        is_empty = (self.lengths == 0)[terms]
        self.terms = terms[~is_empty]
        self.bounds = offsets - np.flatnonzero(is_empty).searchsorted(offsets)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's 64-bit word hashes in order. Cheaper than building a ``WordIndex``.

    Words of up to 16 bytes are hashed by reading them as two uint64 values and mixing their bits.
    """
    for chunk in iter_text_chunks(texts):
        yield from _word_hashes(chunk)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    lowercased = [text.lower() for text in utf8(texts)]
    buffer = b" ".join([b"", *lowercased, b" " * 16])
    byte_view = np.frombuffer(buffer, np.uint8)
    is_space = (byte_view == 32) | ((byte_view >= 9) & (byte_view <= 13))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = _mix_bits(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    second_blocks = (
        uint64_view[starts[over_8_bytes] + 8]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = _mix_bits(hashes[over_8_bytes]) ^ second_blocks
    over_16_bytes = np.flatnonzero(lengths > 16)
    spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = hash_all([buffer[start:end] for start, end in spans])
    hashes = _mix_bits(hashes)
    bounds = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    )
    return [hashes[start:end] for start, end in pairwise(bounds.tolist())]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on every input bit."""
    for _ in range(2):
        values = values ^ (values >> 32)
        values *= HASH_MULTIPLIER
    return values ^ (values >> 32)
