"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillwise.llm.workers import prepare_workers, utf8

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, salt long"

# Most words are Latin letters, optionally followed by punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^(?P<letters>{_LETTER}+)(?P<marks>[.,:;!?]*)$"
_WORDS_PER_CALL = 256
_EMPTY_IDS = pa.scalar(b"", pa.large_binary())


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file, which must be at the same path on every executor.

    A relative ``file`` is resolved against ``TOKENIZER_DIR``. ``end_id`` is appended to each
    document. Set ``wordwise`` if the tokenizer drops whitespace, splits on it and around each run of
    letters, and marks the last token of a word. Each distinct word in a batch is then encoded once,
    which gives the same ids several times faster.
    """

    file: str
    end_id: int
    wordwise: bool = False

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each text as little-endian uint32 token ids, followed by ``end_id``."""
        encoder = _get_encoder(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), self.file)
        )
        encoded = encoder.word_by_word(texts) if self.wordwise else encoder.whole(texts)
        return (ids.as_py() + pack("<I", self.end_id) for ids in encoded)


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, max_tokens: int) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_tokens`` tokens.

    Each row has ``doc_id``, a zero-based ``piece``, its ``start`` offset, ``length`` and ``ids``.
    Only documents longer than ``max_tokens`` are split, into full pieces and a remainder. Null or
    empty text encodes to just the end id. Every row is encoded, even with a null or duplicate id.
    ``salt`` distinguishes rows that repeat an id within a batch and is 0 otherwise.
    """
    if max_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(_PIECE_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salt_counter = count((TaskContext.get().partitionId() << 32) + 1)
        for batch in batches:
            pieces, seen = [], set()
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"])
            ):
                salt = next(salt_counter) if doc_id in seen else 0
                seen.add(doc_id)
                for piece, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_tokens)
                ):
                    piece_ids = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            piece,
                            start,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                            salt,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, to_arrow_type(schema))
            )

    return docs.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


class _Encoder:
    """Encodes Arrow arrays of text as packed token ids, treating nulls as empty strings."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)

    def whole(self, texts: pa.Array) -> pa.Array:
        def encode(text: bytes) -> bytes:
            ids = self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            return pack(f"<{len(ids)}I", *ids)

        return pa.array([encode(text) for text in utf8(texts)], pa.large_binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        ids = _encode_distinct_values(self._words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), _EMPTY_IDS)

    def _words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        prefix_ids = _encode_distinct_values(self._letter_runs, letters).fill_null(
            _EMPTY_IDS
        )
        remainder_ids = _encode_distinct_values(
            self.whole, pc.coalesce(punctuation, words)
        )
        return pc.binary_join_element_wise(prefix_ids, remainder_ids, _EMPTY_IDS)

    def _letter_runs(self, runs: pa.Array) -> pa.Array:
        """Batch-encode letter runs with the model alone, then split the ids at end-of-word tokens."""
        strings = runs.to_numpy(zero_copy_only=False)
        ids: list[int] = []
        for start in range(0, len(runs), _WORDS_PER_CALL):
            normalized = " ".join(strings[start : start + _WORDS_PER_CALL]).translate(
                self._letter_forms
            )
            ids += self._bare_model.encode_batch_fast(
                [normalized.split(" ")], is_pretokenized=True
            )[0].ids
        flat_ids = np.array(ids, "<u4")
        offsets = np.append(0, np.flatnonzero(self._ends_word[flat_ids]) + 1) * ID_BYTES
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(runs), buffers)

    @cached_property
    def _letter_forms(self) -> dict[int, str]:
        """Per-letter results of normalization and pre-tokenization, which dominate encoding time."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {ord(" "): " "}
        for letter in re.findall(_LETTER, "".join(map(chr, range(256)))):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            translation_table[ord(letter)] = pre_tokenizer.pre_tokenize_str(normalized)[
                0
            ][0]
        return translation_table

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "Only a vocabulary that marks word ends can be used word by word"
            )
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end


def _encode_distinct_values(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


_get_encoder = cache(_Encoder)
