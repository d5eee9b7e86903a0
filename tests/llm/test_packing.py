"""Test that sequence packing preserves all tokens and wastes little space. The texts are synthetic."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tillwise.llm import queries
from tillwise.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place,
    compute_pool_count,
)
from tillwise.llm.settings import VOCABULARY
from tillwise.llm.tokens import Vocabulary, token_pieces


def whole_text_encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.file)
    )

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, vocabulary.end_id], "<u4").tobytes()

    return encode


def split_token_ids(ids: bytes, capacity: int) -> list[bytes]:
    return [
        ids[start : start + 4 * capacity] for start in range(0, len(ids), 4 * capacity)
    ]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    encode = whole_text_encoder(VOCABULARY)
    fragments = [
        *" \n\t\x0b\x1c\x85  ́aZÉİΣß9.'🛒名",
        "'s",
        "'ll",
        "<|endoftext|>",
        "x" * 50,
    ]
    latin1_chars = [*map(chr, range(256)), *"    ..,,!?" * 8]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(25)))
        for alphabet in [fragments, latin1_chars] * 3000
    ]
    for batch in (random_texts, [None], [None, "only letters"], ["1 2"], []):
        for text, ids in zip(
            batch, VOCABULARY.encode(pa.array(batch, pa.string())), strict=True
        ):
            assert ids == encode(text), repr(text)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_pieces_are_contiguous_and_no_two_sequences_can_be_merged(lengths):
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(zip(*place(lengths, 30), lengths)):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    sizes = sorted(sequence_lengths.values())
    assert max(sizes, default=0) <= 30 and (len(sizes) < 2 or sum(sizes[:2]) > 30)


def test_large_pieces_are_paired_and_small_pieces_use_best_fit():
    sequences, offsets = place([60, 40, 70, 35, 50, 15, 20, 10], 100)
    assert sequences.tolist() == [1, 1, 0, 2, 2, 2, 0, 0]
    assert offsets.tolist() == [0, 60, 0, 50, 0, 85, 70, 90]
    with pytest.raises(ValueError, match="1 to 100"):
        place([101], 100)


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, Vocabulary("byte_bpe_50k.json", 50256)]
)
def test_sequences_contain_every_piece_once_and_are_nearly_full(scattered, vocabulary):
    rng = random.Random(2)
    encode = whole_text_encoder(vocabulary)
    doc_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randrange(150)) for _ in range(600)),
    ]
    rows = [*enumerate(doc_texts), (5, doc_texts[5]), (None, "no id"), (None, None)]
    packed = pack_pieces(
        token_pieces(make_corpus(scattered, rows), vocabulary, 256), 256, pools=3
    )
    sequences = assemble_sequences(packed).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 256])
    ]
    expected = [
        (doc_id, piece)
        for doc_id, text in rows
        for piece in split_token_ids(encode(text), 256)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        len(sequences)
        <= 1.01 * math.ceil(sum(len(ids) for _, ids in expected) / 4 / 256) + 3
    )


def test_query_splits_only_documents_exceeding_sequence_length(spark, tmp_path):
    encode = whole_text_encoder(VOCABULARY)
    rows = list(enumerate([None, "a " * 4095, "a " * 4096, "a " * 9000]))
    result = queries.packed_pieces(
        spark, texts.write_corpus(make_corpus(spark, rows), tmp_path)
    )
    expected = [
        (doc_id, piece_index, 4096 * piece_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, text in rows
        for piece_index, ids in enumerate(split_token_ids(encode(text), 4096))
    ]
    assert [row[3] for row in expected] == [1, 4096, 4096, 1, 4096, 4096, 809]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)


def test_tie_breaking_is_independent_of_partitioning(spark):
    def pack_rows(rows, n_partitions):
        pieces = token_pieces(make_corpus(spark, rows, n_partitions), VOCABULARY, 16)
        return pack_pieces(pieces, 16, pools=2)

    rows = [(n, "a " * (n % 7)) for n in range(200)]
    assert_rows_equal(pack_rows(rows, 1), to_tuples(pack_rows(rows[::-1], 4)))


def test_heavily_duplicated_row_is_distributed_across_all_pools(spark):
    pieces = token_pieces(make_corpus(spark, [(1, "a")] * 400), VOCABULARY, 4096)
    sizes = pack_pieces(pieces, 4096, pools=4).groupBy("sequence_id").count().collect()
    assert len(sizes) == 4 and max(row["count"] for row in sizes) < 150


def test_extra_columns_and_empty_tables(spark):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "some text")]))
    for df, expected in ((docs, [(1, 3, 0)]), (docs.limit(0), [])):
        packed = pack_pieces(token_pieces(df, VOCABULARY, 8), 8, compute_pool_count(df))
        assert_rows_equal(packed.select("doc_id", "length", "offset"), expected)
