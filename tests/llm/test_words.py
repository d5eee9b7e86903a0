"""Test that word hashes match if and only if the lowercased words do. All texts are synthetic."""

import random

import pyarrow as pa

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose
from tillwise.llm.words import word_hashes


def test_hashes_distinguish_words_by_any_byte_or_length():
    similar_words = [
        f"{'a' * n}{suffix}" for n in range(20) for suffix in ("a", "A", "b", "\x00")
    ]
    doc_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(similar_words),
        generate_prose(random.Random(1), 5000),
    ]
    doc_words = [(text or "").encode().lower().split() for text in doc_texts]
    doc_hashes = list(word_hashes(pa.array(doc_texts)))
    assert list(map(len, doc_hashes)) == list(map(len, doc_words))
    pairs = {
        pair
        for words, hashes in zip(doc_words, doc_hashes)
        for pair in zip(words, hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
