"""Test that only repeated passages are removed, at any position. The texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words
from tillwise.llm.passages import Chunks, remove_repeated_passages


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_insertion_changes_only_adjacent_chunks():
    rng = random.Random(1)
    prefix = generate_prose(rng, 2000)
    suffix = generate_prose(rng, 2000)
    original, shifted = (
        Chunks.of(f"{prefix} {insertion}{suffix}".encode(), reach=2)
        for insertion in ("", "né w ")
    )
    assert len(set(original.digests) - set(shifted.digests)) <= 3
    sizes = np.diff(original.bounds)
    assert sizes.sum() == 4000 and sizes[1:-1].min() >= 3
    assert sizes.mean() == pytest.approx(5, rel=0.1)


def test_duplicate_passages_are_removed_from_later_documents_only(scattered):
    rng = random.Random(2)
    passages = [f"🛒é{n} {generate_prose(rng, 50)}" for n in range(100)]
    overlapping_texts = [
        f"{generate_prose(rng, rng.randrange(90))} {x} {generate_prose(rng, 40)}"
        for x in passages * 3
    ]
    originals = [*overlapping_texts, *(generate_prose(rng, 300) for _ in range(100))]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_corpus(scattered, enumerate(originals)))
    )
    for doc_id, original in enumerate(originals):
        row = rows_by_id[doc_id]
        assert (row.shared_chars > 0, row.removed_chars > 0) == (
            doc_id < 300,
            100 <= doc_id < 300,
        )
        expected_text = original
        for start, end in reversed(row.removed_spans):
            assert any(
                original[start:end] in earlier
                for earlier in originals[doc_id % 100 : doc_id : 100]
            )
            assert len(split_words(original[start:end])) >= 20
            expected_text = expected_text[:start] + expected_text[end:]
        assert (row.text, row.n_chars) == (
            expected_text,
            len(original) - row.removed_chars,
        )


def test_long_runs_of_one_or_two_words_match_despite_different_lengths(spark):
    rng = random.Random(6)
    # Synthetic spam: (phrase, repeat count in the earlier text, repeat count in the later text).
    runs = [("spam ", 60, 75), ("buy now ", 45, 31), ("x ", 200, 55), ("echo ", 12, 80)]
    originals = [
        f"{generate_prose(rng, 30)} {phrase * n}{generate_prose(rng, 30)}"
        for phrase, *repeats in runs
        for n in repeats
    ]
    originals += ["alone", "alone " * 80]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_corpus(spark, enumerate(originals)))
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if row.removed_chars} == {
        1,
        3,
        5,
    }
    for doc_id, (phrase, _, repeats) in zip((1, 3, 5), runs):
        [(start, end)] = rows_by_id[doc_id].removed_spans
        removed = originals[doc_id][start:end]
        assert (
            removed in phrase * repeats and len(removed) >= len(phrase) * repeats - 40
        )


def test_duplicate_of_very_long_text_becomes_empty(spark):
    long_text = generate_prose(random.Random(3), 100_000)
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_corpus(spark, [(7, long_text), (3, long_text)]))
    )
    assert (rows_by_id[3].text, rows_by_id[7].text, rows_by_id[3].shared_chars) == (
        long_text,
        "",
        len(long_text),
    )


def test_edge_case_rows_are_unchanged(spark):
    rng = random.Random(4)
    duplicate_id_text, null_id_text, repeated_passage = (
        generate_prose(rng, 99) for _ in range(3)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, duplicate_id_text),
        (50, duplicate_id_text),
        (50, None),
        (51, repeated_passage * 3),
    ]
    docs = make_corpus(
        spark, [*rows, (None, null_id_text), (None, null_id_text), (52, null_id_text)]
    )
    result = remove_repeated_passages(docs)
    assert result.filter("shared_chars > 0").isEmpty()
    assert sorted(map(repr, result.select(docs.columns).collect())) == sorted(
        map(repr, docs.collect())
    )


def test_extra_columns_and_empty_tables(spark):
    docs = texts.with_conflicting_columns(
        make_corpus(spark, enumerate([generate_prose(random.Random(5), 60)] * 2))
    )
    texts.assert_columns_preserved(remove_repeated_passages(docs))
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
