"""Test SimHash and the Hamming join against brute-force references. All texts are synthetic."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, lit

from tests.comparing import assert_rows_equal
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    brute_force_components,
    generate_prose,
)
from tillwise.llm import linking
from tillwise.llm.simhash import (
    as_hex,
    hamming_join,
    hamming_similarity,
    link_near_copies,
    with_fingerprint,
)
from tillwise.sources.literals import create_literal_df

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def simhash(text: str | None) -> int:
    votes = [0] * 64
    for term, count in Counter((text or "").encode().lower().split()).items():
        weight = count.bit_length() * min(len(term), 12)
        term_hash = xxhash.xxh3_64_intdigest(term)
        for bit in range(64):
            votes[bit] += weight if term_hash >> bit & 1 else -weight
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def signed(number: int | None) -> int | None:
    return number and (number + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "tie one",
                generate_prose(rng, 70),
                generate_prose(rng, 20_000),
            ]
        ),
        (None, "x y z"),
    ]
    actual = with_fingerprint(make_corpus(spark, rows * 2)).select(
        "doc_id", as_hex("fingerprint")
    )
    assert_rows_equal(
        actual, [(doc_id, f"{simhash(text):016x}") for doc_id, text in rows] * 2
    )


def test_fingerprints_are_independent_of_position_in_large_batch(spark):
    rng = random.Random(3)
    doc_texts = [generate_prose(rng, 9000), None, generate_prose(rng, 5000), "one"]
    expected_hashes = [f"{simhash(text):016x}" for text in doc_texts]
    actual = with_fingerprint(make_corpus(spark, enumerate(doc_texts * 20), 1))
    assert_rows_equal(
        actual.select("doc_id", as_hex("fingerprint")), enumerate(expected_hashes * 20)
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    originals = [generate_prose(rng, 300) for _ in range(40)]
    rows = [
        (n_edits, text, apply_random_edits(rng, text, n_edits))
        for text in originals
        for n_edits in (0, 2, 100)
    ]
    rows += [(300, text, generate_prose(rng, 300)) for text in originals]
    pairs_df = create_literal_df(spark, rows, "changes int, text string, other string")
    fingerprints_df = with_fingerprint(with_fingerprint(pairs_df), "other", "second")
    means = dict(
        fingerprints_df.groupBy("changes")
        .agg(avg(hamming_similarity("fingerprint", "second")))
        .collect()
    )
    assert means[0] == 1 > means[2] > 0.95 > means[100] > 0.7 and means[300] < 0.56


@pytest.mark.parametrize(
    ("radius", "parts", "block_rows"), [(3, 6, 2000), (5, 7, 25), (0, 1, 9)]
)
def test_hamming_join_finds_all_pairs_within_radius(
    scattered, radius, parts, block_rows
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 8 + centres[2:3] * 150
    ]
    rows = [
        *enumerate(fingerprints),
        (0, fingerprints[0]),
        (1, fingerprints[5]),
        (None, fingerprints[0]),
        (999, None),
    ]

    def is_within_radius(a, b) -> bool:
        return None not in (a, b) and (a ^ b).bit_count() <= radius

    fingerprints_df = create_literal_df(
        scattered,
        [(doc_id, signed(value)) for doc_id, value in rows],
        FINGERPRINTS_SCHEMA,
    )
    actual = hamming_join(
        fingerprints_df.withColumn("group", lit(1)), radius, parts, block_rows
    )
    assert_rows_equal(
        actual.drop("fingerprint"), brute_force_components(rows, is_within_radius)
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "some text")]))
    texts.assert_columns_preserved(with_fingerprint(docs), "fingerprint")
    assert hamming_join(with_fingerprint(docs.limit(0))).isEmpty()


def test_finds_near_duplicates_without_comparing_unrelated_documents(
    spark, monkeypatch
):
    rng = random.Random(4)
    doc_texts = [generate_prose(rng, 200) for _ in range(60)]
    doc_texts += [apply_random_edits(rng, text, 1) for text in doc_texts[:3]]
    fingerprints = [rng.getrandbits(64) for _ in doc_texts]
    # In Hamming distance, the first near-duplicate pair is close together, each document in the
    # second is close to an unrelated document, and the third pair has no close neighbours.
    fingerprints[60], fingerprints[10], fingerprints[11] = (
        fingerprints[0] ^ 7,
        fingerprints[1] ^ 0x3FFF,
        fingerprints[61] ^ 1,
    )
    fingerprints[12], fingerprints[13] = (
        fingerprints[2] ^ 0x7FFF,
        fingerprints[62] ^ 0x7FFF,
    )
    candidate_counts = []
    original_compare_cells = linking.compare_cells

    def compare_cells_spy(members, find_links):
        candidate_counts.append(members.count())
        return original_compare_cells(members, find_links)

    monkeypatch.setattr(linking, "compare_cells", compare_cells_spy)
    monkeypatch.setattr("tillwise.llm.simhash._WIDE_BLOCK_ROWS", 3)
    fingerprints_df = create_literal_df(
        spark, enumerate(map(signed, fingerprints)), FINGERPRINTS_SCHEMA
    )
    actual = link_near_copies(make_corpus(spark, enumerate(doc_texts)), fingerprints_df)
    component_ids = {0: 0, 60: 0, 1: 1, 61: 1}
    assert_rows_equal(
        actual,
        [
            (doc_id, component_ids.get(doc_id, doc_id), int(doc_id in component_ids))
            for doc_id in range(63)
        ],
    )
    assert sum(candidate_counts) < len(doc_texts)
