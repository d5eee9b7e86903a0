"""Test the Jaccard join against a brute-force pairwise comparison. The texts are synthetic."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    brute_force_components,
    generate_prose,
    split_words,
)
from tillwise.llm import linking
from tillwise.llm.jaccard import drop_near_duplicates, jaccard_join
from tillwise.llm.prefix_tree import find_candidate_sets
from tillwise.llm.shingles import ShingleOrder


def shingles(text: str | None, n: int) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def are_similar(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.booleans(),
    st.randoms(use_true_random=False),
)
def test_prefix_tree_is_exact_on_full_sets_and_has_full_recall_on_prefixes(
    sets, threshold, is_self_join, rng
):
    n_probes, first_target = (len(sets), 0) if is_self_join else (len(sets) // 2,) * 2
    sizes = np.array([len(x) for x in sets])

    def find_pairs(prefix_lengths) -> list[tuple]:
        prefixes = [
            np.array(sorted(x)[:length]) for x, length in zip(sets, prefix_lengths)
        ]
        candidates = find_candidate_sets(
            prefixes, sizes, n_probes, first_target, threshold
        )
        return sorted(
            (target, probe) for target, probes in candidates for probe in probes
        )

    expected = [
        (target, probe)
        for target in range(first_target, len(sets))
        for probe in range(min(target, n_probes))
        if are_similar(sets[target], sets[probe], threshold)
    ]
    assert find_pairs(sizes) == expected
    assert set(find_pairs([rng.randint(1, len(x)) for x in sets])) >= set(expected)


@pytest.mark.parametrize(
    ("n", "threshold", "block"),
    [(3, "0.9", 500_000), (5, "0.8", 6000), (1, "0.5", 9000)],
)
def test_links_and_components_match_brute_force_for_any_block_size(
    scattered, n, threshold, block
):
    rng = random.Random(n)
    bases = [generate_prose(rng, size) for size in (12, 33, 65, 66, 130, 132, 300)]
    boilerplate = generate_prose(rng, 80)
    edit_chain = [generate_prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    doc_texts = [
        *(
            apply_random_edits(rng, base, rng.randrange(4))
            for base in bases
            for _ in range(8)
        ),
        *(
            " ".join(split_words(base)[: -rng.randint(1, 9)])
            for base in bases
            for _ in range(3)
        ),
        *(apply_random_edits(rng, bases[4], rng.randrange(5)) for _ in range(70)),
        *(f"{boilerplate} {generate_prose(rng, rng.randrange(40))}" for _ in range(50)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(doc_texts)
    rows = [
        *enumerate(doc_texts, -5),
        (3, doc_texts[8]),
        (4, bases[6]),
        (None, bases[0]),
        (None, bases[0]),
    ]
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    expected = brute_force_components(
        shingle_sets, lambda a, b: are_similar(a, b, Fraction(threshold))
    )
    result = jaccard_join(make_corpus(scattered, rows), n, float(threshold), block)
    assert_rows_equal(
        result.select("n_shingles", "doc_id", "component_id", "n_links"),
        [
            (len(doc_shingles), *row)
            for (_, doc_shingles), row in zip(shingle_sets, expected)
        ],
    )


def test_large_group_is_split_across_passes_without_losing_links(spark, monkeypatch):
    rng = random.Random(9)
    base = generate_prose(rng, 150)
    rows = [
        (doc_id, apply_random_edits(rng, base, rng.randint(1, 3)))
        for doc_id in range(60)
    ]
    shuffle_counts = []
    compare_cells = linking.compare_cells

    def compare_cells_spy(members, find_links):
        shuffle_counts.append(members.count())
        return compare_cells(members, find_links)

    monkeypatch.setattr(linking, "compare_cells", compare_cells_spy)
    result = jaccard_join(make_corpus(spark, rows), block_shingles=2500, passes=3)
    shingle_sets = [(doc_id, shingles(text, 5)) for doc_id, text in rows]
    expected = brute_force_components(
        shingle_sets, lambda a, b: are_similar(a, b, Fraction("0.8"))
    )
    assert_rows_equal(result.drop("n_shingles"), expected)
    # Prefixes and full sets are each compared in three passes.
    assert max(shuffle_counts) < sum(shuffle_counts) / 3


def test_threshold_is_inclusive_for_very_long_documents(spark):
    words = [f"w{n}" for n in range(100_002)]
    rows = enumerate(
        " ".join(part) for part in (words, words[:90_002], words[-90_001:])
    )
    expected = [(0, 100_000, 0, 1), (1, 90_000, 0, 1), (2, 89_999, 2, 0)]
    assert_rows_equal(jaccard_join(make_corpus(spark, rows), 3, 0.9), expected)


def test_boilerplate_shingles_sort_last(spark):
    rng = random.Random(7)
    boilerplate = generate_prose(rng, 100)
    pages = [f"{boilerplate} {generate_prose(rng, 100)}" for _ in range(100)]
    order = ShingleOrder.learn(make_corpus(spark, enumerate(pages)), 3)
    boilerplate_shingles = order.sorted_set(boilerplate.encode())
    assert not any(
        np.isin(order.sorted_set(page.encode())[:40], boilerplate_shingles).any()
        for page in pages
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(8)
    text = generate_prose(rng, 200)
    other_text = generate_prose(rng, 200)
    expected = [
        (1, apply_random_edits(rng, text, 1)),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    docs = texts.with_conflicting_columns(
        make_corpus(spark, [*expected, (2, text), (3, other_text), (9, other_text)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)
    texts.assert_columns_preserved(deduplicated)


def test_empty_table_has_no_components(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
