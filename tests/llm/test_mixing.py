"""Test that mixtures meet each source's budget exactly. The texts are synthetic."""

import random
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words
from tillwise.llm.mixing import Mixture

SOURCES = ("B", "a", "hot", "é", None)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    doc_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randrange(60)) for _ in range(400)),
    ]
    sources = rng.choices(SOURCES, [1, 6, 12, 3, 2], k=len(doc_texts))
    return [
        *zip(range(999), doc_texts, sources),
        (-1, None, "zero"),
        (-2, generate_prose(rng, 30_000), "hot"),
    ]


def expected_targets(
    source_sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        targets = {
            x: min(mid * weights.get(x, 0), max_epochs * source_sizes[x])
            for x in source_sizes
        }
        low, high = (mid, high) if sum(targets.values()) < budget else (low, mid)
    return targets


@pytest.mark.parametrize(
    ("weights", "named", "scale", "max_epochs"),
    [
        ((3, 1, 2), {"B": 3, "a": 1, "hot": 2, "zero": 3, "é": 1, None: 2}, 1.5, 2),
        ({"a": 0.7, "hot": 0.2, None: 0.1, "absent": 5}, None, 0.2, 1.5),
        ({"a": 1, "B": 1}, None, 9, 3),
    ],
)
def test_each_source_meets_its_weighted_budget(
    scattered, rows, weights, named, scale, max_epochs
):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(
        source_sizes, named or weights, scale * source_sizes.total(), max_epochs
    )
    mixture = Mixture(make_corpus(scattered, rows), weights, scale, max_epochs)
    allocations = mixture.ledger().collect()
    sampled_words = Counter()
    truncated_counts = Counter()
    assert len(allocations) == len(rows)
    for row in allocations:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.taken * row.source_size - row.size * row.target)
            <= row.size * row.source_size
        )
        sampled_words[row.source] += row.taken
        truncated_counts[row.source] += bool(row.size and row.taken % row.size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.501 for source in source_sizes
    )
    assert max(truncated_counts.values()) <= 1

    originals = {doc_id: text for doc_id, text, _ in rows}
    output_word_counts = Counter()
    for row in mixture.documents().collect():
        assert (
            row.text
            and originals[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
        )
        output_word_counts[row.doc_id] += len(split_words(row.text))
    assert output_word_counts == Counter({row.doc_id: row.taken for row in allocations})


def test_sampling_depends_on_seed_but_not_partitioning(spark, scattered, rows):
    baseline = to_tuples(Mixture(make_corpus(spark, rows, 1), [1], 0.1).ledger())
    assert_rows_equal(
        Mixture(make_corpus(scattered, rows[::-1], 7), [1], 0.1).ledger(), baseline
    )
    assert set(
        to_tuples(Mixture(make_corpus(spark, rows), [1], 0.1, seed=1).ledger())
    ) != set(baseline)


def test_duplicate_rows_are_truncated_equally(spark):
    rows = [(1, "a b c d", "x")] * 3 + [(None, "a b c d", "y")] * 3
    mixture = Mixture(make_corpus(spark, rows), [1], scale=1.6)
    assert_rows_equal(mixture.ledger().select("taken"), [(6,)] * 6)
    assert_rows_equal(
        mixture.documents().select("epoch", "text"), [(0, "a b c d"), (1, "a b")] * 6
    )


def test_extra_columns_and_empty_tables(spark):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "some text")]))
    texts.assert_columns_preserved(Mixture(docs, [1], 1.5).documents(), "epoch")
    empty_mixture = Mixture(docs.limit(0), [1])
    assert empty_mixture.ledger().isEmpty() and empty_mixture.documents().isEmpty()
