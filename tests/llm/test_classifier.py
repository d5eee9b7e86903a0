"""Test that the label model recovers known accuracies and the scorer generalizes to held-out data.

The high-quality and spam texts generated here are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words
from tillwise.llm import labellers
from tillwise.llm.classifier import QualityScorer
from tillwise.llm.corpus import read_documents
from tillwise.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    STANDARD_LABELLERS,
    Labeller,
    TextStats,
    votes,
)
from tillwise.llm.quality import text_measures
from tillwise.llm.weak_labels import LabelModel


def make_spam_text(text: str) -> str:
    return " ".join(f"{word.upper()}$$$" for word in split_words(text))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    doc_texts = [
        generate_prose(rng, 80) if n % 5 else make_spam_text(generate_prose(rng, 80))
        for n in range(200)
    ]
    return [
        *enumerate([*doc_texts, *EDGE_CASE_TEXTS]),
        (1, doc_texts[1]),
        (None, doc_texts[2]),
        (None, doc_texts[3]),
    ]


@pytest.fixture(scope="module")
def scorer(spark, rows) -> QualityScorer:
    return QualityScorer.fit(
        texts.with_conflicting_columns(make_corpus(spark, rows)), max_training_rows=150
    )


def test_labeller_metrics_match_quality_rule_metrics(spark, rows):
    metrics = {
        "symbol_ratio": labellers.symbols_per_word,
        "mark_ratio": labellers.mark_share,
        "capital_ratio": labellers.capital_share,
        "stop_word_ratio": labellers.stop_word_share,
        "repeat_word_ratio": labellers.repeated_word_share,
        "distinct_word_ratio": labellers.distinct_word_share,
        "echo_word_ratio": labellers.echo_word_share,
        "dup_line_ratio": labellers.duplicate_line_share,
    }
    rng = random.Random(3)
    noise = [" ".join(rng.choices(["Für", "É#", "a", "\n"], k=n)) for n in range(60)]
    docs = make_corpus(spark, [*rows, *enumerate(noise)])
    for text, expected in docs.select(
        "text", text_measures("text", list(metrics))
    ).collect():
        if split_words(text):
            actual = {
                name: metric(TextStats(text.encode()))
                for name, metric in metrics.items()
            }
            assert actual == {name: expected[name] for name in metrics}


def test_labeller_abstains_between_thresholds_and_on_short_texts():
    labeller = Labeller(labellers.symbols_per_word, good=0, bad=1, min_words=2)
    cases = {b"": ABSTAIN, b"#": ABSTAIN, b"a b": GOOD, b"a #": ABSTAIN, b"# #": BAD}
    assert {text: votes([labeller], text)[0] for text in cases} == cases


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.55, 0.9])
    accuracy_on_bad = np.array([0.7, 0.9, 0.95, 0.6, 0.8, 0.3])
    true_labels = np.where(rng.random((200_000, 1)) < 0.8, 1, -1)
    is_correct = rng.random((len(true_labels), 6)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = LabelModel.from_counts(
        STANDARD_LABELLERS, *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.8, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_scores_match_true_labels_on_held_out_documents(spark, sample_store):
    docs = read_documents(spark, sample_store)
    labels = spark.read.parquet(f"{sample_store}/labels.parquet")
    scorer = QualityScorer.fit(docs.join(labels, "doc_id", "left_anti"))
    held_out = scorer.score(docs.join(labels, "doc_id"))
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def test_scores_every_row_on_its_full_text(spark, scorer):
    rng = random.Random(2)
    long_text = generate_prose(rng, 100_000)
    cases = [
        long_text,
        f"{generate_prose(rng, 500)} {make_spam_text(long_text)}",
        *EDGE_CASE_TEXTS,
    ]
    scored = (
        scorer.score(make_corpus(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.kept for row in scored[:5]] == [True, False, False, False, False]
    assert all(0 <= row.quality_score <= 1 for row in scored) and len(scored) == len(
        cases
    )


def test_training_is_independent_of_partitioning(scattered, rows, scorer):
    retrained = QualityScorer.fit(
        make_corpus(scattered, rows[::-1], 5), max_training_rows=150
    )
    assert np.array_equal(retrained.weights, scorer.weights)


def test_extra_columns_and_empty_tables(spark, scorer):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "some text")]))
    texts.assert_columns_preserved(scorer.score(docs), "kept", "quality_score")
    assert scorer.score(docs.limit(0)).isEmpty()
    assert QualityScorer.fit(docs.limit(0)).score(docs).first().quality_score == 0.5
