"""Test each pipeline stage on the output of the previous stage. The texts are synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_prose,
    split_words,
)
from tillwise.llm.corpus import read_documents, run_stages, stored
from tillwise.llm.settings import VOCABULARY

CLEAN_TEXTS = [generate_prose(random.Random(n), 100 + n) for n in range(30)]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    rng = random.Random(1)
    rows = [
        *((n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(CLEAN_TEXTS)),
        (0, CLEAN_TEXTS[0], "a"),
        (40, f"{generate_prose(rng, 9000)} write to jo@example.com", "b"),
        (None, generate_prose(rng, 70), "a"),
        (50, CLEAN_TEXTS[1]),
        (51, apply_random_edits(rng, CLEAN_TEXTS[2], 1)),
        *enumerate([*EDGE_CASE_TEXTS, "buy now " * 99], 60),
    ]
    docs = texts.with_conflicting_columns(make_corpus(spark, rows))
    stage_outputs = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_filters_low_quality_documents_then_deduplicates(results):
    assert ids(results["quality_rules"]) == Counter([*range(30), 0, 40, None, 50, 51])
    assert ids(results["jaccard_join"]) == Counter([*range(30), 40, None])


def test_redaction_changes_only_pii(results):
    expected = {row.doc_id: row.text for row in results["jaccard_join"]}
    expected[40] = expected[40].replace("jo@example.com", "[EMAIL]")
    assert {row.doc_id: row.text for row in results["pii"]} == expected


def test_mixing_upsamples_word_count_by_50_percent(results):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[stage])
        for stage in ("pii", "source_mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=1.5)
    assert max(ids(results["source_mixing"]).values()) == 2


def test_packing_preserves_all_tokens_of_the_mixture(results):
    expected, actual = Counter(), Counter()
    mixed_rows = results["source_mixing"]
    for row, token_ids in zip(
        mixed_rows, VOCABULARY.encode(pa.array([row.text for row in mixed_rows]))
    ):
        expected[row.doc_id] += len(token_ids)
    for row in results["best_fit_packing"]:
        assert row.offset + row.length <= 4096
        actual[row.doc_id] += len(row.ids)
    assert actual == expected


def test_run_stages_deletes_intermediate_files(spark, tmp_path):
    corpus_dir = texts.write_corpus(
        make_corpus(spark, enumerate(CLEAN_TEXTS)), tmp_path
    )
    files = []

    def downsample(docs):
        sampled = stored(
            docs.filter("doc_id % 2 = 0").selectExpr("doc_id div 2 as doc_id")
        )
        files.extend(
            Path(urlparse(file).path)
            for file in docs.inputFiles() + sampled.inputFiles()
        )
        return sampled

    result = run_stages(read_documents(spark, corpus_dir), [downsample, downsample])
    assert ids(result.collect()) == Counter(range(8))
    assert {file for file in files if file.exists()} == set(tmp_path.glob("*/part-*"))


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    corpus_dir = texts.write_corpus(
        make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), tmp_path
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
