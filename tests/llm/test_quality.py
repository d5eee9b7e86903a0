"""Test quality rules against Python and SQL reference counts. All texts are synthetic."""

import random
import re
from collections import Counter

from tests.comparing import assert_rows_equal, to_tuples, run_duckdb
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents
from tillwise.llm.quality import Rule, apply_rules, filter_passing_docs

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é🛒  \n\r\t", k=rng.randrange(80))) for _ in range(300)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_prose(rng, 50_000) * 2]),
        (0, None),
        (None, "no id"),
    ]
    actual = apply_rules(make_corpus(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    assert_rows_equal(actual, [(doc_id, *counts(text)) for doc_id, text in rows])


def test_each_default_rule_flags_violations(spark, tmp_path):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 200)
    cases = [
        (clean_text, []),
        (generate_prose(rng, 50), []),
        (generate_prose(rng, 49), ["n_words"]),
        (clean_text + " " + "x" * 3000, ["mean_word_length"]),
        (clean_text + " ###" * 7, ["symbol_ratio"]),
        (" ".join(f"item{n}" for n in range(99)), ["stop_word_ratio"]),
        (" ".join(split_words(clean_text) * 2), ["repeat_word_ratio"]),
        (clean_text + "\nmenu" * 30, ["dup_line_ratio"]),
        ("- " + clean_text.replace("\n", "\n - "), ["bullet_line_ratio"]),
        (clean_text.replace("\n", "... \n"), ["ellipsis_line_ratio"]),
        (None, ["n_words", "mean_word_length", "stop_word_ratio"]),
    ]
    docs = make_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = apply_rules(docs).select("doc_id", "failed_rules", "kept")
    assert_rows_equal(
        actual,
        [
            (doc_id, failed_rules, not failed_rules)
            for doc_id, (_, failed_rules) in enumerate(cases)
        ],
    )
    assert_rows_equal(filter_passing_docs(docs), to_tuples(docs.filter("doc_id < 2")))


def test_custom_rules_replace_defaults(spark):
    docs = make_corpus(spark, enumerate(["kaj", "kaj mi", "Kaj mi vi", "mi vi"]))
    rules = [Rule("n_words", 2, 3), Rule("stop_word_ratio", lowest=0.3)]
    assert_rows_equal(
        filter_passing_docs(docs, rules, stop_words=["kaj"]).select("doc_id"),
        [(1,), (2,)],
    )
    assert (
        filter_passing_docs(docs, []).count()
        == apply_rules(docs, []).filter("kept").count()
        == 4
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = texts.with_conflicting_columns(
        make_corpus(spark, [(1, generate_prose(random.Random(3), 80))])
    )
    texts.assert_columns_preserved(apply_rules(docs), "kept", "n_words")
    texts.assert_columns_preserved(filter_passing_docs(docs))
    assert apply_rules(docs.limit(0)).isEmpty()


def test_query_uses_single_scan_and_matches_duckdb(spark, sample_store, tmp_path):
    edge_case_docs = make_corpus(spark, enumerate(EDGE_CASE_TEXTS, -100))
    corpus_dir = texts.write_corpus(
        read_documents(spark, sample_store).union(edge_case_docs), tmp_path
    )
    result = queries.quality_rules(spark, corpus_dir)
    assert not re.search("Exchange|Python|Generate", texts.get_executed_plan(result))
    assert_rows_equal(
        result, to_tuples(run_duckdb(queries.duckdb_sql("text_counts"), corpus_dir))
    )
