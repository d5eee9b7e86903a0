"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "two words",
        "Two  WORDS ",
        "\n\nline\nline\r\nline\n",
    ),
    *("no break space\x85here", "É é 🛒🛒 名前 é", "a a a a a a", "\x00 nul ﻿"),
)

# Column names that collide with those the operators use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"size key count position weight kind value group signature component_id root spans".split(),
    *"shard slot kept n_words fingerprint quality_score prompt epoch length offset first".split(),
    *("_facts", "_record", "_row", "_place", "_spans", "_key_doc_id", "_row_id", "a.b"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and lines of random pseudowords mixed with English stop words."""
    words = []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else pseudoword
        )
        words.append(word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0])
    return "".join(words).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows."""
    doc_rows = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, doc_rows, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def assert_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that, of the columns from ``with_conflicting_columns``, exactly ``overwritten_cols`` changed."""
    assert len(set(df.columns)) == len(df.columns)
    first_row = df.first()
    assert [name for name in CONFLICTING_COLUMN_NAMES if first_row[name] != "mine"] == [
        name for name in CONFLICTING_COLUMN_NAMES if name in overwritten_cols
    ]


def write_corpus(docs: DataFrame, output_dir: Path) -> str:
    docs.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


def brute_force_components(rows: Sequence[tuple], is_match: Callable) -> list[tuple]:
    """Compute connected components by comparing all pairs of ``(id, item)`` rows.

    Return ``(id, component_id, degree)`` per row, where ``component_id`` is the smallest reachable ID.
    """
    components = defaultdict(set)
    degrees = [0] * len(rows)
    for (i, (left_id, left_item)), (j, (right_id, right_item)) in combinations(
        enumerate(rows), 2
    ):
        if (
            left_id is not None
            and right_id is not None
            and is_match(left_item, right_item)
        ):
            degrees[i] += 1
            degrees[j] += 1
            if right_id not in components[left_id]:
                merged = (
                    components[left_id] | components[right_id] | {left_id, right_id}
                )
                components.update(dict.fromkeys(merged, merged))
    return [
        (key, min(components[key], default=key), degree)
        for (key, _), degree in zip(rows, degrees)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
