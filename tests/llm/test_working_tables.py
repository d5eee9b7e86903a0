"""Test that operators delete all intermediate tables except the one backing their result.

All texts are synthetic.
"""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.llm.texts import make_corpus, generate_prose
from tillwise.llm.classifier import QualityScorer
from tillwise.llm.jaccard import jaccard_join
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.pii import find_personal_data
from tillwise.llm.simhash import hamming_join, with_fingerprint
from tillwise.scratch import new_folder, scope

OPERATORS = {
    "jaccard": (jaccard_join, 1),
    "passages": (remove_repeated_passages, 1),
    "personal_data": (find_personal_data, 1),
    "hamming": (lambda docs: hamming_join(with_fingerprint(docs)), 1),
    "classifier": (lambda docs: QualityScorer.fit(docs).score(docs), 0),
}


@pytest.mark.parametrize(("operator", "tables"), OPERATORS.values(), ids=OPERATORS)
def test_cleans_up_intermediate_tables(spark, operator, tables):
    text = f"{generate_prose(random.Random(1), 60)} jo@example.com"
    with scope(spark):
        scratch_dir = Path(urlparse(new_folder(spark, "unused")).path).parent
        assert (
            len(operator(make_corpus(spark, enumerate([text, text]), 1)).collect()) == 2
        )
        assert len(list(scratch_dir.rglob("_SUCCESS"))) == tables
