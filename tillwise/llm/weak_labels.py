"""Estimate the accuracy of heuristic labellers without ground-truth labels.

Uses the Dawid and Skene (1979) model: given a document's true class, the labellers that do not
abstain vote independently, each with separate accuracies on good and bad documents. The model only
needs the frequency of each vote pattern. Spark aggregates these over all documents, and
expectation-maximisation runs on the counts, of which there are at most ``3 ** len(labellers)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillwise.llm.labellers import BAD, GOOD, STANDARD_LABELLERS, Labeller, votes
from tillwise.llm.workers import text_udf

_MAX_LABELLERS = 12
_MAX_STEPS = 500
_TOLERANCE = 1e-9
_INITIAL_ERROR_RATE = 0.1

# Pseudo-counts of correct and incorrect votes: a prior that each labeller is better than chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each labeller's per-class accuracy."""

    labellers: Sequence[Labeller]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labellers: Sequence[Labeller] = STANDARD_LABELLERS
    ) -> "LabelModel":
        """Fit the model to the labellers' votes on every row's ``text``."""
        if not 0 < len(labellers) <= _MAX_LABELLERS:
            raise ValueError(f"Give 1 to {_MAX_LABELLERS} labellers")
        vote_udf = text_udf(docs.sparkSession, partial(votes, labellers), "array<int>")
        doc_votes = docs.select(vote_udf("text").alias("votes"))
        pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
        patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
            -1, len(labellers)
        )
        return cls.from_counts(
            labellers, patterns, np.array([row["count"] for row in pattern_counts])
        )

    @classmethod
    def from_counts(
        cls, labellers: Sequence[Labeller], patterns: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to vote pattern counts using expectation-maximisation.

        The initial posterior heavily penalises every bad vote. Each type of low-quality text is
        detected by only a few labellers, so initialising by majority vote would label the rarer
        types as good, and later iterations would not correct that.
        """
        voted_good = patterns == GOOD
        voted_bad = patterns == BAD
        voted = voted_good | voted_bad

        def estimate_accuracy(
            class_counts: np.ndarray, is_correct: np.ndarray
        ) -> np.ndarray:
            prior_votes = _PRIOR_RIGHT + _PRIOR_WRONG
            return (class_counts @ is_correct + _PRIOR_RIGHT) / (
                class_counts @ voted + prior_votes
            )

        posterior = _INITIAL_ERROR_RATE ** voted_bad.sum(axis=1)
        for _ in range(_MAX_STEPS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            good_share = float((n_good.sum() + 1) / (counts.sum() + 2))
            model = cls(
                labellers,
                good_share,
                estimate_accuracy(n_good, voted_good),
                estimate_accuracy(n_bad, voted_bad),
            )
            previous = posterior
            posterior = model.posterior(patterns)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of ``vote_matrix``."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        log_ratios = (vote_matrix == GOOD) * good_log_ratio + (
            vote_matrix == BAD
        ) * bad_log_ratio
        log_odds = np.log(self.good_share / (1 - self.good_share)) + log_ratios.sum(
            axis=-1
        )
        return 1 / (1 + np.exp(-log_odds))
