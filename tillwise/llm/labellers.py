"""Heuristic labelling functions: cheap, correlated and noisy signals of text quality.

Each text is split and hashed once, and all labellers compute their metrics from those arrays.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.llm.quality import STOP_WORDS, case_variants
from tillwise.llm.workers import HASH_MULTIPLIER, hash_all

GOOD, ABSTAIN, BAD = 1, 0, -1

_ASCII = bytes(range(128))
_SYMBOLS = "#*$%&|<>"
_STOP_HASHES = np.sort(hash_all([word.encode() for word in case_variants(STOP_WORDS)]))


class TextStats:
    """Precomputed non-blank ``lines``, hashed ``words`` and character counts for a text."""

    def __init__(self, utf8: bytes):
        self.lines = [line for line in utf8.split(b"\n") if line.strip()]
        self.words = hash_all(utf8.split())
        self.sorted_words = np.sort(self.words)
        self.beyond_ascii = utf8.translate(None, _ASCII).decode(errors="replace")
        self._ascii_counts = np.bincount(np.frombuffer(utf8, np.uint8), minlength=128)[
            :128
        ].tolist()
        n_chars = sum(self._ascii_counts) + len(self.beyond_ascii)
        self.word_chars = n_chars - self.count(string.whitespace)

    def count(self, ascii_characters: str) -> int:
        return sum(self._ascii_counts[code] for code in ascii_characters.encode())


@dataclass(frozen=True)
class Labeller:
    """A labelling function that compares a metric with inclusive ``good`` and ``bad`` thresholds.

    It abstains when the metric is between the thresholds or the text has fewer than ``min_words``
    words. ``measure`` is never called on blank text.
    """

    measure: Callable[[TextStats], float]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, text: TextStats) -> int:
        if len(text.words) < max(self.min_words, 1):
            return ABSTAIN
        scaled_metric = (self.measure(text) - self.good) / (self.bad - self.good)
        return GOOD if scaled_metric <= 0 else BAD if scaled_metric >= 1 else ABSTAIN


def votes(labellers: Sequence[Labeller], utf8: bytes) -> list[int]:
    """Return each labeller's vote on a text. All labellers abstain on blank text."""
    text = TextStats(utf8)
    return [labeller.vote(text) for labeller in labellers]


def symbols_per_word(text: TextStats) -> float:
    return text.count(_SYMBOLS) / len(text.words)


def mark_share(text: TextStats) -> float:
    """Return the fraction of non-whitespace characters that are ASCII punctuation."""
    return text.count(string.punctuation) / text.word_chars


def capital_share(text: TextStats) -> float:
    n_uppercase = text.count(string.ascii_uppercase) + sum(
        map(str.isupper, text.beyond_ascii)
    )
    return n_uppercase / text.word_chars


def stop_word_share(text: TextStats) -> float:
    """Return the fraction of words that are stop words, either lowercase or capitalised."""
    nearest_hashes = _STOP_HASHES.take(
        _STOP_HASHES.searchsorted(text.sorted_words), mode="clip"
    )
    return np.count_nonzero(nearest_hashes == text.sorted_words) / len(text.words)


def repeated_word_share(text: TextStats) -> float:
    """Return the fraction of words covered by a trigram that occurs more than once."""
    words = text.words
    trigrams = (words[:-2] * HASH_MULTIPLIER + words[1:-1]) * HASH_MULTIPLIER + words[
        2:
    ]
    order = trigrams.argsort()
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        order[np.append(duplicate_indices, duplicate_indices + 1), None] + np.arange(3)
    ] = True
    return np.count_nonzero(is_repeated) / len(words)


def distinct_word_share(text: TextStats) -> float:
    return (1 + np.count_nonzero(np.diff(text.sorted_words))) / len(text.words)


def echo_word_share(text: TextStats) -> float:
    """Return the fraction of words that repeat the previous word."""
    return np.count_nonzero(text.words[1:] == text.words[:-1]) / len(text.words)


def duplicate_line_share(text: TextStats) -> float:
    return (len(text.lines) - len(set(text.lines))) / len(text.lines)


STANDARD_LABELLERS = (
    Labeller(symbols_per_word, good=0.02, bad=0.2),
    Labeller(mark_share, good=0.08, bad=0.12, min_words=10),
    Labeller(capital_share, good=0.15, bad=0.4, min_words=3),
    Labeller(stop_word_share, good=0.12, bad=0.04, min_words=20),
    Labeller(repeated_word_share, good=0.3, bad=0.7, min_words=10),
    Labeller(distinct_word_share, good=0.4, bad=0.2, min_words=10),
    Labeller(echo_word_share, good=0.1, bad=0.3, min_words=10),
    Labeller(duplicate_line_share, good=0.2, bad=0.5),
)
