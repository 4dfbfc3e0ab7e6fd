"""Document-level text features, transformed to be approximately normal within each class."""

from __future__ import annotations

import math
import unicodedata
from itertools import islice
from operator import eq

import numpy as np

from playledger.llm.arrays import to_code_points

FEATURE_NAMES = (
    "words",
    "word_length",
    "vocabulary",
    "capitals",
    "punctuation",
    "symbols",
    "short_words",
    "stuttered_words",
    "repeated_phrases",
)

_OTHER, _CAPITAL, _PUNCTUATION, _SYMBOL = range(4)

# Additive smoothing: a pseudo-count of ordinary words that stabilizes proportions for short texts.
_SMOOTHING_WORDS = 10
_TYPICAL_WORD_LENGTH = 5


class TextStatistics:
    """Extracts the features listed in ``FEATURE_NAMES`` from a text.

    Counts and ratios are log-transformed; proportions use the arcsine square root transform.
    """

    def __init__(self) -> None:
        self._classes = np.array(
            [_classify_char(chr(code)) for code in range(2**16)], np.uint8
        )

    def __call__(self, text: str) -> list[float]:
        words = text.lower().split()
        n_words = len(words) + _SMOOTHING_WORDS
        word_lengths = np.fromiter(map(len, words), np.int64)
        n_chars = int(word_lengths.sum()) + _SMOOTHING_WORDS * _TYPICAL_WORD_LENGTH
        class_counts = np.bincount(
            self._classes.take(to_code_points(text), mode="clip"), minlength=4
        )
        trigram_hashes = set(
            map(hash, zip(words, islice(words, 1, None), islice(words, 2, None)))
        )
        proportions = (
            *(class_counts[_CAPITAL:] / n_chars),
            (np.count_nonzero(word_lengths <= 3) + _SMOOTHING_WORDS / 3) / n_words,
            sum(map(eq, words, islice(words, 1, None))) / n_words,
            (max(len(words) - 2, 0) - len(trigram_hashes)) / n_words,
        )
        ratios = (
            n_words,
            n_chars / n_words,
            (len(set(words)) + _SMOOTHING_WORDS) / n_words,
        )
        return [*map(math.log, ratios), *(math.asin(math.sqrt(p)) for p in proportions)]


def _classify_char(char: str) -> int:
    if char.isupper():
        return _CAPITAL
    if char in ".,;:?'\"()-‘’“”、。，":
        return _PUNCTUATION
    return (
        _OTHER if char.isspace() or unicodedata.category(char)[0] in "LMN" else _SYMBOL
    )
