"""Restore words obfuscated by leetspeak, spacing or repeated letters.

The text is modeled as the output of a noisy channel. The candidate decodings of each character
form a lattice, and the Viterbi algorithm finds the lowest-cost path under the channel model and a
character language model. The language model's context resets at word boundaries, so tokens are
independent and only the ambiguous ones need decoding.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from playledger.llm.arrays import to_code_points, from_code_points
from playledger.llm.char_model import (
    CONTEXT_LENGTH,
    NUM_CONTEXTS,
    NUM_SYMBOLS,
    to_ngram_indices,
    char_to_symbol,
    build_symbol_table,
)

# Candidate letters for each leetspeak character ("sign").
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs, in nats, for substituting or deleting a character.
SIGN_AS_LETTER_COST = 1.0
SIGN_AS_BOUNDARY_COST = 5.0
GAP_DELETION_COST = 0.5
GAP_AS_BOUNDARY_COST = 2.0
SPACE_DELETION_COST = 7.0
DOUBLE_COLLAPSE_COST = 4.0
RUN_COLLAPSE_COST = 0.2

_PUNCTUATION, _SPACE, _SIGN, _LETTER = range(4)
_INVISIBLE_CHARS = "\u00ad\u00b7\u200b\u200c\u200d\u2060\ufeff"

# Placeholders in marked text for a gap and for a space that may be inside a word.
_GAP, _LOOSE_SPACE = ".", "_"
_TEXT_SEPARATOR = " \n\n\n "
_SENTENCE_END_PATTERN = re.compile(r"(?<=\w\w)[.?]\s(?=\w\w)|\u3002")
_CHARS_AT_HAND = 2**18
_TOKEN_CACHE_SIZE = 100_000
_MAX_CACHED_TOKEN_LENGTH = 64


class LatticeDecoder:
    """Decodes obfuscated text using the ``costs`` of a character language model."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._symbols = build_symbol_table()
        self._kinds = np.where(self._symbols > 0, _LETTER, _SPACE).astype(np.uint8)
        self._kinds[to_code_points(string.punctuation + _INVISIBLE_CHARS)] = (
            _PUNCTUATION
        )
        self._kinds[to_code_points("".join(LEET))] = _SIGN
        self._kinds[ord("\n")] = _LETTER
        self._readings: dict[str, str] = {}

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return each text's most likely decoding as lowercase words separated by single spaces."""
        if sum(map(len, texts)) <= _CHARS_AT_HAND:
            return self._restore(texts)
        return [" ".join(filter(None, self._stretches(text))) for text in texts]

    def decode(self, token: str) -> tuple[float, str]:
        """Return the cost and decoded text of the best path through a marked token's lattice."""
        costs = memoryview(self._costs)
        paths = {0: (0.0, None)}
        for candidates, repeat_cost in build_lattice(token):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for context, (total_cost, path) in paths.items():
                for char, symbol, cost in candidates:
                    transitions = []
                    if char:
                        ngram_idx = context * NUM_SYMBOLS + symbol
                        next_context = ngram_idx % NUM_CONTEXTS if symbol else 0
                        transitions.append(
                            (
                                next_context,
                                total_cost + cost + costs[ngram_idx],
                                (path, char),
                            )
                        )
                    if not char or 0 < symbol == context % NUM_SYMBOLS:
                        transitions.append(
                            (
                                context,
                                total_cost + cost + (repeat_cost if char else 0),
                                path,
                            )
                        )
                    for next_context, next_cost, next_path in transitions:
                        if (
                            next_context not in next_paths
                            or next_cost < next_paths[next_context][0]
                        ):
                            next_paths[next_context] = next_cost, next_path
            paths = next_paths

        (total_cost, path), chars = paths[0], []
        while path:
            path, char = path
            chars.append(char)
        return total_cost, " ".join("".join(reversed(chars)).split())

    def _stretches(self, text: str) -> Iterator[str]:
        """Split a long text into chunks at sentence boundaries and yield each decoded chunk."""
        start = 0
        while start < len(text):
            boundary = _SENTENCE_END_PATTERN.search(text, start + _CHARS_AT_HAND)
            end = boundary.end() if boundary else len(text)
            yield from self._restore([text[start:end]])
            start = end

    def _restore(self, texts: Sequence[str]) -> list[str]:
        normalized = (
            unicodedata.normalize("NFKC", text).replace("\n", " ") for text in texts
        )
        codes = self._mark(
            to_code_points(_TEXT_SEPARATOR.join(["", *normalized, ""]).lower())
        )
        is_ambiguous = self._doubts(codes)
        codes[is_ambiguous & (codes == ord(" "))] = ord(_LOOSE_SPACE)

        marked = from_code_points(codes)
        spaces = np.flatnonzero(codes == ord(" "))
        token_idx = np.unique(np.searchsorted(spaces, np.flatnonzero(is_ambiguous)))
        parts, offset = [], 0
        for start, end in zip(
            spaces[token_idx - 1].tolist(), spaces[token_idx].tolist()
        ):
            parts += marked[offset:start], self._reading(marked[start + 1 : end])
            offset = end
        restored = "".join([*parts, marked[offset:]]).split(_TEXT_SEPARATOR.strip(" "))
        return [text.strip() for text in restored[1:-1]]

    def _reading(self, token: str) -> str:
        """Return the decoded token with a leading space, or an empty string if it has no words."""
        if (decoded := self._readings.get(token)) is None:
            decoded = f" {self.decode(token)[1]}".rstrip()
            if len(self._readings) == _TOKEN_CACHE_SIZE:
                self._readings.clear()
            if len(token) <= _MAX_CACHED_TOKEN_LENGTH:
                self._readings[token] = decoded
        return decoded

    def _mark(self, codes: np.ndarray) -> np.ndarray:
        """Keep runs of letters and possible leetspeak, separated by one space or gap marker."""
        classes = self._kinds.take(codes, mode="clip")
        in_run = _in_run_of_three(codes == np.roll(codes, 1))
        is_trailing = (codes == ord("!")) | (codes == ord("*"))
        is_trailing &= np.roll(is_trailing | (classes < _SIGN), -1)
        classes[(classes == _SIGN) & (is_trailing | (in_run & (codes < ord("0"))))] = (
            _PUNCTUATION
        )

        boundaries = np.flatnonzero(np.diff(classes >= _SIGN)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        is_single_char = ends - starts == 1
        is_spelled_out = _in_run_of_three(is_single_char & np.roll(is_single_char, 1))
        is_word = is_spelled_out | (
            np.maximum.reduceat(classes, boundaries)[::2] == _LETTER
        )
        starts = starts[is_word]
        ends = ends[is_word]
        is_spelled_out = is_spelled_out[is_word]

        keep_space = np.logical_or.reduceat(classes == _SPACE, ends) & ~(
            is_spelled_out & np.roll(is_spelled_out, -1)
        )
        marked = codes.copy()
        deltas = np.zeros(len(codes) + 1, np.int8)
        marked[ends] = np.where(keep_space, ord(" "), ord(_GAP))
        deltas[starts] += 1
        deltas[ends + 1] -= 1
        keep_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        keep_mask[0] = True
        return marked[keep_mask]

    def _doubts(self, codes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ambiguous positions.

        Leetspeak characters, gaps and long runs are always ambiguous. Spaces and doubled letters
        are common, so they are flagged only if deleting them lowers the language model cost by more
        than the channel cost.
        """
        symbols = self._symbols.take(codes, mode="clip")
        is_space = codes == ord(" ")
        is_letter = symbols > 0
        is_repeat = is_letter & (codes == np.roll(codes, 1))
        is_ambiguous = _in_run_of_three(is_repeat) | ~(
            is_letter | is_space | (codes == ord("\n"))
        )

        positions = np.flatnonzero(
            is_repeat | is_space & np.roll(is_letter, 1) & np.roll(is_letter, -1)
        )
        window = [
            symbols[positions + offset]
            for offset in range(-CONTEXT_LENGTH, CONTEXT_LENGTH + 1)
        ]
        cost_reduction = self._cost_of(window) - self._cost_of(
            window[:CONTEXT_LENGTH] + window[CONTEXT_LENGTH + 1 :]
        )
        is_ambiguous[positions] |= cost_reduction > np.where(
            is_space[positions], SPACE_DELETION_COST, DOUBLE_COLLAPSE_COST
        )
        return is_ambiguous

    def _cost_of(self, symbols: Sequence[np.ndarray]) -> np.ndarray:
        ngrams = (
            symbols[start : start + CONTEXT_LENGTH + 1]
            for start in range(len(symbols) - CONTEXT_LENGTH)
        )
        return sum(self._costs.take(to_ngram_indices(*ngram)) for ngram in ngrams)


def build_lattice(token: str) -> Iterator[tuple[list[tuple[str, int, float]], float]]:
    """Yield the candidates and repeat-collapse cost for each character and the final word boundary.

    Each candidate is ``(char, symbol, channel_cost)``, where an empty ``char`` means deletion.
    """
    for position, char in enumerate(token + " "):
        if char in LEET:
            channel_costs = dict.fromkeys(LEET[char], SIGN_AS_LETTER_COST) | {
                " ": SIGN_AS_BOUNDARY_COST
            }
        elif char == _GAP:
            channel_costs = {"": GAP_DELETION_COST, " ": GAP_AS_BOUNDARY_COST}
        elif char == _LOOSE_SPACE:
            channel_costs = {"": SPACE_DELETION_COST, " ": 0.0}
        else:
            channel_costs = {char: 0.0}
        in_run = char * 3 in token[max(position - 2, 0) : position + 2]
        candidates = [
            (decoded, char_to_symbol(decoded), cost)
            for decoded, cost in channel_costs.items()
        ]
        yield candidates, RUN_COLLAPSE_COST if in_run else DOUBLE_COLLAPSE_COST


def _in_run_of_three(continues_run: np.ndarray) -> np.ndarray:
    """Flag elements in runs of three or more, given a mask of those continuing the previous one."""
    is_interior = continues_run & np.roll(continues_run, -1)
    return is_interior | np.roll(is_interior, 1) | np.roll(is_interior, -1)
