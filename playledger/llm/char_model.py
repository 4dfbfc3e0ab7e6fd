"""A character n-gram language model of word spelling in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import to_code_points
from playledger.llm.batches import slice_by_bytes
from playledger.llm.documents import sanitize_text
from playledger.sources.tasks import ship_package_to_executors

# Symbol 0 is a word boundary, 1 to 26 are a to z, and all other letters share the rest. With
# three symbols of context, the model has 2,560,000 n-grams regardless of corpus size.
NUM_SYMBOLS = 40
CONTEXT_LENGTH = 3
NUM_CONTEXTS = NUM_SYMBOLS**CONTEXT_LENGTH

# Each context's counts are smoothed with this many pseudocounts from the next lower-order model.
_SMOOTHING = 20


def char_to_symbol(char: str) -> int:
    """Return the model's symbol for a lowercase character."""
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    return 27 + ord(char) % (NUM_SYMBOLS - 27) if char.isalpha() else 0


def build_symbol_table() -> np.ndarray:
    """Build a :func:`char_to_symbol` lookup table for code points up to U+FFFF (a non-letter)."""
    return np.array(
        [char_to_symbol(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def to_ngram_indices(*symbols: np.ndarray) -> np.ndarray:
    """Map arrays of three context symbols and the next symbol to n-gram indices.

    The context resets at word boundaries.
    """
    context = np.zeros(len(symbols[0]), np.int32)
    for symbol in symbols[:-1]:
        context = (context * NUM_SYMBOLS + symbol) * (symbol > 0)
    return context * NUM_SYMBOLS + symbols[-1]


def fit_ngram_costs(docs: DataFrame) -> np.ndarray:
    """Estimate the negative log probability of each n-gram's last symbol from all documents."""
    ship_package_to_executors()
    totals = (
        docs.select(sanitize_text())
        .mapInArrow(_count_ngrams, "cell bigint, times bigint")
        .groupBy("cell")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
    counts[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    counts = counts.reshape([NUM_SYMBOLS] * (CONTEXT_LENGTH + 1))

    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for num_dropped_axes in reversed(range(CONTEXT_LENGTH + 1)):
        marginals = counts.sum(axis=tuple(range(num_dropped_axes)))
        probs = (marginals + _SMOOTHING * probs) / (
            marginals.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch[0]):
            text = " ".join(
                [" " * CONTEXT_LENGTH, *batch[0][chunk].to_pylist(), ""]
            ).lower()
            symbols = symbol_table.take(to_code_points(text), mode="clip")
            shifted = (
                symbols[i : len(symbols) - CONTEXT_LENGTH + i]
                for i in range(CONTEXT_LENGTH + 1)
            )
            np.add.at(counts, to_ngram_indices(*shifted), 1)
    # Skip index 0: consecutive word boundaries carry no spelling information.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"cell": observed, "times": counts[observed]})
