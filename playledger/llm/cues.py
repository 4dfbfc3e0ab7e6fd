"""Score deobfuscated text with a sparse logistic regression over word and prefix features (cues)."""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from playledger.llm.batches import map_texts, slice_by_bytes

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Minimum G-test statistic for selecting a cue: the critical value at the 1% significance level.
MIN_CHI_SQUARE = 6.63

# Regularization strengths: L1 scales the sum of the weights, L2 half the sum of their squares.
L1_PENALTY = 0.1
L2_PENALTY = 0.001

_FIT_ITERATIONS = 1_000
_COUNT_BATCH_BYTES = 2**22


class CueCounter:
    """Counts cues in deobfuscated text: space-delimited words, or stems with a leading space."""

    def __init__(self, cues: Sequence[str]) -> None:
        self.cues = list(cues)

    def features(self, text: str) -> list[tuple[int, float]]:
        """Return the index and length-normalized count of each cue found in the text."""
        counts = (
            Counter(cue for _, cue in self._automaton.iter(f" {text} "))
            if self.cues
            else {}
        )
        length_norm = (1 + text.count(" ") / 100) ** 0.25
        return [(cue, count / length_norm) for cue, count in counts.items()]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, cue in enumerate(self.cues):
            automaton.add_word(cue, index)
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class CueModel:
    """Logistic regression with non-negative weights, so benign padding cannot cancel a cue."""

    counter: CueCounter
    weights: np.ndarray
    intercept: float

    def probability(self, text: str) -> float:
        """Return the probability that a deobfuscated text has label 1."""
        score = sum(
            self.weights[cue] * value for cue, value in self.counter.features(text)
        )
        return float(_sigmoid(self.intercept + score))


def fit_cue_model(examples: DataFrame, max_cues: int) -> CueModel:
    """Fit a model on a bounded set of ``(label, restored)`` rows, using the top ``max_cues`` cues.

    If either label has no examples, warn and return a model that always predicts the smoothed
    positive rate.
    """
    label_counts = Counter(dict(examples.groupBy("label").count().collect()))
    if len(label_counts) < 2:
        warnings.warn(
            f"examples of labels 0 and 1 are needed, but there are {label_counts[0], label_counts[1]}"
        )
        return CueModel(
            CueCounter([]),
            np.zeros(0),
            np.log((label_counts[1] + 1) / (label_counts[0] + 1)),
        )
    counter = CueCounter(
        _select_top_cues(examples, label_counts[1] / label_counts.total(), max_cues)
    )
    features = map_texts(
        lambda texts: [*map(counter.features, texts.to_pylist())],
        col("restored"),
        "array<struct<cue int, value float>>",
    )
    table = examples.select("label", features.alias("features")).toArrow()
    feature_lists = table["features"].combine_chunks()
    cue_idx, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    row_idx = pc.list_parent_indices(feature_lists).to_numpy()
    labels = table["label"].to_numpy()
    *weights, intercept = _fit_logistic_regression(
        row_idx, cue_idx, values, labels, len(counter.cues)
    )
    return CueModel(counter, np.array(weights), float(intercept))


def _select_top_cues(
    examples: DataFrame, positive_rate: float, max_cues: int
) -> list[str]:
    positives, total = col("marked"), col("total")

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_term(positives, total * positive_rate) + g_term(
        total - positives, total * (1 - positive_rate)
    )
    top_cues = (
        examples.mapInArrow(_count_cues, "cue string, label int, texts bigint")
        .groupBy("cue")
        .agg(
            F.sum(col("texts") * col("label")).alias("marked"),
            F.sum("texts").alias("total"),
        )
        .filter((positives > total * positive_rate) & (g_statistic >= MIN_CHI_SQUARE))
        .orderBy(g_statistic.desc(), "cue")
        .limit(max_cues)
    )
    return [row.cue for row in top_cues.collect()]


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by cue and label, one slice of examples at a time."""
    for batch in batches:
        for part in slice_by_bytes(batch["restored"], _COUNT_BATCH_BYTES):
            words = pc.split_pattern(batch["restored"][part].cast(pa.string()), " ")
            row_cues = pa.table(
                {"row": pc.list_parent_indices(words), "cue": words.flatten()}
            )
            row_cues = row_cues.group_by(["row", "cue"], use_threads=False).aggregate(
                []
            )
            padded_words = pc.binary_join_element_wise(" ", row_cues["cue"], " ", "")
            stems = [
                pc.utf8_slice_codeunits(padded_words, 0, 1 + length)
                for length in STEM_LENGTHS
            ]
            row_cues = pa.concat_tables(
                row_cues.set_column(1, "cue", cue) for cue in (padded_words, *stems)
            )
            row_cues = row_cues.group_by(["row", "cue"], use_threads=False).aggregate(
                []
            )
            row_cues = row_cues.append_column(
                "label", batch["label"][part].take(row_cues["row"].to_numpy())
            )
            counts = row_cues.group_by(["cue", "label"], use_threads=False)
            counts = counts.aggregate([("row", "count")])
            yield from counts.rename_columns(["cue", "label", "texts"]).to_batches()


def _fit_logistic_regression(
    row_idx: np.ndarray,
    cue_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_cues: int,
) -> np.ndarray:
    """Fit on a sparse (COO) feature matrix using accelerated projected gradient descent.

    Returns the weights followed by the intercept.
    """
    row_idx = np.append(row_idx, np.arange(len(labels)))
    cue_idx = np.append(cue_idx, np.full(len(labels), num_cues))
    values = np.append(values, np.ones(len(labels)))
    is_cue = np.arange(num_cues + 1) < num_cues
    # The row sums of X'X / 4 bound the loss curvature, giving a safe step size for each weight.
    curvature = (
        np.bincount(cue_idx, values * np.bincount(row_idx, values)[row_idx]) / 4
        + L2_PENALTY
    )

    weights = lookahead = np.zeros(num_cues + 1)
    for step in range(_FIT_ITERATIONS):
        errors = _sigmoid(np.bincount(row_idx, values * lookahead[cue_idx])) - labels
        gradient = np.bincount(cue_idx, values * errors[row_idx]) + is_cue * (
            L1_PENALTY + L2_PENALTY * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_cue, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
