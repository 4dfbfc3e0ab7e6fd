"""Rule-based quality filters using word counts and the compression ratios of natural text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from playledger.llm.batches import map_texts
from playledger.llm.documents import sanitize_text

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

_VERDICT_SCHEMA = """struct<
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, ratio double, n_chunks bigint,
    n_repetitive_chunks bigint, n_incompressible_chunks bigint
>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in a
    repeated word trigram. Its zstandard compression ratio (compressed / original bytes) must also
    lie in the band for its length, since short texts barely compress and longer ones compress
    better. ``bands`` lists ``(bytes, min_ratio, max_ratio)``; bounds between entries are
    interpolated on log length.

    A mix of repetition and noise can have a normal overall ratio, so the text is also compressed in
    chunks of ``chunk_bytes``. At most ``max_odd_share`` of the chunks may fall outside their band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.50, 1.30),
        (256, 0.40, 0.86),
        (1_024, 0.29, 0.73),
        (4_096, 0.23, 0.68),
        (16_384, 0.19, 0.64),
        (262_144, 0.14, 0.60),
    )
    chunk_bytes: int = 1_024
    max_odd_share: float = 0.3
    level: int = 3

    def band(self, size: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio for natural text of ``size`` bytes."""
        sizes, *bounds = zip(*self.bands)
        min_ratio, max_ratio = (
            np.interp(np.log(max(size, 1)), np.log(sizes), ratios) for ratios in bounds
        )
        return float(min_ratio), float(max_ratio)


def verdict(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of a text's counts and ratios, a ``kept`` flag and any failure ``reason``."""
    return map_texts(partial(_evaluate_texts, rules=rules), text, _VERDICT_SCHEMA)


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`verdict` for every row, without a shuffle.

    Words are split on ASCII whitespace. Null text counts as empty and has too few words. Thresholds
    are inclusive. Rows with null ids and duplicate rows are evaluated normally, and other columns
    are ignored. Texts longer than the last band use that band. Empty input returns no rows.
    """
    verdicts = docs.select("doc_id", verdict(sanitize_text(), rules).alias("verdict"))
    return verdicts.select("doc_id", "verdict.*")


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all their columns."""
    return docs.filter(verdict(sanitize_text(), rules)["kept"])


def _evaluate_texts(texts: pa.Array, rules: QualityRules) -> list[dict]:
    compressor = zstandard.ZstdCompressor(level=rules.level)
    return [
        _evaluate_text(text, compressor, rules)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _evaluate_text(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> dict:
    def compute_compression_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 1.0

    counts = _compute_text_counts(text)
    ratio = compute_compression_ratio(text)
    chunk_size = rules.chunk_bytes
    min_ratio, max_ratio = rules.band(len(text))
    min_chunk_ratio, max_chunk_ratio = rules.band(chunk_size)
    # The last chunk may overlap the previous one, so that all chunks have the same size and band.
    starts = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) > chunk_size
        else []
    )
    chunk_ratios = [
        compute_compression_ratio(text[start : start + chunk_size]) for start in starts
    ]
    n_repetitive = sum(chunk_ratio < min_chunk_ratio for chunk_ratio in chunk_ratios)
    n_incompressible = sum(
        chunk_ratio > max_chunk_ratio for chunk_ratio in chunk_ratios
    )

    n_repeat_words = counts["n_repeat_words"]
    n_words = counts["n_words"]
    base_failures = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
    }
    failures = base_failures | {
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": n_repetitive + n_incompressible
        > rules.max_odd_share * len(starts),
    }
    return counts | {
        "base_failed": any(base_failures.values()),
        "kept": not any(failures.values()),
        "reason": next((name for name, failed in failures.items() if failed), None),
        "ratio": ratio,
        "n_chunks": len(starts),
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
