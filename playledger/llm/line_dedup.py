"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_xor, col, collect_list, struct
from pyspark.sql.types import StructType

from playledger.functions.columns import make_unique_name
from playledger.functions.numbers import single_bit_mask
from playledger.llm.batches import join_lines, split_lines, slice_by_bytes, as_uint64
from playledger.llm.documents import update_text, document_key, sanitize_text
from playledger.llm.line_links import SimilarityConfig, find_near_duplicate_lines
from playledger.llm.line_prints import (
    NormalizedLines,
    build_normalization_table,
    is_content,
)
from playledger.operators.skew import spread_join
from playledger.sources.tasks import ship_package_to_executors
from playledger.sources.workspace import stage

TILE_LINES = 128

_LINES_AT_HAND, _BYTES_AT_HAND = 2**14, 2**20


def dedup_lines(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Keep one occurrence per connected component of exact or near-duplicate lines.

    Lines are split on ``\\n`` and compared by their lowercased letters and digits. The first
    occurrence in the document with the smallest id is kept verbatim; null ids sort last, and a hash
    of the text breaks ties. Lines without a letter or digit are always kept. ``tile_lines`` limits
    how many lines a task compares at once and does not affect the result.

    Every row is returned with all its columns, even if no lines remain, and ``n_chars`` is updated
    to match. Null text stays null. Rows with the same id and text count as one document and get the
    same output. Lines of any length are compared in full. Empty input returns no rows.
    """
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    lines = stage(_distinct_lines(texts, likeness.blocks), "lines")
    near_duplicates = find_near_duplicate_lines(lines, texts, likeness, tile_lines)

    key_col, bitmaps_col = (
        make_unique_name(name, docs.columns) for name in ("document", "numbers")
    )
    bitmaps = _build_kept_line_bitmaps(lines.select("first"), near_duplicates).toDF(
        key_col, bitmaps_col
    )
    joined = spread_join(
        docs.withColumn(key_col, document_key()), bitmaps, [key_col], "left"
    )
    filtered_text = arrow_udf(_filter_line_batches, "string").asNondeterministic()(
        sanitize_text(), col(bitmaps_col)
    )
    return update_text(joined, filtered_text).drop(key_col, bitmaps_col)


def _distinct_lines(texts: DataFrame, blocks: int) -> DataFrame:
    """Return each distinct normalized line's hash, fingerprint, length and ``first`` occurrence."""
    ship_package_to_executors()
    fields = StructType.fromDDL(
        "number long, key long, low long, high long, length long"
    )
    schema = StructType([texts.schema["document"], *fields])
    return (
        texts.mapInArrow(partial(_extract_line_occurrences, blocks=blocks), schema)
        .groupBy("key", "low", "high", "length")
        .agg(F.min(struct("document", "number")).alias("first"))
    )


def _build_kept_line_bitmaps(
    first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Encode the line numbers to keep in each document as a list of ``(start, bits)`` bitmaps.

    Every near-duplicate also appears in ``first_occurrences``, so the XOR clears its bit.
    """
    start = col("first.number").bitwiseAND(-64).alias("start")
    return (
        first_occurrences.union(near_duplicates)
        .groupBy("first.document", start)
        .agg(bit_xor(single_bit_mask("first.number")).alias("bits"))
        .groupBy("document")
        .agg(collect_list(struct("start", "bits")))
    )


def _extract_line_occurrences(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    normalization_table = build_normalization_table()
    for batch in batches:
        texts, row_idx, line_numbers = split_lines(batch["text"])
        for start in range(0, len(texts), _LINES_AT_HAND):
            positions, *columns = _fingerprint_lines(
                texts[start : start + _LINES_AT_HAND], normalization_table, blocks
            )
            positions += start
            locations = {
                "document": batch["document"].take(row_idx[positions]),
                "number": line_numbers[positions],
            }
            yield pa.record_batch(
                locations | dict(zip(("key", "low", "high", "length"), columns))
            )


def _fingerprint_lines(
    texts: pa.Array, normalization_table: np.ndarray, blocks: int
) -> np.ndarray:
    """Return a 5 x n array of position, hash, fingerprint halves and length per content line."""
    results = []
    for part in slice_by_bytes(texts):
        lines = NormalizedLines.from_arrow(texts[part], normalization_table)
        keys = lines.keys()
        hashes = np.vstack([keys, lines.fingerprints(keys, blocks)]).view(np.int64)
        results.append(np.vstack([part.start + lines.places, hashes, lines.lengths()]))
    return np.hstack(results)


def _filter_line_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, bitmaps in batches:
        for part in slice_by_bytes(texts, _BYTES_AT_HAND):
            yield _filter_lines(texts[part], bitmaps[part])


def _filter_lines(texts: pa.Array, kept: pa.Array) -> pa.Array:
    """Drop content lines not set in the ``kept`` bitmaps. Return null for unchanged texts."""
    lines, _, line_numbers = split_lines(texts)
    offsets = np.append(np.flatnonzero(line_numbers == 0), len(lines))
    starts, bits = kept.flatten().flatten()
    doc_offsets = offsets[:-1].repeat(kept.value_lengths().fill_null(0).to_numpy())
    bitmap_words = np.zeros(len(lines), np.uint64)
    bit_positions = line_numbers & 63
    bitmap_words[doc_offsets + starts.to_numpy()] = as_uint64(bits)
    keep_mask = (
        bitmap_words[np.arange(len(lines)) - bit_positions]
        >> bit_positions.astype(np.uint64)
        & 1
        == 1
    )
    keep_mask[~keep_mask] = ~_has_content(lines.filter(~keep_mask))
    new_offsets = np.append(0, np.cumsum(keep_mask))[offsets]
    filtered_texts = join_lines(lines.filter(keep_mask), new_offsets).cast(pa.string())
    return pc.if_else(np.diff(new_offsets) < np.diff(offsets), filtered_texts, None)


def _has_content(lines: pa.Array) -> np.ndarray:
    mask = pc.match_substring_regex(lines, "[0-9A-Za-z]").to_numpy(zero_copy_only=False)
    mask[~mask] = [
        any(map(is_content, line)) for line in lines.filter(~mask).to_pylist()
    ]
    return mask
