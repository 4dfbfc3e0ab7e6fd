"""Group lines so that any two with close fingerprints and similar lengths share a bucket.

An equi-join on blocks is only guaranteed to find pairs that differ in fewer bits than there are
blocks, and for a radius of a quarter of all bits the blocks would be too narrow to be selective.
Lines are therefore sorted by length and partitioned into bands. Each pair of bands with compatible
lengths goes to a task that compares their fingerprints, using :mod:`line_probe` for large inputs.
The work is quadratic in the number of lines of similar length, but reads no text. Storage is not
quadratic: each band is written once and read for every pair it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, pmod, shiftleft, when, xxhash64

from playledger.llm.batches import as_uint64
from playledger.llm.line_probe import (
    MAX_PROBE_DISTANCE,
    TooManyCandidatesError,
    probe_close_pairs,
)
from playledger.operators.components import find_component_roots
from playledger.operators.ranking import with_running_totals
from playledger.operators.skew import spread_join
from playledger.sources.tasks import ship_package_to_executors
from playledger.sources.workspace import stage

BAND_LINES = 2**17

# Below this many length-compatible pairs, brute force is faster than building an index.
PROBED_PAIRS = 2**31

_LINE_COLUMNS = ["key", "low", "high"]
_PACKED_COLUMNS = ["length", *_LINE_COLUMNS]
_FINGERPRINT_BITS = 128

# A float32 holds three-byte integers exactly, so one dot product covers three lines.
_LANES = 256 ** np.arange(3, dtype=np.int32)
_CLOSE_FLAG_MASKS = _FINGERPRINT_BITS * _LANES

# Tile dimensions (left lines by right lines), sized to fit in a core's cache.
_STRIP, _STRETCH = 256 * len(_LANES), 512


def build_candidate_buckets(
    lines: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return rows of ``lines (key, low, high, length)`` that have a candidate, once per ``bucket``.

    Two lines are candidates if their fingerprints differ in at most ``max_distance`` bits and their
    lengths do not rule out ``min_similarity``.
    """
    ship_package_to_executors()
    screen_pairs = partial(
        _screen_band_pairs, max_distance=max_distance, min_similarity=min_similarity
    )
    bucket_members = (
        _build_band_pairs(stage(_build_bands(lines), "bands"), min_similarity)
        .mapInArrow(
            screen_pairs,
            "meeting bigint, key bigint, low bigint, high bigint, group bigint",
        )
        .select(*_LINE_COLUMNS, xxhash64("meeting", "group").alias("bucket"))
    )
    return lines.join(stage(bucket_members, "buckets"), _LINE_COLUMNS)


def _assign_bands(lines: DataFrame) -> DataFrame:
    """Assign each line a ``band`` in length order. Lines of equal length are distributed by key."""
    length_counts = with_running_totals(
        lines.groupBy("length").count(), col("length"), ["count"]
    )
    position = col("running_count") - 1 - pmod("key", "count")
    band = floor(position / BAND_LINES).alias("band")
    return spread_join(lines, stage(length_counts, "lengths"), ["length"]).select(
        *_LINE_COLUMNS, "length", band
    )


def _build_bands(lines: DataFrame) -> DataFrame:
    """Build one row per ``band``, with its ``lines`` and ``shortest`` and ``longest`` lengths."""
    return (
        _assign_bands(lines)
        .repartition(lines.count() // BAND_LINES + 1, "band")
        .groupBy("band")
        .applyInArrow(
            _pack_band, "band bigint, shortest bigint, longest bigint, lines binary"
        )
    )


def _pack_band(band: pa.Table) -> pa.Table:
    """Serialise a band to one row, with its length-sorted lines in a blob Spark copies unparsed."""
    band = band.sort_by("length")
    columns = np.stack([band[name].to_numpy() for name in _PACKED_COLUMNS], dtype="<i8")
    metadata = {
        "band": band["band"][:1],
        "shortest": columns[0, :1],
        "longest": columns[0, -1:],
    }
    return pa.table(metadata | {"lines": pa.array([columns.tobytes()], pa.binary())})


def _unpack_band(lines: pa.Scalar) -> pa.Table:
    return pa.table(
        [*np.frombuffer(lines.as_py(), "<i8").reshape(len(_PACKED_COLUMNS), -1)],
        _PACKED_COLUMNS,
    )


def _build_band_pairs(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each band with itself and with every later band of compatible lengths.

    ``meeting`` identifies the pair. ``lines`` holds the first band and ``others`` the later one, or
    null for a self-pair. Tasks read both sides from the staged files: a shuffle would store a copy
    for every pair, and a broadcast would send all lines through the driver.
    """
    left = bands.alias("first")
    right = bands.alias("later").hint("shuffle_replicate_nl")
    left_band = col("first.band")
    right_band = col("later.band")
    lengths_compatible = col("first.longest") >= floor(
        col("later.shortest") * min_similarity
    )
    return left.join(right, (left_band <= right_band) & lengths_compatible).select(
        (shiftleft(left_band, 32) + right_band).alias("meeting"),
        "first.lines",
        when(left_band < right_band, col("later.lines")).alias("others"),
    )


def _screen_band_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair_id, *packed_bands in zip(*batch.columns):
            bands = [_unpack_band(packed) for packed in packed_bands if packed.is_valid]
            rows = pa.concat_tables(bands).select(_LINE_COLUMNS)
            pairs = _find_close_pairs(bands[0], bands[-1], max_distance, min_similarity)
            offset = [[0], [len(rows) - len(bands[-1])]]
            labels = _label_components(len(rows), (pair + offset for pair in pairs))
            with_pair_id = rows.add_column(0, "meeting", pa.repeat(pair_id, len(rows)))
            with_labels = with_pair_id.append_column("group", pa.array(labels))
            yield from with_labels.filter(np.bincount(labels)[labels] > 1).to_batches()


def _find_close_pairs(
    lines: pa.Table, other_lines: pa.Table, max_distance: int, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield two-row index arrays of edges that connect all candidate pairs between two bands."""
    min_lengths = np.floor(other_lines["length"].to_numpy() * min_similarity)
    stops = np.searchsorted(min_lengths, lines["length"].to_numpy(), side="right")
    pair_counts = stops - np.arange(len(lines)) if other_lines is lines else stops
    if pair_counts.sum() >= PROBED_PAIRS and max_distance <= MAX_PROBE_DISTANCE:
        n_too_short = np.count_nonzero(stops == 0)
        left = _get_fingerprints(lines)[n_too_short:]
        right = (
            left
            if other_lines is lines
            else _get_fingerprints(other_lines)[: stops[-1]]
        )
        with suppress(TooManyCandidatesError):
            yield from (
                pair + [[n_too_short], [0]]
                for pair in probe_close_pairs(left, right, max_distance)
            )
            return
    yield from _find_pairs_brute_force(lines, other_lines, stops, max_distance)


def _find_pairs_brute_force(
    lines: pa.Table, other_lines: pa.Table, stops: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield candidate edges by comparing each line with ``other_lines`` up to its stop index."""
    bits = _unpack_bits(lines)
    other_bits = np.ones((len(other_lines), _FINGERPRINT_BITS + 1), np.float32)
    other_bits[:, :_FINGERPRINT_BITS] = _unpack_bits(other_lines)
    any_close_mask = int(_CLOSE_FLAG_MASKS.sum())
    for row_start in range(0, len(lines), _STRIP):
        tile_bits = bits[row_start : row_start + _STRIP]
        weights = _weights(tile_bits, max_distance)
        stop = int(stops[row_start + len(tile_bits) - 1])
        for col_start in range(
            row_start if other_lines is lines else 0, stop, _STRETCH
        ):
            margins = (
                weights @ other_bits[col_start : min(col_start + _STRETCH, stop)].T
            ).astype(np.int32)
            hits = np.flatnonzero(
                np.bitwise_or.reduce(margins, axis=1) & any_close_mask
            )
            if len(hits):
                is_close = (margins[hits, None] & _CLOSE_FLAG_MASKS[:, None]) != 0
                rows, columns = _find_spanning_pairs(
                    is_close.reshape(-1, margins.shape[1])
                )
                hit_indices, lanes = np.divmod(rows, len(_LANES))
                yield np.stack(
                    [
                        row_start + hits[hit_indices] * len(_LANES) + lanes,
                        col_start + columns,
                    ]
                )


def _get_fingerprints(lines: pa.Table) -> np.ndarray:
    """Return the fingerprints as rows of two 64-bit halves."""
    return np.stack([as_uint64(lines["low"]), as_uint64(lines["high"])], axis=1)


def _unpack_bits(lines: pa.Table) -> np.ndarray:
    """Unpack the fingerprints into rows of zeros and ones."""
    return np.unpackbits(_get_fingerprints(lines).view(np.uint8), axis=1)


def _weights(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Build one weight row per three lines, to multiply with another line's bits and a trailing one.

    Each byte of the product is 128 plus ``max_distance`` minus the distance to one of the three, so
    its top bit flags a close pair. No partial sum reaches 2**24, so there is no rounding error.
    """
    weights = np.zeros(
        (len(bits) + -len(bits) % len(_LANES), _FINGERPRINT_BITS + 1), np.float32
    )
    if max_distance >= _FINGERPRINT_BITS:
        weights[: len(bits), _FINGERPRINT_BITS] = _FINGERPRINT_BITS
    elif max_distance >= 0:
        weights[: len(bits), :_FINGERPRINT_BITS] = np.where(bits, 1, -1)
        weights[: len(bits), _FINGERPRINT_BITS] = (
            _FINGERPRINT_BITS + max_distance - bits.sum(axis=1)
        )
    return _LANES.astype(np.float32) @ weights.reshape(
        -1, len(_LANES), _FINGERPRINT_BITS + 1
    )


def _find_spanning_pairs(adjacency: np.ndarray) -> np.ndarray:
    """Return a reduced edge set that preserves the connectivity of a bipartite adjacency matrix.

    Each column keeps the edge to its first row. Any other row needs only one edge to each group of
    columns that share a first row.
    """
    rows, columns = np.divmod(np.flatnonzero(adjacency), adjacency.shape[1])
    if len(rows) < 64:
        return np.stack([rows, columns])
    first_rows = adjacency.argmax(axis=0)[columns]
    edge_ids = np.arange(len(rows))
    selected_edges = np.empty((len(adjacency), len(adjacency)), np.int32)
    selected_edges[rows, first_rows] = edge_ids
    keep_mask = (rows == first_rows) | (selected_edges[rows, first_rows] == edge_ids)
    return np.stack([rows[keep_mask], columns[keep_mask]])


def _label_components(size: int, pairs: Iterable[np.ndarray]) -> np.ndarray:
    """Label each node with its connected component's lowest index. Buffers about ``size`` edges."""
    labels = np.arange(size)
    pending_edges = []
    n_pending = 0
    for left, right in pairs:
        left, right = labels[left], labels[right]
        if len(unmerged := np.flatnonzero(left != right)):
            pending_edges.append(np.stack([left[unmerged], right[unmerged]]))
            n_pending += len(unmerged)
        if n_pending >= size:
            labels = find_component_roots(size, *np.hstack(pending_edges))[labels]
            pending_edges = []
            n_pending = 0
    return (
        find_component_roots(size, *np.hstack(pending_edges))[labels]
        if pending_edges
        else labels
    )
