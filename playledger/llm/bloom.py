"""Blocked Bloom filters that test whether a hash occurs at least once, or at least twice.

All bits for a hash fall in one 64-bit word. A filter has two layers: ``once`` for bits set at least
once, and ``again`` for bits set at least twice. Filters merge losslessly: a bit in both ``once``
layers is set in ``again``. Each task therefore builds a partial filter, and the partial filters are
merged segment by segment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playledger.llm.arrays import splitmix64
from playledger.llm.batches import as_uint64
from playledger.sources.tasks import ship_package_to_executors

# Five hashes per word and five bits per hash give a 1% false positive rate.
HASHES_PER_WORD = 5
BITS_PER_HASH = 5

# Cap each filter at 128 MB, regardless of input size.
MAX_WORDS = 2**24
CAPACITY = MAX_WORDS * HASHES_PER_WORD

_SEGMENT_WORDS = 2**16
_MAX_BUFFERED_BATCHES = 100
_ENTRY_DTYPE = np.dtype([("word", "<u4"), ("once", "<u8"), ("again", "<u8")])


def broadcast_filter(
    hashes: DataFrame, count: int, repeated_only: bool = False
) -> Broadcast:
    """Build and broadcast a Bloom filter from a single ``bigint`` column of ``count`` values.

    With ``repeated_only``, the filter holds values that occur at least twice. There are no false
    negatives, but the false positive rate grows once the input exceeds ``CAPACITY``.
    """
    ship_package_to_executors()
    words = np.zeros(min(count // HASHES_PER_WORD + 1, MAX_WORDS), np.uint64)
    layer = "again" if repeated_only else "once"
    segments = (
        hashes.toDF("hash")
        .mapInArrow(
            partial(_build_partial_filter, size=len(words)),
            "segment bigint, entries binary",
        )
        .repartition("segment")
        .mapInArrow(
            partial(_merge_segments, layer=layer), "segment bigint, words binary"
        )
    )
    for segment, payload in segments.collect():
        target = words[segment * _SEGMENT_WORDS :][:_SEGMENT_WORDS]
        target[:] = np.frombuffer(payload, np.uint64, len(target))
    return hashes.sparkSession.sparkContext.broadcast(words)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each unsigned hash for membership. False means it is definitely not in the filter."""
    word_idx, masks = _place(hashes, len(words))
    return words[word_idx] & masks == masks


def _place(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    positions = splitmix64(hashes, seed=1)
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * BITS_PER_HASH, 6):
        masks |= np.uint64(1) << ((positions >> np.uint64(shift)) & np.uint64(63))
    return (splitmix64(hashes) % np.uint64(size)).astype(np.int64), masks


def _build_partial_filter(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial filter as the nonzero words of each segment."""
    batches = filter(len, batches)
    while buffered := [
        as_uint64(batch[0]) for batch in islice(batches, _MAX_BUFFERED_BATCHES)
    ]:
        entries = _entries(*_place(np.concatenate(buffered), size))
        segments, starts = np.unique(
            entries["word"] // _SEGMENT_WORDS, return_index=True
        )
        payloads = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
        yield pa.record_batch(
            {"segment": segments.astype(np.int64), "entries": payloads}
        )


def _entries(word_idx: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Reduce bitmasks to one entry per word, using a segmented scan with a doubling stride."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = masks[order]
    again = np.zeros_like(masks)
    stride = 1
    while len(prev := np.flatnonzero(word_idx[stride:] == word_idx[:-stride])):
        again[prev + stride] |= again[prev] | (once[prev] & once[prev + stride])
        once[prev + stride] |= once[prev]
        stride *= 2
    is_last = np.append(word_idx[1:] != word_idx[:-1], True)
    return np.rec.fromarrays(
        [word_idx[is_last], once[is_last], again[is_last]], dtype=_ENTRY_DTYPE
    )


def _merge_segments(
    batches: Iterator[pa.RecordBatch], layer: str
) -> Iterator[pa.RecordBatch]:
    merged = defaultdict(
        lambda: np.zeros(_SEGMENT_WORDS, [("once", "<u8"), ("again", "<u8")])
    )
    for batch in batches:
        for segment, payload in zip(batch["segment"].to_pylist(), batch["entries"]):
            entries = np.frombuffer(payload.as_py(), _ENTRY_DTYPE)
            acc = merged[segment]
            word_idx = entries["word"] % _SEGMENT_WORDS
            acc["again"][word_idx] |= entries["again"] | (
                acc["once"][word_idx] & entries["once"]
            )
            acc["once"][word_idx] |= entries["once"]
    for segment, acc in merged.items():
        yield pa.record_batch({"segment": [segment], "words": [acc[layer].tobytes()]})
