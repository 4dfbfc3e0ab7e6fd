"""Split Arrow batches into bounded-size chunks for processing in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playledger.llm.arrays import slice_by_weight, concat_ranges
from playledger.sources.tasks import ship_package_to_executors

# Sized so that arrays derived from a slice, at eight bytes per character, fit in a core's cache.
SLICE_BYTES = 2**16


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes of text. A longer text gets its own slice, unsplit."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), limit
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all lines, the index of each line's source text, and its index within that text."""
    lines = pc.split_pattern(texts, "\n")
    counts = lines.value_lengths().to_numpy().astype(np.int64)
    return (
        lines.flatten(),
        np.repeat(np.arange(len(texts)), counts),
        concat_ranges(counts),
    )


def join_lines(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Join the lines between each pair of consecutive ``offsets`` into one text."""
    grouped = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), lines)
    return pc.binary_join(grouped, pa.scalar("\n", lines.type))


def map_texts(
    func: Callable[[pa.Array], Sequence], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF. It must return one result per text."""
    ship_package_to_executors()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.array(func(texts[chunk]), arrow_type)

    # The UDF is deterministic; marking it otherwise stops Spark from re-evaluating it at each use.
    return arrow_udf(process_batches, result_type).asNondeterministic()(text)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk batches sorted by ``key`` so that no group spans two batches.

    Yields a table and, for each row, the exclusive end offset of its group. The caller must
    ensure that group sizes are bounded.
    """

    def with_group_ends(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table[key].to_numpy()
        return table, np.searchsorted(keys, keys, side="right")

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = table[last_group_start:].to_batches()
        if last_group_start:
            yield with_group_ends(table[:last_group_start])
    if pending:
        yield with_group_ends(pa.Table.from_batches(pending))


def as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a ``bigint`` column without nulls as unsigned 64-bit integers."""
    return values.to_numpy().view(np.uint64)
