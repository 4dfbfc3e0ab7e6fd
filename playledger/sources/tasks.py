"""Run I/O, such as API requests and file reads, inside Spark tasks."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from importlib import import_module
from itertools import chain
from typing import Any, NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Rows may hold whole documents, so batches are capped by text size as well as row count.
_BATCH_ROWS = 4_096
_BATCH_CHARACTERS = 2**21

# Session defaults that apply the same size limit to the Arrow batches Spark sends to Python.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_CHARACTERS)
}


def ship_package_to_executors() -> None:
    """Pickle this package's task code by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(import_module("playledger"))


def flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results, transferring data as Arrow batches."""
    return map_partitions(df, lambda rows: chain.from_iterable(map(func, rows)), schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Like :func:`flat_map`, but pass ``func`` a lazy, ordered iterator over each partition."""
    ship_package_to_executors()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_batches(
            func(row for batch in batches for row in batch.to_pylist())
        ):
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def create_strict_decoder() -> json.JSONDecoder:
    """Create a JSON decoder that accepts integers of any length but rejects NaN and Infinity."""

    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(parse_constant=reject_constant, parse_int=float)


def _iter_batches(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, char_count = [], 0
    for record in records:
        batch.append(record)
        char_count += sum(
            len(value) for value in record.values() if isinstance(value, (str, bytes))
        )
        if len(batch) == _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
