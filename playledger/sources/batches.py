"""Tables written as numbered, atomically committed batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from playledger.operators.selection import newest
from playledger.sources import folders
from playledger.sources.tables import create_empty_df

_PARTITION_PREFIX = "batch="


@dataclass(frozen=True)
class BatchStore:
    """A single-writer table with a fixed ``schema``, partitioned as ``<path>/batch=<number>``.

    A batch is committed once Spark writes its success marker. A partial batch is ignored and is
    overwritten by the next attempt, which makes restarts safe.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    def numbers(self, after: float = -math.inf, before: float = math.inf) -> list[int]:
        """List committed batch ids, oldest first, optionally within exclusive bounds."""
        return [n for n in self._started() if after < n < before and self.has(n)]

    def last(self, before: float = math.inf) -> list[int]:
        """Like :meth:`numbers`, but return only the latest id, without checking older batches."""
        committed_ids = (
            n for n in reversed(self._started()) if n < before and self.has(n)
        )
        return list(islice(committed_ids, 1))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return folders.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def next_number(self) -> int:
        """Return the id after the latest committed batch, or 1 if there is none."""
        return max(self.last(), default=0) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(self._folder(batch_id), self.file_format, mode="overwrite")
        return self.read([batch_id]).drop("batch")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed ones, with their ids in a ``batch`` column."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        schema = f"{self.schema}, batch int"
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        return self.spark.read.load(paths, self.file_format, schema, basePath=self.path)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.last()).drop("batch")

    def stream(self) -> DataFrame:
        """Stream rows as files arrive, for tables whose readers do not need complete batches."""
        folders.create_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "ignoreMissingFiles", True
        )
        stream_df = reader.load(self.path, self.file_format, recursiveFileLookup=True)
        batch_id = regexp_extract(
            "_metadata.file_path", rf"/{_PARTITION_PREFIX}(\d+)/[^/]+$", 1
        )
        return stream_df.withColumn("batch", batch_id.cast("int"))

    def _started(self) -> list[int]:
        names = folders.list_children(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{batch_id}"


MergeFunction = Callable[[DataFrame], DataFrame]


def last_write_wins(*keys: str) -> MergeFunction:
    """Return an upsert merge function that keeps each key's row from its latest batch."""
    return lambda df: newest(df, keys, ["batch"]).drop("batch")


class MergeOnReadTable:
    """A table that stores changes and merges them on read, so write cost scales with the changes.

    ``merge`` reduces rows with a ``batch`` column to the table's rows. Every ``rebase_every``
    batches the table is compacted into a new base, which bounds how much a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        rebase_every: int = 16,
    ) -> None:
        self.changes = BatchStore(spark, f"{path}/changes", schema)
        self._bases = BatchStore(spark, f"{path}/bases", schema)
        self._merge = merge
        self._rebase_every = rebase_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch of changes and return them. Replaying a batch is idempotent."""
        stored_df = self.changes.write(df, batch_id)
        if (batch_id + 1) % self._rebase_every == 0 and not self._bases.has(batch_id):
            self._bases.write(self.read(before=batch_id + 1), batch_id)
        return stored_df

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        base_ids = self._bases.last(before)
        change_ids = self.changes.numbers(max(base_ids, default=-1), before)
        return self._merge(
            self._bases.read(base_ids).unionByName(self.changes.read(change_ids))
        )
