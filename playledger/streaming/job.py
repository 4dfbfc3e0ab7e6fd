"""Base class and deduplication helper for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from playledger.session import session_defaults, get_shuffle_partitions

# State is never evicted, so store it off-heap in RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one shared ``folder``.

    Each micro-batch is stored under its batch id, and Spark retries an incomplete batch with the
    same id and rows. This gives exactly-once semantics across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def run(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with session_defaults(self.spark, {**_STATE_DEFAULTS, **shuffle_conf}):
            query = (
                self.changes(*streams)
                .writeStream.outputMode("update")
                .foreachBatch(self.store)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose updated rows are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new exactly when its first and last batch times are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
