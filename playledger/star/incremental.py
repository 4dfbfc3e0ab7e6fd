"""Incrementally loaded fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    struct,
    when,
)

from playledger.functions.columns import null_to_zero, total
from playledger.functions.numbers import single_bit_mask
from playledger.functions.times import utc_day
from playledger.operators.selection import union_all
from playledger.operators.skew import spread_join
from playledger.session import run_concurrently
from playledger.sources import folders
from playledger.sources.batches import BatchStore
from playledger.sources.tables import create_empty_df
from playledger.sources.workspace import materialize, stage
from playledger.star.records import ACTIVITY_COLUMNS, SNAPSHOT_KEYS
from playledger.star.tables import to_engagement_rows

_FACT_COLUMNS = ["record_id", *SNAPSHOT_KEYS, "visitor_id", "date", *ACTIVITY_COLUMNS]
_FACT_SCHEMA = (
    "record_id bigint, media_id string, snapshot_ts timestamp, visitor_id string, date date, "
    "load_count int, play_count int, last_active_at string"
)
_SEEN_RECORDS_SCHEMA = (
    "media_id string, block bigint, appended bigint, late bigint, mark timestamp"
)
_WATERMARKS_SCHEMA = (
    "media_id string, appended_rows bigint, late_rows bigint, mark timestamp"
)


class WatermarkedFact:
    """An append-only fact table that loads only snapshots newer than each video's watermark.

    Watermarks alone determine what is appended. To distinguish late records from those already
    processed, each run also stores its previously unseen record ids in 64-bit bitmaps.

    A run writes its rows as a numbered batch, then commits by writing its watermarks under the same
    batch id. Uncommitted rows are ignored, so a run that fails in between is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._facts = BatchStore(spark, f"{folder}/fact", _FACT_SCHEMA)
        self._seen = BatchStore(spark, f"{folder}/seen", _SEEN_RECORDS_SCHEMA)
        self._marks = BatchStore(spark, f"{folder}/marks", _WATERMARKS_SCHEMA)

    def run(self, records: DataFrame) -> None:
        """Append new visitor records. The input may overlap with that of earlier runs.

        An unseen record at or before its video's watermark is counted as late and skipped;
        :class:`DailyPartitionedFact` can backfill it. Each record is counted exactly once, as
        either appended or late, regardless of when it arrives.
        """
        batch_id = self._marks.next_number()
        watermarks = self._marks.read_last()
        is_late = coalesce(col("snapshot_ts") <= col("mark"), lit(False))
        block = shiftright("record_id", 6).alias("block")
        # Keep full rows only for records past the watermark; reduce the rest to bitmaps map-side.
        incoming_df = stage(
            spread_join(to_engagement_rows(records), watermarks, ["media_id"], "left")
            .groupBy(
                "media_id", block, when(~is_late, struct(*_FACT_COLUMNS)).alias("row")
            )
            .agg(bit_or(single_bit_mask("record_id")).alias("ids")),
            "met",
        )
        unseen_bitmaps = _find_unseen_records(
            incoming_df, self._seen.read(self._marks.numbers())
        )
        new_bitmaps, _ = run_concurrently(
            records.sparkSession,
            lambda: self._seen.write(unseen_bitmaps, batch_id),
            lambda: self._facts.write(
                incoming_df.filter("row IS NOT NULL").select("row.*"), batch_id
            ),
        )
        self._marks.write(_advance(watermarks, new_bitmaps), batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed runs."""
        return self._facts.read(self._marks.numbers()).drop("batch")

    def run_log(self) -> DataFrame:
        """Return the appended count, late count and watermark per run and video seen so far."""
        return self._marks.read().select(
            col("batch").alias("run_no"),
            "media_id",
            "appended_rows",
            "late_rows",
            "mark",
        )


def _find_unseen_records(incoming_df: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    """Return previously unseen record ids as ``appended`` and ``late`` bitmaps per block."""
    seen_mask = null_to_zero(bit_or(col("appended").bitwiseOR(col("late"))))

    def build_unseen_mask(condition: Column) -> Column:
        return null_to_zero(bit_or(when(condition, col("ids")))).bitwiseAND(
            bitwise_not(seen_mask)
        )

    is_new = col("row.record_id").isNotNull()
    return (
        union_all([incoming_df, seen_bitmaps])
        .groupBy("media_id", "block")
        .agg(
            build_unseen_mask(is_new).alias("appended"),
            build_unseen_mask(~is_new).alias("late"),
            F.max("row.snapshot_ts").alias("mark"),
        )
        .filter("appended != 0 OR late != 0")
    )


def _advance(watermarks: DataFrame, new_bitmaps: DataFrame) -> DataFrame:
    counts = [
        total(bit_count(kind)).alias(f"{kind}_rows") for kind in ("appended", "late")
    ]
    return (
        union_all([watermarks, new_bitmaps])
        .groupBy("media_id")
        .agg(*counts, F.max("mark").alias("mark"))
    )


class DailyPartitionedFact:
    """A fact table partitioned by snapshot day that stores each record once, even late arrivals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def merge(self, records: DataFrame) -> None:
        """Insert the visitor records that are not already in the table.

        Reads only the partitions for the days in ``records`` and never rewrites existing files.
        The merge is idempotent, so it is safe to rerun after either success or failure.
        """
        day = utc_day("snapshot_ts").alias("snapshot_day")
        new_df = to_engagement_rows(records).select(*_FACT_COLUMNS, day).distinct()
        if folders.exists(self._spark, self._folder):
            # Collect the distinct days as literals to enable static partition pruning.
            days = [
                row.snapshot_day for row in records.select(day).distinct().collect()
            ]
            existing_df = self.read().filter(col("snapshot_day").isin(days))
            new_df = new_df.join(
                existing_df.select("record_id"), "record_id", "left_anti"
            )
        writer = new_df.hint("rebalance", "snapshot_day").write.mode("append")
        writer.partitionBy("snapshot_day").parquet(self._folder)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        schema = f"{_FACT_SCHEMA}, snapshot_day date"
        if not folders.exists(self._spark, self._folder):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._folder)

    def merge_and_report(self, records: DataFrame) -> DataFrame:
        """Merge ``records`` and report each daily partition as new, backfilled or untouched."""
        totals_before = materialize(
            self.read().groupBy("snapshot_day").agg(count("*").alias("rows_before"))
        )
        self.merge(records)
        totals_after = (
            self.read()
            .groupBy("snapshot_day")
            .agg(count("*").alias("rows_after"), total("play_count").alias("play_sum"))
        )
        status = (
            when(col("rows_before") == 0, "new")
            .when(col("rows_after") > col("rows_before"), "backfilled")
            .otherwise("untouched")
        )
        return (
            totals_after.join(totals_before, "snapshot_day", "left")
            .fillna({"rows_before": 0})
            .select(
                "snapshot_day",
                "rows_before",
                "rows_after",
                "play_sum",
                status.alias("status"),
            )
        )
