"""Monitor incoming snapshots for volume, stats and visitor completeness, and play milestones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from playledger.functions.columns import null_to_zero
from playledger.functions.numbers import INT_MAX, is_valid_count, valid_count_or_null
from playledger.functions.times import SECONDS_PER_HOUR
from playledger.operators.selection import union_all
from playledger.schemas import MEDIA, VISITORS
from playledger.sources.batches import MergeOnReadTable, last_write_wins
from playledger.star.records import SNAPSHOT_KEYS, aggregate_record_bitmaps
from playledger.streaming.job import StreamJob

LATE_AFTER_SECONDS = SECONDS_PER_HOUR
PAIRING_WINDOW_SECONDS = 600
MILESTONES = [10**power for power in range(2, len(str(INT_MAX)))]

_MICROS_PER_SECOND = 1_000_000

_WINDOWS_SCHEMA = (
    "window_start timestamp, row_count bigint, late_rows bigint, null_keys bigint, "
    "bad_counters bigint, last_landed_at timestamp"
)
_JOIN_SIDES_SCHEMA = (
    "media_id string, slot bigint, entity string, snapshot_ts timestamp, "
    "block bigint, records int, landed_at timestamp"
)
_PAIRS_SCHEMA = (
    "media_id string, snapshot_ts timestamp, record_count bigint, complete_at timestamp"
)
_MILESTONES_SCHEMA = "media_id string, milestone bigint, reached_ts timestamp, play_count bigint, crossed boolean"


class LandingWindows(StreamJob):
    """Counts total, late and invalid visitor records in 24-hour windows sliding every six hours."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        merge_fn = last_write_wins("window_start")
        self.windows = MergeOnReadTable(
            spark, f"{folder}/windows", _WINDOWS_SCHEMA, merge_fn
        )

    def changes(self, records: DataFrame) -> DataFrame:
        delay_micros = unix_micros("landed_at") - unix_micros("snapshot_ts")
        has_invalid_counter = (
            valid_count_or_null("load_count").isNull()
            | valid_count_or_null("play_count").isNull()
        )
        return (
            records.groupBy(window("snapshot_ts", "24 hours", "6 hours"))
            .agg(
                count("*").alias("row_count"),
                count_if(delay_micros > LATE_AFTER_SECONDS * _MICROS_PER_SECOND).alias(
                    "late_rows"
                ),
                count_if(col("visitor_key").isNull()).alias("null_keys"),
                count_if(has_invalid_counter).alias("bad_counters"),
                F.max("landed_at").alias("last_landed_at"),
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()


class SnapshotPairing(StreamJob):
    """Joins each stats snapshot to the visitor records timestamped up to ten minutes after it.

    A row-level stream-stream join would put all records of a hot video in one state partition.
    Instead, each join side is aggregated per snapshot and stored indefinitely, so a match can
    arrive arbitrarily late. Only the time slots affected by a batch are joined again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.halves = MergeOnReadTable(
            spark, f"{folder}/halves", _JOIN_SIDES_SCHEMA, _aggregate_join_sides
        )
        self.pairs = MergeOnReadTable(
            spark, f"{folder}/pairs", _PAIRS_SCHEMA, last_write_wins(*SNAPSHOT_KEYS)
        )

    def changes(self, stats: DataFrame, records: DataFrame) -> DataFrame:
        streams_by_entity = {
            MEDIA: stats.withColumn("record_id", lit(0)),
            VISITORS: records,
        }
        combined_df = union_all(
            df.select(
                lit(entity).alias("entity"), *SNAPSHOT_KEYS, "landed_at", "record_id"
            )
            for entity, df in streams_by_entity.items()
        )
        return aggregate_record_bitmaps(
            combined_df,
            ["entity", *SNAPSHOT_KEYS],
            F.max("landed_at").alias("landed_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Visitor records may match stats in their own time slot or in the previous one.
        slot = floor(unix_seconds("snapshot_ts") / PAIRING_WINDOW_SECONDS)
        slots = when(col("entity") == MEDIA, array(slot)).otherwise(
            array(slot, slot - 1)
        )
        stored_batch = self.halves.write(
            batch_df.withColumn("slot", explode(slots)), batch_id
        )
        affected_slots = stored_batch.select("media_id", "slot").distinct()
        # Filter on the earliest slot as a literal so the scan can skip files from older batches.
        min_slot = stored_batch.select(F.min("slot")).first()[0]
        recent_sides = self.halves.read(before=batch_id + 1).filter(
            col("slot") >= min_slot
        )
        self.pairs.write(
            _pair_snapshots(
                recent_sides.join(affected_slots, affected_slots.columns, "left_semi")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.pairs.read()


def _aggregate_join_sides(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks per snapshot and side. Block values only grow, so the maximum is current."""
    side_keys = ["media_id", "slot", "entity", "snapshot_ts"]
    last_landed = F.max("landed_at").alias("landed_at")
    latest_blocks = blocks.groupBy(*side_keys, "block").agg(
        F.max("records").alias("records"), last_landed
    )
    return latest_blocks.groupBy(*side_keys).agg(
        F.sum("records").alias("records"), last_landed
    )


def _pair_snapshots(join_sides: DataFrame) -> DataFrame:
    is_visitor_side = col("entity") == VISITORS
    pairing_window = (
        Window.partitionBy("media_id", "slot")
        .orderBy(unix_micros("snapshot_ts"))
        .rangeBetween(0, PAIRING_WINDOW_SECONDS * _MICROS_PER_SECOND)
    )
    record_count = F.sum(when(is_visitor_side, col("records"))).over(pairing_window)
    last_landed = F.max(when(is_visitor_side, col("landed_at"))).over(pairing_window)
    complete_at = when(record_count.isNotNull(), greatest("landed_at", last_landed))
    return (
        join_sides.withColumns(
            {"record_count": null_to_zero(record_count), "complete_at": complete_at}
        )
        .filter(~is_visitor_side)
        .select(*SNAPSHOT_KEYS, "record_count", "complete_at")
    )


class PlayMilestones(StreamJob):
    """Records when each video's play count reached each power of ten, starting at 100.

    The state holds each video's earliest snapshot at each milestone. A batch emits only rows that
    are new or were corrected by a late-arriving older snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        merge_fn = last_write_wins("media_id", "milestone")
        self.milestones = MergeOnReadTable(
            spark, f"{folder}/milestones", _MILESTONES_SCHEMA, merge_fn
        )

    def changes(self, stats: DataFrame) -> DataFrame:
        def get_first_snapshot_at(milestone: int) -> Column:
            milestone_row = struct(
                lit(milestone).cast("bigint").alias("milestone"),
                col("snapshot_ts").alias("reached_ts"),
                "play_count",
            )
            return F.min(when(col("play_count") >= milestone, milestone_row))

        return (
            stats.filter(is_valid_count("play_count"))
            .groupBy("media_id")
            .agg(
                F.min("snapshot_ts").alias("first_ts"),
                array(*map(get_first_snapshot_at, MILESTONES)).alias("reached"),
            )
            .select("media_id", "first_ts", inline(array_compact("reached")))
            .withColumn("crossed", col("first_ts") < col("reached_ts"))
            .drop("first_ts")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.milestones.read(before=batch_id)
        self.milestones.write(
            batch_df.join(existing_df, existing_df.columns, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.milestones.read()
