"""Deduplicate visitor snapshots into activity events and group those events into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    unix_micros,
)

from playledger.functions.times import parse_instant, utc_day
from playledger.sources.batches import BatchStore, MergeOnReadTable, last_write_wins
from playledger.sources.workspace import materialize
from playledger.star.records import filter_keyed_records
from playledger.streaming.job import StreamJob, deduplicate_stream

# Must be at least 24 hours, so that events on the same day always belong to the same session.
SESSION_GAP_HOURS = 48

_EVENTS_SCHEMA = "visitor_id string, active_at timestamp"
_SESSIONS_SCHEMA = (
    "visitor_id string, "
    "spells array<struct<spell_start: timestamp, spell_end: timestamp, activity_count: bigint>>"
)


class ActivityEvents(StreamJob):
    """Appends one event per visitor and activity timestamp, in the batch where it first appears."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = BatchStore(spark, f"{folder}/events", _EVENTS_SCHEMA)

    def changes(self, records: DataFrame) -> DataFrame:
        return _extract_new_events(records)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.events.read().drop("batch")


class VisitorSessions(StreamJob):
    """Maintains each visitor's activity sessions. A late event may extend a session or merge two.

    New events are pre-aggregated by day, so a visitor's row count is bounded by the number of days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.spells = MergeOnReadTable(
            spark, f"{folder}/spells", _SESSIONS_SCHEMA, last_write_wins("visitor_id")
        )

    def changes(self, records: DataFrame) -> DataFrame:
        return _extract_new_events(records)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_sessions = materialize(
            batch_df.groupBy("visitor_id", utc_day("active_at").alias("day"))
            .agg(
                F.min("active_at").alias("spell_start"),
                F.max("active_at").alias("spell_end"),
                count("*").alias("activity_count"),
            )
            .drop("day")
        )
        affected_visitors = self.spells.read(before=batch_id).join(
            daily_sessions, "visitor_id", "left_semi"
        )
        partial_sessions = affected_visitors.select(
            "visitor_id", inline("spells")
        ).unionByName(daily_sessions)
        self.spells.write(_merge_sessions(partial_sessions), batch_id)

    def read(self) -> DataFrame:
        return self.spells.read().select("visitor_id", inline("spells"))


def _extract_new_events(records: DataFrame) -> DataFrame:
    events = filter_keyed_records(records).select(
        "visitor_id", parse_instant("last_active_at").alias("active_at")
    )
    return deduplicate_stream(events.filter(col("active_at").isNotNull()))


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    visitor_window = Window.partitionBy("visitor_id").orderBy("spell_start")
    previous_end = F.max("spell_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("spell_start") - unix_micros(previous_end)
    session = struct(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("activity_count").alias("activity_count"),
    )
    return (
        partial_sessions.withColumn(
            "after_gap", gap_micros > SESSION_GAP_HOURS * 3_600_000_000
        )
        .withColumn("spell_no", count_if("after_gap").over(visitor_window))
        .groupBy("visitor_id", "spell_no")
        .agg(session.alias("spell"))
        .groupBy("visitor_id")
        .agg(collect_list("spell").alias("spells"))
    )
