"""Replay a data folder's tables through the streaming jobs, with restarts between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.session import get_shuffle_partitions
from playledger.sources.tables import read_table
from playledger.sources.workspace import create_work_folder
from playledger.star.records import RECENCY_ORDER, SNAPSHOT_KEYS
from playledger.streaming.activity import ActivityEvents, VisitorSessions
from playledger.streaming.monitors import (
    LandingWindows,
    PlayMilestones,
    SnapshotPairing,
)
from playledger.streaming.replay import replay


def stream_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots into one event per visitor and activity timestamp."""
    job = ActivityEvents(spark, create_work_folder(spark, "events"))
    return replay(
        job,
        _read_replay_source(
            spark, data_dir, "visitor_records", "visitor_key", "last_active_at"
        ),
    )


def stream_visitor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's events into sessions separated by more than 48 hours of inactivity."""
    job = VisitorSessions(spark, create_work_folder(spark, "spells"))
    return replay(
        job,
        _read_replay_source(
            spark, data_dir, "visitor_records", "visitor_key", "last_active_at"
        ),
    )


def stream_landing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the volume, lateness and invalid records of visitor snapshots in sliding windows."""
    fields = ["snapshot_ts", "visitor_key", "load_count", "play_count"]
    job = LandingWindows(spark, create_work_folder(spark, "windows"))
    return replay(job, _read_replay_source(spark, data_dir, "visitor_records", *fields))


def stream_snapshot_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stats and visitor streams to check which runs delivered both snapshots."""
    return replay(
        SnapshotPairing(spark, create_work_folder(spark, "pairing")),
        _read_replay_source(spark, data_dir, "media_records", *SNAPSHOT_KEYS),
        _read_replay_source(
            spark, data_dir, "visitor_records", *SNAPSHOT_KEYS, "record_id"
        ),
    )


def stream_play_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each video's play count reached 100, 1,000 and higher powers of ten."""
    job = PlayMilestones(spark, create_work_folder(spark, "milestones"))
    return replay(
        job,
        _read_replay_source(
            spark, data_dir, "media_records", *SNAPSHOT_KEYS, "play_count"
        ),
    )


def _read_replay_source(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read only ``landed_at`` and the columns a job needs, since a replay copies its input."""
    return read_table(spark, data_dir, table).select("landed_at", *columns)
