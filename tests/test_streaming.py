"""Test streaming jobs with restarts, duplicates and late data. All payloads are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from playledger.schemas import INPUT_TABLES
from playledger.streaming.activity import ActivityEvents, VisitorSessions
from playledger.streaming.monitors import (
    LandingWindows,
    PlayMilestones,
    SnapshotPairing,
)
from tests.support import (
    at,
    create_df,
    interrupt,
    record,
    collect_rows,
    make_stats_snapshot,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, restarts a job from its checkpoint and returns it.

    With ``crash``, the job first fails after writing the batch but before committing it.
    """

    def run(job_class, crash=False, **rows_by_table):
        for table, rows in rows_by_table.items():
            if rows or not (tmp_path / table).exists():
                create_df(spark, table, rows).write.mode("append").parquet(
                    str(tmp_path / table)
                )
        streams = [
            spark.readStream.schema(INPUT_TABLES[table]).parquet(str(tmp_path / table))
            for table in rows_by_table
        ]

        class CrashingJob(job_class):
            def store(self, changes, batch_id):
                super().store(changes, batch_id)
                interrupt()

        if crash:
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                CrashingJob(spark, str(tmp_path / "job")).run(*streams)
        job = job_class(spark, str(tmp_path / "job"))
        job.run(*streams)
        return job

    return run


def active(*times: str) -> list[dict]:
    return [record(0, "v", last_active_at=f"2024-03-{time}") for time in times]


def test_events_are_deduplicated_across_batches(deliver):
    deliver(ActivityEvents, visitor_records=active("04T00:00:00Z", "04T00:00:00.000Z"))
    duplicate_and_new_records = active("04T05:30:00+05:30", "01T00:00:00Z", "junk")
    job = deliver(ActivityEvents, crash=True, visitor_records=duplicate_and_new_records)
    assert collect_rows(job.events.read()) == [("v", at(-3), 1), ("v", at(), 0)]


def test_late_event_merges_two_sessions(deliver):
    initial_records = active("04T00:00:00Z", "08T00:00:00Z", "10T00:00:00.000001Z")
    assert deliver(VisitorSessions, visitor_records=initial_records).read().count() == 3
    job = deliver(
        VisitorSessions,
        crash=True,
        visitor_records=active("06T00:00:00Z", "04T00:00:00Z"),
    )
    isolated_ts = at(6, microseconds=1)
    assert collect_rows(job.read()) == [
        ("v", at(), at(4), 3),
        ("v", isolated_ts, isolated_ts, 1),
    ]


def test_late_record_is_counted_in_all_four_sliding_windows(deliver):
    valid_counts = {"load_count": 1, "play_count": 0}
    deliver(
        LandingWindows,
        visitor_records=[
            record(1, "v", **valid_counts),
            record(2, "v", 90, **valid_counts),
        ],
    )
    job = deliver(LandingWindows, visitor_records=[record(3, None, landed_at=at(91))])
    window_starts = [at(hours=-hours) for hours in (18, 12, 6, 0)]
    assert collect_rows(job.read())[:4] == [
        (start, 2, 1, 1, 1, at(91)) for start in window_starts
    ]


def test_media_and_visitor_snapshots_are_paired_in_either_arrival_order(deliver):
    def make_record(record_id, seconds, day=0):
        return record(
            record_id, "v", snapshot_ts=at(day, seconds=seconds), landed_at=at(7)
        )

    first_batch = [
        make_record(-1, 0),
        make_record(63, 0),
        make_record(64, 600),
        make_record(2, 601),
        make_record(3, -1),
    ]
    job = deliver(
        SnapshotPairing,
        media_records=[make_stats_snapshot(1)],
        visitor_records=first_batch,
    )
    assert collect_rows(job.read()) == [("m", at(1), 0, None)]

    second_batch = [make_record(63, 0), make_record(0, 0), make_record(9, 30, day=1)]
    job = deliver(
        SnapshotPairing,
        crash=True,
        media_records=[make_stats_snapshot(0)] * 2,
        visitor_records=second_batch,
    )
    assert collect_rows(job.read()) == [("m", at(0), 4, at(7)), ("m", at(1), 1, at(7))]


def test_only_new_and_corrected_milestones_are_emitted(deliver):
    deliver(
        PlayMilestones,
        media_records=[make_stats_snapshot(1, 150), make_stats_snapshot(5, 1_200)],
    )
    job = deliver(
        PlayMilestones,
        crash=True,
        media_records=[make_stats_snapshot(3, 1_000), make_stats_snapshot(6, 20)],
    )
    corrected = ("m", 1_000, at(3), 1_000, True)
    assert collect_rows(job.milestones.changes.read_last()) == [corrected]
    assert collect_rows(job.read()) == [("m", 100, at(1), 150, False), corrected]
