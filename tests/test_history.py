"""Tests for incremental fact loads, snapshot retention, change feeds and validity periods."""

from __future__ import annotations

from random import Random

import pytest

from playledger.sources.tables import read_table
from playledger.star import history, incremental
from playledger.star.records import ACTIVITY_COLUMNS, SNAPSHOT_KEYS
from tests.support import (
    Interrupted,
    at,
    create_df,
    interrupt,
    record,
    collect_rows,
    get_file_mtimes,
)


def test_failure_before_watermark_commit_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    first_batch = [record(1, "a", day=2), record(1, "a", day=2)]
    second_batch = [record(2, "a", day=3), record(3, "late", day=1, landed_at=at(3))]
    all_records_df = create_df(spark, "visitor_records", first_batch + second_batch)
    fact = incremental.WatermarkedFact(spark, str(tmp_path))
    fact.run(create_df(spark, "visitor_records", first_batch))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(incremental, "_advance", interrupt)
        fact.run(all_records_df)
    assert collect_rows(fact.read(), "record_id") == [(1,)]

    fact.run(all_records_df)
    fact.run(all_records_df)
    assert collect_rows(fact.read(), "record_id") == [(1,), (2,)]
    assert collect_rows(fact.run_log()) == [
        (1, "m", 1, 0, at(2)),
        (2, "m", 1, 1, at(3)),
        (3, "m", 0, 0, at(3)),
    ]


def test_appends_snapshot_landed_exactly_at_previous_run_cutoff(spark, tmp_path):
    fact = incremental.WatermarkedFact(spark, str(tmp_path))
    fact.run(create_df(spark, "visitor_records", [record(1, "a")]))
    fact.run(
        create_df(
            spark, "visitor_records", [record(1, "a"), record(2, "b", media_id="other")]
        )
    )
    assert collect_rows(fact.read(), "record_id") == [(1,), (2,)]


def test_appends_new_video_landed_before_previous_run(spark, tmp_path):
    rows = [
        record(1, "a", day=5),
        record(2, "b", day=4, media_id="new"),
        record(3, "c", day=4),
    ]
    fact = incremental.WatermarkedFact(spark, str(tmp_path))
    for batch in (rows[:1], rows):
        fact.run(create_df(spark, "visitor_records", batch))
    assert collect_rows(fact.run_log())[1:] == [
        (2, "m", 0, 1, at(5)),
        (2, "new", 1, 0, at(4)),
    ]


def test_each_record_is_appended_or_counted_late_exactly_once_in_any_arrival_order(
    spark, tmp_path
):
    rng = Random(3)
    rows = [
        record(n - 99, "v", rng.randrange(6), media_id=f"m{n % 30}") for n in range(200)
    ]
    fact = incremental.WatermarkedFact(spark, str(tmp_path))
    for batch in (*(rng.choices(rows, k=70) for _ in range(3)), rows):
        fact.run(create_df(spark, "visitor_records", batch))
    appended_count, late_count = (
        fact.run_log().groupBy().sum("appended_rows", "late_rows").first()
    )
    assert appended_count + late_count == len(rows) and late_count
    assert fact.read().count() == fact.read().distinct().count() == appended_count


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    fact = incremental.DailyPartitionedFact(spark, str(tmp_path / "fact"))
    fact.merge(
        create_df(
            spark, "visitor_records", [record(1, "a", day=0), record(2, "a", day=1)]
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "fact" / "snapshot_day=2024-03-04")
    backfill_rows = [
        record(2, "a", day=1),
        record(3, "b", day=1),
        record(4, "b", day=2),
    ]
    backfill_df = create_df(spark, "visitor_records", backfill_rows)

    report = collect_rows(
        fact.merge_and_report(backfill_df), "rows_before", "rows_after", "status"
    )
    assert report == [(0, 1, "new"), (1, 1, "untouched"), (1, 2, "backfilled")]
    fact.merge(backfill_df)
    assert collect_rows(fact.read(), "record_id") == [(1,), (2,), (3,), (4,)]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "fact" / "snapshot_day=2024-03-04")
        == mtimes_before
    )


def test_retention_keeps_complete_snapshots_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "visitor_records")
    first_plan_df = history.apply_retention_policy(records_df, str(tmp_path / "kept"))
    second_plan_df = history.build_retention_plan(
        spark.read.parquet(str(tmp_path / "kept"))
    )
    assert collect_rows(second_plan_df) == collect_rows(
        first_plan_df.filter("reason != 'expired'")
    )
    assert second_plan_df.count() < first_plan_df.count()


@pytest.fixture(scope="module")
def lists(spark, awkward_dir) -> dict:
    """Map each snapshot to its visitors and their activity, ordered by video and snapshot time."""
    records_df = read_table(spark, awkward_dir, "visitor_records")
    snapshots = {}
    for *snapshot_key, _, visitor_key, loads, plays, last_active in collect_rows(
        records_df, *SNAPSHOT_KEYS, "record_id", "visitor_key", *ACTIVITY_COLUMNS
    ):
        visitors = snapshots.setdefault(tuple(snapshot_key), {})
        if visitor_key is not None:
            visitors[visitor_key] = [loads, plays, last_active]
    return snapshots


def test_replaying_change_feed_reconstructs_every_snapshot(spark, awkward_dir, lists):
    feed = collect_rows(
        history.build_change_feed(read_table(spark, awkward_dir, "visitor_records"))
    )
    visitors_by_media = {}
    for snapshot_key, expected in lists.items():
        visitors = visitors_by_media.setdefault(snapshot_key[0], {})
        for _, _, visitor_key, change_type, *activity in (
            row for row in feed if row[:2] == snapshot_key
        ):
            assert (visitor_key in visitors) == (change_type != "added")
            visitors[visitor_key] = activity
            if change_type == "removed":
                del visitors[visitor_key]
        assert visitors == expected


def test_validity_periods_reconstruct_every_snapshot(spark, awkward_dir, lists):
    periods = collect_rows(
        history.collapse_unchanged_records(
            read_table(spark, awkward_dir, "visitor_records")
        )
    )
    for (media_id, snapshot_ts), expected in lists.items():
        assert expected == {
            visitor_key: activity
            for period_media_id, visitor_key, start, end, *activity in periods
            if period_media_id == media_id
            and start <= snapshot_ts
            and (end is None or snapshot_ts < end)
        }
