"""Entry points that run the star schema builders on the tables in a data folder.

Functions that accept an ``output`` folder overwrite their table's Parquet folder inside it.
All other writes, including those where ``output`` is omitted, go to a work folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.times import run_time
from playledger.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT, MEDIA, VISITORS
from playledger.sources import snapshots
from playledger.sources.tables import overwrite_parquet, read_table
from playledger.sources.workspace import stage, create_work_folder
from playledger.star import history, tables
from playledger.star.incremental import DailyPartitionedFact, WatermarkedFact
from playledger.star.records import FACT_FIELDS, SNAPSHOT_KEYS, get_latest_snapshots

INCREMENTAL_RUNS = (
    datetime(2024, 3, 1, tzinfo=timezone.utc),
    datetime(2024, 3, 8, tzinfo=timezone.utc),
)
BACKFILL_FROM = datetime(2024, 3, 11, tzinfo=timezone.utc)


def dim_media(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the media dimension: the latest stats of each tracked video."""
    stats = _read_tracked_records(spark, data_dir, MEDIA, DIM_MEDIA.name)
    return _write_processed(
        tables.build_media_dimension(stats, run_time()), DIM_MEDIA.name, output
    )


def dim_visitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the visitor dimension: the latest record of each visitor across the tracked videos."""
    records = _read_tracked_records(spark, data_dir, VISITORS, DIM_VISITOR.name)
    return _write_processed(
        tables.build_visitor_dimension(records, run_time()), DIM_VISITOR.name, output
    )


def fact_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the engagement fact: every visitor record of every snapshot, with a surrogate key."""
    records = _read_tracked_records(spark, data_dir, VISITORS, FACT_ENGAGEMENT.name)
    fact = tables.build_engagement_fact(records, run_time())
    return _write_processed(fact, FACT_ENGAGEMENT.name, output)


def fact_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows from each video's latest snapshot, to avoid double counting across runs."""
    fields = tables.PROCESSED_FIELDS[FACT_ENGAGEMENT.name]
    records = read_table(spark, data_dir, "visitor_records").select(
        *SNAPSHOT_KEYS, *fields
    )
    return tables.to_engagement_rows(get_latest_snapshots(records)).select(
        *SNAPSHOT_KEYS, "visitor_id", "date", "play_count", "load_count"
    )


def fact_full_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write staged facts, decoded records and raw files as one table; return totals by source."""
    raw_files = snapshots.filter_snapshot_files(
        read_table(spark, data_dir, "raw_files"), VISITORS
    )
    raw_records = snapshots.read_records(
        raw_files, snapshots.FieldProjection(FACT_FIELDS)
    )
    combined_facts = history.union_facts(
        {
            "staged": read_table(spark, data_dir, "staged_facts"),
            "decoded": tables.to_engagement_rows(
                read_table(spark, data_dir, "visitor_records")
            ),
            "raw": tables.to_engagement_rows(raw_records),
        }
    )
    return history.compute_totals_by_source(
        _write_table(combined_facts, "fact_history", output)
    )


def fact_with_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visitor record to its video's stats as of the snapshot time."""
    return history.with_stats_as_of(
        read_table(spark, data_dir, "visitor_records"),
        read_table(spark, data_dir, "media_records"),
    )


def visitor_profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 visitor dimension, with a validity interval for each profile version."""
    versions = history.build_visitor_scd2(
        read_table(spark, data_dir, "visitor_records")
    )
    return _write_table(versions, "dim_visitor_history", output)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full visitor snapshots to a change feed of added, changed and removed visitors."""
    return history.build_change_feed(read_table(spark, data_dir, "visitor_records"))


def fact_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table with consecutive unchanged records collapsed into validity intervals."""
    intervals = history.collapse_unchanged_records(
        read_table(spark, data_dir, "visitor_records")
    )
    return _write_table(intervals, "fact_intervals", output)


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history, retaining daily snapshots for the last week and weekly ones before that."""
    folder = f"{create_work_folder(spark, 'retention')}/visitor_records"
    return history.apply_retention_policy(
        read_table(spark, data_dir, "visitor_records"), folder
    )


def incremental_snapshots(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay incremental loads at ``run_times``, then over all records, and return the run log."""
    records = read_table(spark, data_dir, "visitor_records")
    fact = WatermarkedFact(spark, create_work_folder(spark, "incremental"))
    for run_ts in run_times:
        fact.run(records.filter(col("landed_at") < run_ts))
    fact.run(records)
    return fact.run_log()


def late_file_backfill(
    spark: SparkSession, data_dir: str, cutoff_ts: datetime = BACKFILL_FROM
) -> DataFrame:
    """Load records landed before ``cutoff_ts``, merge the rest, and report each day's status."""
    records = read_table(spark, data_dir, "visitor_records")
    fact = DailyPartitionedFact(spark, f"{create_work_folder(spark, 'backfill')}/fact")
    fact.merge(records.filter(col("landed_at") < cutoff_ts))
    return fact.merge_and_report(records.filter(col("landed_at") >= cutoff_ts))


def _read_tracked_records(
    spark: SparkSession, data_dir: str, entity: str, table: str
) -> DataFrame:
    """Read the raw records of tracked videos, with only the fields the processed table needs."""
    snapshot_files = snapshots.filter_snapshot_files(
        read_table(spark, data_dir, "raw_files"), entity
    )
    tracked_files = snapshots.filter_tracked_media(
        snapshot_files, read_table(spark, data_dir, "media_list")
    )
    return snapshots.read_records(
        tracked_files, snapshots.FieldProjection(tables.PROCESSED_FIELDS[table])
    )


def _write_processed(df: DataFrame, table: str, output: str | None) -> DataFrame:
    return _write_table(tables.select_processed_columns(table, df), table, output)


def _write_table(df: DataFrame, table: str, output: str | None) -> DataFrame:
    return overwrite_parquet(
        df, f"{output or create_work_folder(df.sparkSession, 'star')}/{table}"
    )
