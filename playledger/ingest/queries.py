"""Run ingest operators and reports against the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.ingest import monitoring, relanding, repacking
from playledger.schemas import MEDIA, VISITORS
from playledger.sources.snapshots import get_tracked_ids
from playledger.sources.tables import read_table, write_and_count
from playledger.sources.workspace import stage, create_work_folder

logger = logging.getLogger(__name__)


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw documents into a few line-delimited files and read them back."""
    output_dir = create_work_folder(spark, "compacted")
    repacking.compact(read_table(spark, data_dir, "raw_files"), output_dir)
    return repacking.read_compacted(spark, output_dir)


def salvage_cut_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete records at the start of each truncated visitors file."""
    return repacking.recover_truncated_files(read_table(spark, data_dir, "raw_files"))


def merge_relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-uploaded files into a copy of the raw files, rejecting corrupt or shorter ones."""
    return relanding.merge(
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "relanded_files"),
        f"{create_work_folder(spark, 'relanded')}/raw_files",
    )


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per video and day whether ingest stopped before saving both snapshots and state."""
    return monitoring.check_run_completeness(
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "run_state"),
    )


def media_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which videos are current, stale, never fetched or no longer listed."""
    return monitoring.check_media_list_coverage(
        read_table(spark, data_dir, "media_list"),
        read_table(spark, data_dir, "media_records"),
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a video's daily snapshot is missing."""
    return monitoring.missing_days(read_table(spark, data_dir, "media_records"))


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stats service errors, throttling and latency per run and endpoint."""
    return monitoring.summarize_service_health(
        read_table(spark, data_dir, "api_responses")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates per attempt for timeouts, throttling, errors and bad bodies."""
    return monitoring.compute_retry_success_rates(
        read_table(spark, data_dir, "api_responses")
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time snapshot counts and landing delay percentiles per entity and day."""
    return monitoring.compute_daily_landing_delays(
        read_table(spark, data_dir, "media_records"),
        read_table(spark, data_dir, "visitor_records"),
    )
