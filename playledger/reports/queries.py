"""Report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.reports import activity, media
from playledger.sources.tables import read_table


def media_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily deltas in loads, plays and watch hours for each video."""
    return media.daily_gains(read_table(spark, data_dir, "media_records"))


def media_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of the media dimension for every day."""
    return media.build_daily_dimension(read_table(spark, data_dir, "media_records"))


def trending_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten videos by plays gained over the trailing week."""
    return media.rank_trending_videos(read_table(spark, data_dir, "media_records"))


def media_play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's plays were far above or below its recent baseline."""
    return media.detect_play_spikes(read_table(spark, data_dir, "media_records"))


def media_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos by watch time, with the top videos' share of the total."""
    return media.build_leaderboard(read_table(spark, data_dir, "media_records"))


def media_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's plays and the size and composition of its listed audience."""
    return media.build_scorecard(
        read_table(spark, data_dir, "staged_media"),
        read_table(spark, data_dir, "staged_visitors"),
        read_table(spark, data_dir, "staged_facts"),
    )


def visitor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's load and play deltas between daily snapshots."""
    return activity.compute_daily_deltas(read_table(spark, data_dir, "visitor_records"))


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and four-week active visitors."""
    return activity.count_active_visitors(
        read_table(spark, data_dir, "visitor_records")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new visitors that is active in each later week."""
    return activity.compute_weekly_retention(
        read_table(spark, data_dir, "visitor_records")
    )


def visitor_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reactivated and churned visitors by week."""
    return activity.compute_weekly_lifecycle(
        read_table(spark, data_dir, "visitor_records")
    )


def visitor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new visitors per calendar day, with weekly and running totals."""
    return activity.growth(read_table(spark, data_dir, "visitor_records"))
