"""Audience queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.audiences import addresses, erasure, leads, linking, overlap, sketches
from playledger.sources.tables import read_table
from playledger.sources.workspace import stage, create_work_folder
from playledger.star.records import listings


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, find the top five other videos by audience overlap."""
    return overlap.find_top_k_similar_media(
        listings(read_table(spark, data_dir, "visitor_records"))
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs with near-duplicate audiences."""
    return overlap.find_similar_audiences(
        listings(read_table(spark, data_dir, "visitor_records"))
    )


def redundant_visitor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos with identical visitor lists per day to identify redundant fetches."""
    return overlap.count_identical_daily_lists(
        read_table(spark, data_dir, "visitor_records")
    )


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor keys into people or households."""
    return linking.resolve_identities(read_table(spark, data_dir, "visitor_records"))


def media_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos that are connected through shared visitors."""
    return linking.group_media_by_shared_visitors(
        read_table(spark, data_dir, "visitor_records")
    )


def suspect_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses of visitors with many page loads and no plays."""
    return addresses.find_zero_play_addresses(
        read_table(spark, data_dir, "visitor_records")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs (gateways, bot farms) on at least 0.5% of the records with an IP."""
    return addresses.find_heavy_hitter_addresses(
        read_table(spark, data_dir, "visitor_records")
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a HyperLogLog sketch per video and day, then estimate distinct visitors from them."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "visitor_records")
    )
    return sketches.reach(stage(daily_sketches, "reach_sketches"))


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of plays per visitor, by day and platform."""
    return sketches.compute_play_percentiles(
        read_table(spark, data_dir, "visitor_records")
    )


def export_leads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one contact per email as CSV and return the rows read back from the files."""
    output = output or f"{create_work_folder(spark, 'export')}/leads"
    leads.write_csv(
        leads.build_contacts(read_table(spark, data_dir, "visitor_records")), output
    )
    return leads.read_csv(spark, output)


def erase_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy raw files, records and star schema tables, excluding visitors who requested erasure."""
    return erasure.erase(spark, data_dir, output or create_work_folder(spark, "erased"))
