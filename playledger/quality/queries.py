"""Queries that run data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import run_time
from playledger.quality import files, records, tables
from playledger.schemas import DIM_VISITOR
from playledger.sources.tables import read_staged_star, read_table
from playledger.sources.workspace import create_work_folder
from playledger.star.tables import build_visitor_dimension


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed file, and quarantine those that the transform cannot read."""
    quarantine_dir = f"{create_work_folder(spark, 'audit')}/quarantine"
    return files.audit(read_table(spark, data_dir, "raw_files"), quarantine_dir)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required stats fields that are missing from raw media files."""
    return files.find_missing_stats_fields(read_table(spark, data_dir, "raw_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types in each day's raw files, and flag new ones."""
    return files.count_field_types_by_day(read_table(spark, data_dir, "raw_files"))


def check_play_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find media snapshots whose play rate is not between 0 and 1."""
    return records.find_invalid_play_rates(read_table(spark, data_dir, "media_records"))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lifetime media counters that decreased between snapshots."""
    return records.find_counter_regressions(
        read_table(spark, data_dir, "media_records")
    )


def paging_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with duplicate visitors caused by pagination drift."""
    return records.find_duplicates_within_snapshots(
        read_table(spark, data_dir, "visitor_records")
    )


def list_size_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor lists that shrank by 10% or more, a sign that pagination ended early."""
    return records.find_record_count_drops(
        read_table(spark, data_dir, "visitor_records")
    )


def visitor_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, distinct values and conversion failures per day and visitor field."""
    return records.profile_fields(read_table(spark, data_dir, "visitor_records"))


def fact_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much visitors repeated across snapshots and videos inflate fact table plays."""
    return records.overcount(read_table(spark, data_dir, "visitor_records"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows for each star schema table."""
    return tables.count_table_rows(read_staged_star(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the two staged dimensions."""
    return tables.find_key_violations(read_staged_star(spark, data_dir))


def check_column_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that exceed the warehouse length limit, per text column."""
    return tables.profile_text_lengths(read_staged_star(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned fact keys and unreferenced dimension keys in the staged tables."""
    return tables.find_unmatched_keys(read_staged_star(spark, data_dir))


def dim_visitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged visitor values the latest records would change, fill or clear, per column."""
    latest_df = build_visitor_dimension(
        read_table(spark, data_dir, "visitor_records"), run_time()
    )
    staged_df = read_table(spark, data_dir, "staged_visitors")
    return tables.count_column_changes(
        staged_df, latest_df.drop("ingested_at"), DIM_VISITOR.key
    )
