"""Queries that replay the jobs on a data directory's tables, writing to work directories."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playledger.functions.columns import total
from playledger.functions.numbers import as_int
from playledger.functions.times import utc_day
from playledger.operators.selection import union_all
from playledger.plans.decode import RECORD_TABLES, decode
from playledger.quality.tables import count_table_rows
from playledger.schemas import STAR_TABLES, VISITORS
from playledger.sources.snapshots import filter_snapshot_files, get_tracked_ids
from playledger.sources.tables import create_empty_df, read_table, get_staged_folders
from playledger.sources.workspace import stage, create_work_folder

FIRST_TRANSFORM_TS = datetime(2024, 3, 20, tzinfo=timezone.utc)

_TRANSFORM_RUNS_SCHEMA = (
    "run_no int, parsed_snapshots bigint, table_name string, row_count bigint"
)
_PROGRESS_SCHEMA = (
    "media_id string, run_ts timestamp, state_before timestamp, state_after timestamp, "
    "fact_before bigint, fact_after bigint"
)


def run_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all raw files into the two record tables and aggregate each by snapshot day."""
    output_dir = create_work_folder(spark, "records")
    decode(filter_snapshot_files(read_table(spark, data_dir, "raw_files")), output_dir)
    return union_all(
        read_table(spark, output_dir, table_name)
        .groupBy(
            lit(table_name).alias("table_name"), utc_day("snapshot_ts").alias("day")
        )
        .agg(
            count("*").alias("row_count"),
            total(as_int("play_count")).alias("play_sum"),
            F.max("landed_at").alias("last_landed_at"),
        )
        for table_name in RECORD_TABLES.values()
    )
