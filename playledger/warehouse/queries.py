"""Queries that load the tables in a data directory into a temporary warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.times import run_time
from playledger.schemas import DIM_VISITOR, FACT_ENGAGEMENT
from playledger.sources.tables import read_staged_star, read_table
from playledger.sources.workspace import materialize, create_work_folder
from playledger.star.tables import build_visitor_dimension
from playledger.warehouse import clustering
from playledger.warehouse.database import DatabaseConfig, publish_star

_BATCH_RESULTS_SCHEMA = "batch_no int, offered_rows bigint, bad_rows bigint, accepted boolean, table_rows bigint"


def publish_database(
    spark: SparkSession, data_dir: str, database: DatabaseConfig | None = None
) -> DataFrame:
    """Publish the staged star schema and verify row counts. Defaults to the session's database."""
    return publish_star(
        database or DatabaseConfig.from_session(spark),
        read_staged_star(spark, data_dir),
    )
