"""Read input Parquet tables from a data directory and overwrite job outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from playledger.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT, INPUT_TABLES
from playledger.session import map_concurrently, limit_task_sizes
from playledger.sources import folders

_STAGING_TABLES = {
    DIM_MEDIA.name: "staged_media",
    DIM_VISITOR.name: "staged_visitors",
    FACT_ENGAGEMENT.name: "staged_facts",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, configuring the session to limit task sizes."""
    path = table_path(data_dir, name)
    limit_task_sizes(spark, folders.size(spark, path))
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def get_staged_folders(data_dir: str) -> dict[str, str]:
    """Return the staging path for each star schema table."""
    return {
        table: table_path(data_dir, source) for table, source in _STAGING_TABLES.items()
    }


def read_staged_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by the name of their target star schema table."""
    return {
        table: read_table(spark, data_dir, source)
        for table, source in _STAGING_TABLES.items()
    }


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet directory with ``df`` and return the row count observed while writing."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    return observation.get["rows"]


def write_tables(
    tables: Mapping[str, DataFrame], get_path: Callable[[str], str]
) -> dict[str, int]:
    """Overwrite several Parquet tables concurrently and return their row counts by name."""

    def write_table(name: str) -> tuple[str, int]:
        return name, write_and_count(tables[name], get_path(name))

    names = list(tables)
    return dict(map_concurrently(tables[names[0]].sparkSession, write_table, names))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).filter(lit(False))
