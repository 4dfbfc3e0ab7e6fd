"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one costs only the tasks that it was running.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playledger.session import MissingConfigError
from playledger.sources import folders
from playledger.sources.tables import overwrite_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which must be configured outside local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise MissingConfigError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _create_unique_folder(spark, tempfile.gettempdir(), "work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared root that lasts until the application exits."""
    return _create_unique_folder(spark, shared_root(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage with a reliable checkpoint."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet in a work folder to enable column pruning and size statistics."""
    return overwrite_parquet(
        rows, f"{create_work_folder(rows.sparkSession, label)}/{label}"
    )


def _create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent}/playledger-{label}-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, folder)
    return folder
