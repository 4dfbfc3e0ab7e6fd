"""Check that task and batch counts, not sizes, scale with the input. All rows are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from playledger import session
from playledger.sources.tables import read_table
from tests import awkward_data
from tests.support import at, record, collect_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def large_dir(tmp_path, monkeypatch) -> str:
    """Create a data directory and lower the per-task byte limit so its records need twelve tasks."""
    tables = {
        "visitor_records": [
            record(n, f"v{n // 2}", visitor_email=f"{n}@x") for n in range(600)
        ],
        "staged_visitors": [{"visitor_id": "v1", "ingested_at": at()}],
    }
    data_dir = awkward_data.write(tables, tmp_path)
    size_bytes = Path(data_dir, "visitor_records.parquet").stat().st_size
    monkeypatch.setattr(
        session, "STORED_BYTES_PER_TASK", size_bytes // 12, raising=False
    )
    return data_dir


def test_files_per_task_do_not_grow_with_table_size(shuffling, tmp_path):
    def measure_max_files_per_task(num_files: int) -> int:
        records_df = shuffling.range(0, num_files, 1, num_files).toDF("record_id")
        records_df.write.parquet(f"{tmp_path}/{num_files}/visitor_records.parquet")
        stored_df = read_table(shuffling, f"{tmp_path}/{num_files}", "visitor_records")
        counts_df = (
            stored_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        return collect_rows(counts_df, "count")[-1][0]

    assert measure_max_files_per_task(64) == measure_max_files_per_task(16)


def test_explicit_max_partition_bytes_is_preserved(shuffling, empty_dir):
    shuffling.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    read_table(shuffling, empty_dir, "visitor_records")
    assert shuffling.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_large_table_is_split_despite_high_max_partition_bytes(shuffling, large_dir):
    shuffling.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    shuffling.conf.set("spark.sql.files.openCostInBytes", "0")
    assert (
        read_table(shuffling, large_dir, "visitor_records").rdd.getNumPartitions() >= 12
    )


def test_shuffle_partition_count_scales_with_largest_table_unless_overridden(shuffling):
    for num_tasks in (20, 30, 10):
        session.limit_task_sizes(shuffling, num_tasks * session.STORED_BYTES_PER_TASK)
    assert shuffling.conf.get(INITIAL_PARTITION_NUM_KEY) == "30"
    shuffling.conf.set(INITIAL_PARTITION_NUM_KEY, "9")
    session.limit_task_sizes(shuffling, 40 * session.STORED_BYTES_PER_TASK)
    assert shuffling.conf.get(INITIAL_PARTITION_NUM_KEY) == "9"
