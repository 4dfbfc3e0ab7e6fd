"""Select the latest, top-k or first rows in each group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct, when

from playledger.functions.columns import ColumnOrName


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values per key. Null keys form one group.

    Partial aggregation means each task shuffles one row per key, regardless of its input size.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("winner")
    return rows.groupBy(*keys).agg(latest).select(*keys, "winner.*")


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add an ``is_first`` flag that is true for exactly one row per key.

    Rows are ranked within their input partition, and only each partition's first row is then ranked
    globally, so the remaining rows of a hot key are never shuffled to a single task.
    """
    window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    is_first_in_bucket = F.row_number().over(window) == 1
    global_bucket = -1
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn(
            "_heat", when(is_first_in_bucket, global_bucket).otherwise(col("_heat"))
        )
        .withColumn("is_first", is_first_in_bucket & (col("_heat") == global_bucket))
        .drop("_heat")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
