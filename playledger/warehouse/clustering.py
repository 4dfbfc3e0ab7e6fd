"""Bucket the star schema so that visitors and facts join without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod

from playledger.functions.columns import total
from playledger.operators.selection import union_all
from playledger.operators.skew import spread_join
from playledger.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT, STAR_TABLES
from playledger.session import get_shuffle_partitions
from playledger.warehouse.catalog import Warehouse

BUCKET_KEY = "visitor_id"
SORT_KEYS = {
    DIM_VISITOR.name: ("visitor_id",),
    FACT_ENGAGEMENT.name: ("date", "media_id"),
}


def write_clustered_star(
    warehouse: Warehouse,
    staged_tables: Mapping[str, DataFrame],
    num_buckets: int | None = None,
) -> None:
    """Write all rows unchanged to sorted files, bucketing visitors and facts identically.

    ``num_buckets`` defaults to the session's number of shuffle partitions.
    """
    num_buckets = num_buckets or get_shuffle_partitions(warehouse.spark)
    warehouse.create_schema()
    media_df = staged_tables[DIM_MEDIA.name].sortWithinPartitions("media_id")
    media_df.write.saveAsTable(warehouse.name(DIM_MEDIA.name), "parquet", "overwrite")

    # Rebalance by bucket id to get one file per bucket while splitting skewed buckets across tasks.
    bucket_id = pmod(F.hash(BUCKET_KEY), num_buckets)
    for table_name, sort_key in SORT_KEYS.items():
        rebalanced_df = (
            staged_tables[table_name]
            .withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
        )
        writer = (
            rebalanced_df.drop("_bucket")
            .write.bucketBy(num_buckets, BUCKET_KEY)
            .sortBy(*sort_key)
        )
        writer.saveAsTable(warehouse.name(table_name), "parquet", "overwrite")


def summarize_visitors(warehouse: Warehouse) -> DataFrame:
    """Count dimension rows, fact rows, known media and plays per visitor id, including null."""
    # A bucketed scan would send all rows of a skewed visitor id to a single task.
    media_df, visitors_df, facts_df = (
        warehouse.read_splits(table.name) for table in STAR_TABLES
    )
    known_media_df = media_df.select(
        "media_id", col("media_id").alias("known_id")
    ).distinct()
    plays_df = facts_df.select(
        "visitor_id", "media_id", "play_count", lit(1).alias("in_fact")
    )
    visitor_ids_df = visitors_df.select("visitor_id", lit(1).alias("in_dimension"))
    return (
        union_all(
            [
                spread_join(plays_df, known_media_df, ["media_id"], "left"),
                visitor_ids_df,
            ]
        )
        .groupBy("visitor_id")
        .agg(
            count("in_dimension").alias("dim_rows"),
            count("in_fact").alias("fact_rows"),
            count_distinct("known_id").alias("known_media"),
            total("play_count").alias("play_sum"),
        )
    )
