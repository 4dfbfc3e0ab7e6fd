"""Audience overlap and similarity between videos, based on their visitor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playledger.functions.times import utc_day
from playledger.operators import sets
from playledger.operators.overlaps import find_top_k_similar
from playledger.operators.selection import newest
from playledger.operators.skew import spread_join
from playledger.sources.workspace import materialize
from playledger.star.records import SNAPSHOT_KEYS


def find_top_k_similar_media(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each video, find the top ``k`` other videos by audience overlap."""
    top_matches = find_top_k_similar(_to_set_memberships(listings), k)
    return top_matches.withColumnsRenamed(
        {"owner": "media_id", "other": "other_media_id"}
    )


def find_similar_audiences(listings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find video pairs whose audiences have a Jaccard similarity of at least ``threshold``."""
    pairs = sets.find_similar_pairs(_to_set_memberships(listings), threshold)
    return pairs.toDF("media_a", "media_b", "similarity")


def count_identical_daily_lists(records: DataFrame) -> DataFrame:
    """Per day and video, count the videos whose latest snapshot that day has the same visitors."""
    snapshots = (
        records.select(*SNAPSHOT_KEYS, "visitor_key")
        .distinct()
        .groupBy(*SNAPSHOT_KEYS)
        .agg(sets.fingerprint("visitor_key").alias("content"))
        .withColumn("day", utc_day("snapshot_ts"))
    )
    latest_snapshots = materialize(
        newest(snapshots, ["day", "media_id"], ["snapshot_ts"]).filter(
            col("content.size") > 0
        )
    )
    fingerprint_counts = latest_snapshots.groupBy("day", "content").agg(
        count("*").alias("copies"), F.min("media_id").alias("first_media_id")
    )
    return spread_join(latest_snapshots, fingerprint_counts, ["day", "content"]).select(
        "day",
        "media_id",
        col("content.size").alias("visitor_count"),
        "copies",
        "first_media_id",
    )


def _to_set_memberships(listings: DataFrame) -> DataFrame:
    return listings.select(
        col("media_id").alias("owner"), col("visitor_id").alias("item")
    )
