"""Estimate reach and play percentiles using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from playledger.functions.columns import is_non_empty
from playledger.functions.numbers import is_valid_count
from playledger.functions.times import utc_day, truncate_to_week
from playledger.operators.selection import union_all
from playledger.star.records import get_latest_per_visitor

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def build_daily_reach_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitor keys for each ``media_id`` and ``day``."""
    return (
        records.filter(is_non_empty("visitor_key"))
        .groupBy("media_id", utc_day("snapshot_ts").alias("day"))
        .agg(hll_sketch_agg("visitor_key", HLL_LG_CONFIG_K).alias("sketch"))
    )


def reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per video and week from daily sketches. Null keys mark rollups."""
    merged_sketch = hll_union_agg("sketch")
    weekly_sketches = daily_sketches.groupBy(
        "media_id", truncate_to_week("day").alias("week")
    ).agg(merged_sketch.alias("sketch"))
    estimate = hll_sketch_estimate(merged_sketch).alias("reach")
    grouping_sets = [["media_id", "week"], ["media_id"], ["week"]]
    grouped_reach = weekly_sketches.groupingSets(grouping_sets, "media_id", "week").agg(
        estimate
    )
    # Compute the grand total outside the grouping sets so that it is present even for empty input.
    return union_all([grouped_reach, weekly_sketches.select(estimate)])


def compute_play_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of lifetime plays per visitor, by day and platform."""
    valid_records = records.filter(is_valid_count("play_count")).withColumn(
        "day", utc_day("snapshot_ts")
    )
    estimates = percentile_approx(
        "play_count", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        get_latest_per_visitor(
            valid_records, ["platform", "play_count"], within=["day"]
        )
        .groupBy("day", "platform")
        .agg(count("*").alias("visitor_count"), estimates.alias("plays"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "day",
            "platform",
            "visitor_count",
            inline(arrays_zip("percentile", "plays")),
        )
        .select("day", "platform", "percentile", "visitor_count", "plays")
    )
