"""Change tracking and retention for visitor and snapshot history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from playledger.functions.columns import total
from playledger.functions.numbers import as_int
from playledger.functions.times import utc_day, truncate_to_week
from playledger.operators.selection import union_all
from playledger.operators.skew import semi_join, spread_join
from playledger.operators.timeline import as_of, with_lag_and_lead
from playledger.sources.snapshots import last_snapshot_day
from playledger.sources.workspace import materialize
from playledger.star.records import (
    ACTIVITY_COLUMNS,
    SNAPSHOT_KEYS,
    filter_keyed_records,
    get_latest_per_visitor,
    count_snapshot_records,
)

PROFILE_COLUMNS = ("country", "browser", "browser_version", "platform", "visitor_email")


def build_visitor_scd2(
    records: DataFrame, tracked_columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 visitor dimension, with a new version when ``tracked_columns`` change.

    A visitor's validity intervals have no overlaps or gaps. The current ``valid_to`` is null.
    """
    profile = struct(*tracked_columns).alias("profile")
    snapshot_profiles = materialize(
        get_latest_per_visitor(records, [profile], within=["snapshot_ts"])
    )
    has_changed = ~col("profile").eqNullSafe(col("previous.profile"))
    version_starts = materialize(
        with_lag_and_lead(snapshot_profiles, ["visitor_id"], "snapshot_ts", ["profile"])
        .filter(has_changed)
        .select("visitor_id", col("snapshot_ts").alias("valid_from"), "profile")
    )
    return with_lag_and_lead(version_starts, ["visitor_id"], "valid_from").select(
        "visitor_id",
        col("ordinal").cast("int").alias("version"),
        "profile.*",
        "valid_from",
        col("next_time").alias("valid_to"),
    )


def build_change_feed(records: DataFrame) -> DataFrame:
    """Return the visitors added, changed or removed between consecutive snapshots of each video."""
    snapshots = materialize(records.select(*SNAPSHOT_KEYS).distinct())
    snapshot_timeline = with_lag_and_lead(snapshots, ["media_id"], "snapshot_ts")
    joined_df = spread_join(
        filter_keyed_records(records).select(
            *SNAPSHOT_KEYS, "visitor_id", "record_id", *ACTIVITY_COLUMNS
        ),
        snapshot_timeline.select(*SNAPSHOT_KEYS, "next_time"),
        SNAPSHOT_KEYS,
        "left",
    )

    def build_side(time_column: str, is_later: bool) -> Column:
        return struct(
            col(time_column).alias("snapshot_ts"), lit(is_later).alias("is_later")
        )

    def get_latest_activity(side_condition: Column) -> Column:
        return max_by("activity", when(side_condition, col("record_id")))

    # Emit each record as the later side of its own snapshot and the earlier side of the next, so a
    # single aggregation both deduplicates keys and aligns the two sides of the comparison.
    comparison_sides = inline(
        array(build_side("snapshot_ts", True), build_side("next_time", False))
    )
    activity = struct(*ACTIVITY_COLUMNS).alias("activity")
    comparison_df = (
        joined_df.select(
            "media_id", "visitor_id", "record_id", activity, comparison_sides
        )
        .filter(col("snapshot_ts").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "visitor_id")
        .agg(
            get_latest_activity(col("is_later")).alias("later"),
            get_latest_activity(~col("is_later")).alias("earlier"),
        )
    )
    later, earlier = col("later"), col("earlier")
    change_type = (
        when(earlier.isNull(), "added")
        .when(later.isNull(), "removed")
        .otherwise("changed")
    )
    return comparison_df.filter(~later.eqNullSafe(earlier)).select(
        *SNAPSHOT_KEYS, "visitor_id", change_type.alias("change"), "later.*"
    )


def collapse_unchanged_records(records: DataFrame) -> DataFrame:
    """Collapse consecutive records with unchanged activity into intervals per video and visitor.

    Most records repeat the previous snapshot, so the result is several times smaller. To rebuild
    the visitor list at time ``t``, filter on ``valid_from <= t`` and ``valid_to`` null or ``> t``.
    """
    changes = materialize(build_change_feed(records))
    return (
        with_lag_and_lead(changes, ["media_id", "visitor_id"], "snapshot_ts")
        .filter(col("change") != "removed")
        .select(
            "media_id",
            "visitor_id",
            col("snapshot_ts").alias("valid_from"),
            col("next_time").alias("valid_to"),
            *ACTIVITY_COLUMNS,
        )
    )


def with_stats_as_of(records: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each distinct visitor record to its video's play and load counts as of its snapshot.

    The as-of lookup runs once per snapshot, and the result is joined back to the records.
    """
    media_totals = stats.select(
        *SNAPSHOT_KEYS,
        as_int("play_count").alias("plays"),
        as_int("load_count").alias("loads"),
    )
    matched_stats = as_of(records, media_totals, ["media_id"], "snapshot_ts")
    distinct_records = records.select(
        "record_id", *SNAPSHOT_KEYS, "visitor_key"
    ).distinct()
    return spread_join(distinct_records, matched_stats, SNAPSHOT_KEYS, "left").select(
        "record_id",
        *SNAPSHOT_KEYS,
        col("visitor_key").alias("visitor_id"),
        col("match.snapshot_ts").alias("stats_ts"),
        col("match.plays").alias("media_plays"),
        col("match.loads").alias("media_loads"),
    )


def build_retention_plan(records: DataFrame, daily_days: int = 7) -> DataFrame:
    """Classify each snapshot as retained (``daily`` or ``weekly``) or ``expired``."""
    snapshots = count_snapshot_records(records).withColumn(
        "day", utc_day("snapshot_ts")
    )
    week_window = Window.partitionBy("media_id", truncate_to_week("day")).orderBy(
        "snapshot_ts"
    )
    is_last_of_week = col("next_day").isNull()
    is_last_of_day = is_last_of_week | (col("next_day") > col("day"))
    is_recent = datediff(last_snapshot_day(records), "day") < daily_days
    reason = (
        when(is_last_of_day & is_recent, "daily")
        .when(is_last_of_week, "weekly")
        .otherwise("expired")
    )
    return snapshots.withColumn("next_day", lead("day").over(week_window)).select(
        *SNAPSHOT_KEYS, reason.alias("reason"), "record_count"
    )


def apply_retention_policy(
    records: DataFrame, folder: str, daily_days: int = 7
) -> DataFrame:
    """Copy the records of retained snapshots to a new table and return the retention plan."""
    plan = materialize(build_retention_plan(records, daily_days))
    retained_snapshots = plan.filter(col("reason") != "expired").select(*SNAPSHOT_KEYS)
    semi_join(records, retained_snapshots).write.mode("errorifexists").parquet(folder)
    return plan


def union_facts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union fact rows by column name, labelling each with the name of its ``source``."""
    columns = ["media_id", "visitor_id", "date", *ACTIVITY_COLUMNS]
    return union_all(
        facts.select(lit(source).alias("source"), *columns)
        for source, facts in sources.items()
    )


def compute_totals_by_source(facts: DataFrame) -> DataFrame:
    """Compute control totals per source and video for a combined fact table."""
    return facts.groupBy("source", "media_id").agg(
        count("*").alias("row_count"),
        count_distinct("visitor_id").alias("visitor_count"),
        total("play_count").alias("play_sum"),
        total("load_count").alias("load_sum"),
    )
