"""Video performance reports. Windows are bounded by the date range: one row per video and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    trim,
    unix_date,
    when,
)

from playledger.functions.columns import is_non_blank, let, ratio
from playledger.functions.numbers import (
    as_int,
    finite_or_null,
    is_valid_count,
    is_finite,
)
from playledger.functions.times import utc_day
from playledger.operators.ranking import with_running_totals
from playledger.operators.selection import newest, top_k
from playledger.operators.skew import spread_join
from playledger.sources.snapshots import last_snapshot_day


def get_daily_totals(stats_df: DataFrame) -> DataFrame:
    """Return the latest valid lifetime play count per video and day, as ``total``."""
    return (
        stats_df.filter(is_valid_count("play_count"))
        .groupBy("media_id", utc_day("snapshot_ts").alias("day"))
        .agg(max_by("play_count", "snapshot_ts").alias("total"))
    )


def daily_gains(stats_df: DataFrame) -> DataFrame:
    """Compute each video's load, play and watch time deltas since its previous valid day."""
    is_valid = (
        is_valid_count("load_count")
        & is_valid_count("play_count")
        & is_finite("hours_watched")
    )
    daily_df = _get_end_of_day_snapshots(
        stats_df.filter(is_valid), "load_count", "play_count", "hours_watched"
    )
    media_window = Window.partitionBy("media_id").orderBy("day")

    def compute_delta(counter: str) -> Column:
        return col(counter) - lag(counter).over(media_window)

    return (
        daily_df.select(
            "media_id",
            "day",
            datediff("day", lag("day").over(media_window)).alias("days_spanned"),
            compute_delta("load_count").alias("loads"),
            compute_delta("play_count").alias("plays"),
            compute_delta("hours_watched").alias("hours"),
        )
        .filter(col("days_spanned").isNotNull())
        .withColumn("minutes_per_play", ratio(col("hours") * 60, "plays"))
    )


def build_daily_dimension(stats_df: DataFrame) -> DataFrame:
    """Build each video's end-of-day stats since its first snapshot, forward-filling missing days."""
    daily_df = _get_end_of_day_snapshots(
        stats_df, "play_count", "load_count", "visitors", "hours_watched"
    )
    next_snapshot_day = lead("day").over(Window.partitionBy("media_id").orderBy("day"))
    valid_to = coalesce(date_sub("replaced_on", 1), last_snapshot_day(stats_df))
    return (
        daily_df.withColumn("replaced_on", next_snapshot_day)
        .withColumn("max_age", datediff(valid_to, "day"))
        .withColumn("age_days", explode(sequence(lit(0), "max_age")))
        .select(
            "media_id",
            date_add("day", "age_days").alias("day"),
            col("snapshot_ts").alias("source_ts"),
            "age_days",
            as_int("play_count").alias("play_count"),
            as_int("load_count").alias("load_count"),
            as_int("visitors").alias("visitor_count"),
            finite_or_null("hours_watched").alias("total_watch_time"),
        )
    )


def rank_trending_videos(stats_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` videos by trailing 7-day plays, with week-over-week growth."""
    total_7d_ago, total_14d_ago = (
        F.max("total").over(_lookback_window(days, days)) for days in (7, 14)
    )
    weekly_plays_df = get_daily_totals(stats_df).select(
        "day",
        "media_id",
        (col("total") - total_7d_ago).alias("week_plays"),
        (total_7d_ago - total_14d_ago).alias("prior_plays"),
    )
    candidates_df = weekly_plays_df.filter(col("week_plays") > 0)
    return top_k(candidates_df, ["day"], [desc("week_plays"), "media_id"], k).select(
        "day",
        "place",
        "media_id",
        "week_plays",
        "prior_plays",
        ratio("week_plays", "prior_plays").alias("growth"),
    )


def detect_play_spikes(
    stats_df: DataFrame,
    lookback_days: int = 14,
    min_days: int = 7,
    threshold: float = 6,
) -> DataFrame:
    """Find daily plays more than ``threshold`` median absolute deviations from the rolling median."""
    plays = col("total") - F.max("total").over(_lookback_window(1, 1))

    def build_baseline_stats(baseline: Column) -> Column:
        deviations = transform("recent", lambda value: F.abs(value - baseline))
        return array(
            struct(baseline.alias("baseline"), _median(deviations).alias("spread"))
        )

    return (
        get_daily_totals(stats_df)
        .withColumn("plays", plays)
        .filter(col("plays").isNotNull())
        .withColumn(
            "recent", collect_list("plays").over(_lookback_window(lookback_days, 1))
        )
        .filter(F.size("recent") >= min_days)
        # Use inline: as plain columns, the medians would be recomputed in the score filter.
        .select("*", inline(let(_median(col("recent")), build_baseline_stats)))
        .withColumn(
            "score", (col("plays") - col("baseline")) / greatest("spread", lit(1))
        )
        .filter(F.abs("score") > threshold)
        .select("media_id", "day", "plays", "baseline", "spread", "score")
    )


def build_leaderboard(stats_df: DataFrame) -> DataFrame:
    """Rank all videos by watch time, with their individual and cumulative shares of the total."""
    watch_times_df = (
        stats_df.filter(is_finite("hours_watched") & (col("hours_watched") >= 0))
        .groupBy("media_id")
        .agg(max_by("hours_watched", "snapshot_ts").alias("total_watch_time"))
    )
    tie_groups_df = watch_times_df.groupBy("total_watch_time").agg(
        count("*").alias("videos"), F.sum("total_watch_time").alias("hours")
    )
    # Floating-point sums depend on order, so force the last rank to equal the total exactly.
    cumulative_hours = when(
        col("running_videos") == col("total_videos"), col("total_hours")
    ).otherwise(least("running_hours", "total_hours"))
    ranks_df = with_running_totals(
        tie_groups_df, desc("total_watch_time"), ["videos", "hours"]
    ).select(
        "total_watch_time",
        (col("running_videos") - col("videos") + 1).alias("place"),
        ratio("total_watch_time", "total_hours").alias("share"),
        ratio(cumulative_hours, "total_hours").alias("cumulative_share"),
    )
    return spread_join(watch_times_df, ranks_df, ["total_watch_time"]).select(
        "media_id", *ranks_df.columns
    )


def build_scorecard(
    media_df: DataFrame, visitors_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Summarize plays, audience size and audience breakdown per video in the staged star schema."""
    media_visitors_df = (
        facts_df.select("media_id", "visitor_id").dropna(subset="visitor_id").distinct()
    )
    visitor_flags_df = visitors_df.groupBy("visitor_id").agg(
        bool_or("is_mobile").alias("is_mobile"),
        bool_or(is_non_blank("visitor_email")).alias("is_identified"),
    )
    audience_counts_df = (
        spread_join(media_visitors_df, visitor_flags_df, ["visitor_id"], "left")
        .groupBy("media_id")
        .agg(
            count("*").alias("audience"),
            count("is_identified").alias("profiled"),
            count_if("is_mobile").alias("mobile"),
            count_if("is_identified").alias("identified"),
        )
    )
    visitor_countries_df = visitors_df.filter(is_non_blank("country")).select(
        "visitor_id", lower(trim("country")).alias("country")
    )
    country_counts_df = (
        spread_join(media_visitors_df, visitor_countries_df.distinct(), ["visitor_id"])
        .groupBy("media_id")
        .agg(count_distinct("country").alias("countries"))
    )
    return (
        media_df.groupBy("media_id")
        .agg(F.max("play_count").alias("play_count"))
        .join(audience_counts_df, "media_id", "left")
        .join(country_counts_df, "media_id", "left")
        .fillna(0, ["audience", "profiled", "mobile", "identified", "countries"])
    )


def _get_end_of_day_snapshots(stats_df: DataFrame, *measures: str) -> DataFrame:
    day = utc_day("snapshot_ts").alias("day")
    snapshots_df = stats_df.select("media_id", day, "snapshot_ts", *measures)
    return newest(snapshots_df, ["media_id", "day"], ["snapshot_ts"])


def _lookback_window(start_days_ago: int, end_days_ago: int) -> WindowSpec:
    return (
        Window.partitionBy("media_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower_index = shiftright(size - 1, 1)
        upper_index = shiftright(size, 1)
        return (get(sorted_values, lower_index) + get(sorted_values, upper_index)) / 2

    return let(sort_array(values), median_of_sorted)
