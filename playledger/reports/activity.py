"""Visitor activity, retention and growth reports.

Records are first reduced to one row per visitor and day or week, so window and array sizes are
bounded by the date range, regardless of how many records a visitor has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playledger.functions.columns import total
from playledger.functions.numbers import is_valid_count
from playledger.functions.times import (
    parse_instant,
    utc_day,
    truncate_to_week,
    written_date,
)
from playledger.operators.ranking import with_running_totals
from playledger.operators.selection import union_all
from playledger.sources.snapshots import last_snapshot_day
from playledger.sources.workspace import materialize
from playledger.star.records import filter_keyed_records, get_latest_per_visitor

ACTIVE_WINDOW_DAYS = (1, 7, 28)
LIFECYCLE_STATES = ("new", "retained", "returned", "lapsed")


def compute_daily_deltas(records_df: DataFrame) -> DataFrame:
    """Build an additive fact table of each visitor's load and play deltas between daily snapshots.

    A decrease in either counter is treated as a reset, and the new totals are used as the deltas.
    """
    valid_df = records_df.filter(
        is_valid_count("load_count") & is_valid_count("play_count")
    )
    daily_df = get_latest_per_visitor(
        valid_df.withColumn("day", utc_day("snapshot_ts")),
        ["load_count", "play_count"],
        ["day"],
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")

    def compute_raw_delta(counter: str) -> Column:
        return col(counter) - lag(counter).over(visitor_window)

    was_reset = (compute_raw_delta("load_count") < 0) | (
        compute_raw_delta("play_count") < 0
    )

    def compute_delta(counter: str) -> Column:
        return when(was_reset, col(counter)).otherwise(compute_raw_delta(counter))

    return daily_df.select(
        "visitor_id",
        "day",
        datediff("day", lag("day").over(visitor_window)).alias("days_spanned"),
        compute_delta("load_count").alias("loads"),
        compute_delta("play_count").alias("plays"),
        was_reset.alias("was_reset"),
    ).filter(col("was_reset") | (col("loads") > 0) | (col("plays") > 0))


def count_active_visitors(records_df: DataFrame) -> DataFrame:
    """Count exact distinct active visitors over the trailing 1, 7 and 28 days for each active day.

    Each active day is carried forward until the visitor's next one, covering at most 28 days. A
    visitor therefore appears at most once per day, so the distinct counts reduce to sums.
    """
    active_days_df = (
        filter_keyed_records(records_df)
        .select(
            "visitor_id", utc_day(parse_instant("last_active_at")).alias("active_day")
        )
        .distinct()
    )
    next_active_day = lead("active_day").over(
        Window.partitionBy("visitor_id").orderBy("active_day")
    )
    days_covered = least(
        datediff(next_active_day, "active_day"), lit(max(ACTIVE_WINDOW_DAYS))
    )
    coverage_df = (
        active_days_df.withColumn("days", days_covered)
        .filter(col("active_day").isNotNull())
        .groupBy("active_day", "days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    )
    active_counts = [
        total(when(col("age") < window_days, col("count"))).alias(
            f"active_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    ]
    return (
        coverage_df.groupBy(date_add("active_day", "age").alias("day"))
        .agg(*active_counts)
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col("active_28d"))
    )


def compute_weekly_retention(records_df: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort that is active in each subsequent week."""
    visitors_df = (
        filter_keyed_records(records_df)
        .groupBy("visitor_id", _parse_week("last_active_at").alias("week"))
        .agg(F.min(_parse_week("created_at")).alias("cohort_week"))
        .groupBy("visitor_id")
        .agg(
            F.min("cohort_week").alias("cohort_week"),
            collect_list("week").alias("weeks"),
        )
        .filter(col("cohort_week").isNotNull())
    )
    later_weeks = F.filter("weeks", lambda week: week > col("cohort_week"))
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        visitors_df.withColumn(
            "week", explode(concat(array("cohort_week"), later_weeks))
        )
        .groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_visitors"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_visitors",
            (col("active_visitors") / cohort_size).alias("retention"),
        )
    )


def compute_weekly_lifecycle(records_df: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed visitors per week.

    The counts reconcile: ``active`` equals the previous week's ``active`` + new + returned - lapsed.
    ``is_observed`` is false for weeks after the last snapshot's week. Activity in those weeks can
    only come from clock skew, and visitors counted as lapsed there may still become active.
    """
    visitor_window = Window.partitionBy("visitor_id").orderBy("week")
    gap_days = datediff("week", lag("week").over(visitor_window))
    active_state = when(gap_days.isNull(), "new").when(gap_days == 7, "retained")
    next_week = date_add("week", 7)
    will_lapse = ~lead("week").over(visitor_window).eqNullSafe(next_week)
    transitions_df = (
        filter_keyed_records(records_df)
        .select("visitor_id", _parse_week("last_active_at").alias("week"))
        .distinct()
        .select(
            struct("week", active_state.otherwise("returned").alias("flow")),
            struct(
                when(will_lapse, next_week).alias("week"), lit("lapsed").alias("flow")
            ),
        )
        .toDF("arrival", "departure")
        .select(inline(array("arrival", "departure")))
    )
    state_counts = [
        count_if(col("flow") == state).alias(state) for state in LIFECYCLE_STATES
    ]
    return (
        transitions_df.filter(col("week").isNotNull())
        .groupBy("week")
        .agg(count_if(col("flow") != "lapsed").alias("active"), *state_counts)
        .withColumn("is_observed", col("week") <= last_snapshot_day(records_df))
    )


def growth(records_df: DataFrame) -> DataFrame:
    """Count new visitors for every calendar day, with rolling 7-day and cumulative totals."""
    new_visitors_df = materialize(
        filter_keyed_records(records_df)
        .groupBy("visitor_id")
        .agg(F.min(written_date("created_at")).alias("day"))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(count("*").alias("arrived"))
    )
    aged_out_df = new_visitors_df.select(date_add("day", 7), "arrived").toDF(
        "day", "aged_out"
    )
    date_spine_df = new_visitors_df.select(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("day"), lit(True).alias("in_range"))
    daily_df = (
        union_all([new_visitors_df, aged_out_df, date_spine_df])
        .groupBy("day")
        .agg(
            total("arrived").alias("new_visitors"),
            (total("arrived") - total("aged_out")).alias("week_change"),
            bool_or("in_range").alias("in_range"),
        )
        .filter("in_range")
    )
    return with_running_totals(daily_df, "day", ["new_visitors", "week_change"]).select(
        "day",
        "new_visitors",
        col("running_week_change").alias("new_7d"),
        col("running_new_visitors").alias("total_visitors"),
    )


def _parse_week(col_name: str) -> Column:
    return truncate_to_week(utc_day(parse_instant(col_name)))
