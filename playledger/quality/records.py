"""Data quality checks for decoded media and visitor records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from playledger.functions.columns import null_to_zero, total
from playledger.functions.numbers import as_int, finite_or_null
from playledger.functions.times import utc_day, written_date
from playledger.operators.skew import semi_join
from playledger.operators.timeline import with_lag_and_lead
from playledger.schemas import VISITOR_FIELDS
from playledger.sources.service import PAGE_SIZE
from playledger.sources.workspace import materialize, stage
from playledger.star.records import (
    ACTIVITY_COLUMNS,
    RECENCY_ORDER,
    SNAPSHOT_KEYS,
    filter_keyed_records,
    count_snapshot_records,
)

LIFETIME_COUNTERS = ["load_count", "play_count", "visitors"]


def find_invalid_play_rates(stats_df: DataFrame) -> DataFrame:
    """Return snapshots whose play rate is null, NaN or outside [0, 1], with the reason."""
    rate = col("play_rate")
    reason = (
        when(rate.isNull(), "missing")
        .when(isnan(rate), "not_a_number")
        .when(rate < 0, "below")
        .otherwise("above")
    )
    invalid_df = stats_df.filter(rate.isNull() | isnan(rate) | ~rate.between(0, 1))
    return invalid_df.select(
        *SNAPSHOT_KEYS, finite_or_null(rate).alias("play_rate"), reason.alias("reason")
    ).distinct()


def find_counter_regressions(stats_df: DataFrame) -> DataFrame:
    """Return lifetime counters that decreased from the video's previous non-null value."""
    snapshots_df = materialize(
        stats_df.select(*SNAPSHOT_KEYS, *LIFETIME_COUNTERS).distinct()
    )
    counters_df = snapshots_df.unpivot(
        SNAPSHOT_KEYS, LIFETIME_COUNTERS, "measure", "value"
    ).dropna()
    return (
        with_lag_and_lead(
            counters_df, ["media_id", "measure"], "snapshot_ts", ["value"]
        )
        .filter(col("value") < col("previous.value"))
        .select(
            "media_id",
            "measure",
            "snapshot_ts",
            col("value").alias("current_value"),
            col("previous.snapshot_ts").alias("previous_ts"),
            col("previous.value").alias("previous_value"),
        )
    )


def find_duplicates_within_snapshots(records_df: DataFrame) -> DataFrame:
    """Return snapshots with duplicate visitors caused by pagination drift."""
    # Duplicate keys are rare, so find them using IDs alone and then compare only their records.
    keys = [*SNAPSHOT_KEYS, "visitor_id"]
    activity_df = filter_keyed_records(records_df).select(
        *keys, "record_id", struct(*ACTIVITY_COLUMNS).alias("activity")
    )
    duplicate_keys_df = (
        activity_df.groupBy(*keys)
        .agg(_has_multiple_values("record_id"))
        .filter("varies")
        .select(*keys)
    )
    duplicate_counts_df = (
        semi_join(activity_df, stage(duplicate_keys_df, "repeated"))
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("records"), _has_multiple_values("activity"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("repeated_keys"),
            count_if("varies").alias("conflicting_keys"),
            F.sum(col("records") - 1).alias("surplus_records"),
        )
    )
    return count_snapshot_records(records_df).join(duplicate_counts_df, SNAPSHOT_KEYS)


def find_record_count_drops(
    records_df: DataFrame, min_drop_percent: int = 10
) -> DataFrame:
    """Return snapshots at least ``min_drop_percent`` smaller than the video's previous snapshot.

    Snapshots list lifetime visitors, so record counts should never decrease. Pagination stops at the
    first partial page, so a drop with ``ends_on_full_page`` likely indicates a spurious empty page.
    """
    counts_df = materialize(count_snapshot_records(records_df))
    current_count = col("record_count")
    previous_count = col("previous.record_count")
    return (
        with_lag_and_lead(counts_df, ["media_id"], "snapshot_ts", ["record_count"])
        .filter(
            (previous_count - current_count) * 100 >= previous_count * min_drop_percent
        )
        .select(
            *SNAPSHOT_KEYS,
            current_count,
            col("previous.snapshot_ts").alias("previous_ts"),
            previous_count.alias("previous_count"),
            (current_count % PAGE_SIZE == 0).alias("ends_on_full_page"),
        )
    )


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Count nulls, blanks, distinct values and conversion failures per day and visitor field."""
    string_cols = [col(name).cast("string").alias(name) for name in VISITOR_FIELDS]
    value_counts_df = (
        records_df.unpivot(
            utc_day("snapshot_ts").alias("day"), string_cols, "field", "value"
        )
        .groupBy("day", "field", "value")
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    field, value = col("field"), col("value")
    conversion_failed = value.isNotNull() & (
        when(
            field.isin("load_count", "play_count"),
            as_int(value.try_cast("bigint")).isNull(),
        )
        .when(field == "created_at", written_date(value).isNull())
        .otherwise(False)
    )
    return value_counts_df.groupBy("day", "field").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trim(value) == "").alias("blank_count"),
        count(value).alias("distinct_count"),
        count_rows_where(conversion_failed).alias("lost_count"),
    )


def overcount(records_df: DataFrame) -> DataFrame:
    """Measure how much summing the fact table overcounts plays, per video and overall."""
    plays = null_to_zero(as_int("play_count"))
    per_media_visitor_df = (
        filter_keyed_records(records_df)
        .groupBy("media_id", "visitor_id")
        .agg(
            count("*").alias("rows"),
            F.sum(plays).alias("plays"),
            F.max(struct(*RECENCY_ORDER, plays.alias("plays"))).alias("newest"),
        )
    )
    per_visitor_df = per_media_visitor_df.groupBy("visitor_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("plays").alias("plays"),
        F.max("newest").alias("newest"),
    )
    agg_exprs = [
        total("rows").alias("fact_rows"),
        total("plays").alias("fact_plays"),
        count("*").alias("visitor_count"),
        total("newest.plays").alias("current_plays"),
    ]
    per_media_df = per_media_visitor_df.groupBy(
        lit("media").alias("scope"), "media_id"
    ).agg(*agg_exprs)
    overall_df = per_visitor_df.select(lit("all").alias("scope"), *agg_exprs)
    return per_media_df.unionByName(overall_df, allowMissingColumns=True).withColumn(
        "overcount", try_divide("fact_plays", "current_plays")
    )


def _has_multiple_values(col_name: str) -> Column:
    return (F.min(col_name) != F.max(col_name)).alias("varies")
