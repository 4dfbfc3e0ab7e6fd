"""Skew-aware lag, lead and as-of joins over each key's history.

A non-hot key uses a single window partition. A hot key is partitioned into hourly buckets: window
functions run within each bucket, and one summary row per bucket carries values across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
)

from playledger.functions.columns import null_to_zero
from playledger.functions.times import SECONDS_PER_HOUR
from playledger.operators.skew import ROWS_PER_SPLIT, HotKeys
from playledger.sources.workspace import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    hot_key_threshold: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add row number, lag and lead columns per key, ordered by ``time_col``.

    Adds ``ordinal``, the 1-based row number; ``previous``, a struct of the previous row's
    ``time_col`` and ``value_cols``; and ``next_time``. Keys must be non-null, and timestamps must be
    unique per key. ``df`` is read several times, so it should be materialized or cheap to recompute.
    """
    entry = struct(time_col, *value_cols)
    bucketed_df = _with_time_buckets(df, keys, time_col, hot_key_threshold).withColumn(
        "_entry", entry
    )
    key_window = Window.partitionBy(*keys).orderBy("_period")
    boundaries_df = (
        bucketed_df.filter("_is_cut")
        .groupBy(*keys, "_period")
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("opening_time"),
            F.max("_entry").alias("closing_entry"),
        )
        .select(
            *keys,
            "_period",
            F.sum("rows")
            .over(key_window.rowsBetween(*_PRECEDING_ROWS))
            .alias("_rows_before"),
            lag("closing_entry").over(key_window).alias("previous"),
            lead("opening_time").over(key_window).alias("next_time"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_period").orderBy(time_col)
    return bucketed_df.join(boundaries_df, [*keys, "_period"], "left").select(
        *df.columns,
        (null_to_zero("_rows_before") + row_number().over(bucket_window)).alias(
            "ordinal"
        ),
        coalesce(lag("_entry").over(bucket_window), "previous").alias("previous"),
        coalesce(lead(time_col).over(bucket_window), "next_time").alias("next_time"),
    )


def as_of(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot_key_threshold: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Find the latest history row at or before each distinct key and timestamp in ``left_df``.

    Returns the keys, ``time_col`` and ``match``: a struct of the history row's non-key columns,
    including its timestamp, or null if there is no match. History rows with the same key and
    timestamp must be exact duplicates.
    """
    value_cols = [name for name in history_df.columns if name not in (*keys, time_col)]
    lookups_df = (
        left_df.select(*keys, time_col).distinct().withColumn("_asked", lit(True))
    )
    entries_df = history_df.distinct().select(
        *keys,
        time_col,
        lit(False).alias("_asked"),
        struct(time_col, *value_cols).alias("_entry"),
    )
    combined_df = materialize(
        entries_df.unionByName(lookups_df, allowMissingColumns=True)
    )
    bucketed_df = _with_time_buckets(combined_df, keys, time_col, hot_key_threshold)

    key_window = (
        Window.partitionBy(*keys).orderBy("_period").rowsBetween(*_PRECEDING_ROWS)
    )
    carry_forward_df = (
        bucketed_df.filter("_is_cut")
        .groupBy(*keys, "_period")
        .agg(F.max("_entry").alias("closing_entry"))
        .select(
            *keys, "_period", F.max("closing_entry").over(key_window).alias("_carried")
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_period")
        .orderBy(time_col, "_asked")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        bucketed_df.join(carry_forward_df, [*keys, "_period"], "left")
        .withColumn("match", coalesce(F.max("_entry").over(bucket_window), "_carried"))
        .filter("_asked")
        .select(*keys, time_col, "match")
    )


def _with_time_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, hot_key_threshold: int
) -> DataFrame:
    is_hot_key = col("_splits") > 1
    hour = floor(unix_seconds(time_col) / SECONDS_PER_HOUR)
    bucket_cols = {
        "_is_cut": is_hot_key,
        "_period": when(is_hot_key, hour).otherwise(0),
    }
    return HotKeys(df, keys, hot_key_threshold).with_splits(df).withColumns(bucket_cols)
