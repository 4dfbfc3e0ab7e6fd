"""Daily visitor history, used to derive features for the visitor models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, least, when

from playledger.functions.columns import is_non_blank
from playledger.functions.numbers import valid_count_or_null
from playledger.functions.times import utc_day, written_date
from playledger.star.records import filter_keyed_records


def build_daily_visitor_features(records: DataFrame) -> DataFrame:
    """Build one point-in-time row per visitor and snapshot day, using no data from later days.

    ``loads`` and ``plays`` are lifetime counts. ``new_loads`` and ``new_plays`` are their increases
    over the maximum of all prior days, and are null on the first day. Rows also include
    ``is_identified`` and the source-reported ``first_visit`` and ``last_visit`` dates, which are
    capped at the snapshot day, or null if clock skew puts them more than one day after it.
    """
    visitor_days = (
        filter_keyed_records(records)
        .groupBy("visitor_id", utc_day("snapshot_ts").alias("day"))
        .agg(
            F.max(valid_count_or_null("load_count")).alias("loads"),
            F.max(valid_count_or_null("play_count")).alias("plays"),
            bool_or(is_non_blank("visitor_email")).alias("is_identified"),
            F.min(written_date("created_at")).alias("first_visit"),
            F.max(written_date("last_active_at")).alias("last_visit"),
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    prior_days_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_increase(counter_col: str) -> Column:
        delta = col(counter_col) - F.max(counter_col).over(prior_days_window)
        return when(delta < 0, 0).otherwise(delta)

    def clean_visit_date(date_col: str) -> Column:
        # A local date may be one day ahead of UTC.
        return when(col(date_col) <= date_add("day", 1), least(date_col, "day"))

    return visitor_days.withColumns(
        {
            "new_loads": compute_increase("loads"),
            "new_plays": compute_increase("plays"),
            "first_visit": clean_visit_date("first_visit"),
            "last_visit": clean_visit_date("last_visit"),
        }
    )
