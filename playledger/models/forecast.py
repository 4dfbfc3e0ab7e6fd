"""Forecast lifetime plays from each video's recent play rate and a shared weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    max_by,
    median,
    sequence,
    when,
)

from playledger.functions.columns import null_to_zero, ratio
from playledger.reports.media import get_daily_totals
from playledger.sources.workspace import materialize

HALF_LIFE_DAYS = 5

# Cap daily plays at this multiple of the video's (median + 1), so spikes do not inflate the rate.
SPIKE_LIMIT = 3


def forecast_plays(
    stats: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    min_history_days: int = 14,
) -> DataFrame:
    """Forecast lifetime plays for ``horizon_days`` days from ``start_date``, using earlier data.

    Only videos with totals on at least ``min_history_days`` earlier days are included.
    ``actual_plays`` is populated for evaluation on days that have an observed total.
    """
    totals = materialize(get_daily_totals(stats))
    history = materialize(_with_daily_deltas(totals.filter(col("day") < start_date)))
    seasonality = _weekday_seasonality(history)

    def seasonal_factor(day: Column | str) -> Column:
        return seasonality[F.weekday(day)]

    weight = when(
        col("gain").isNotNull(),
        F.pow(0.5, datediff(lit(start_date), "day") / HALF_LIFE_DAYS),
    )
    rate = ratio(F.sum(weight * col("gain")), F.sum(weight * seasonal_factor("day")))
    videos = (
        history.groupBy("media_id")
        .agg(
            count("*").alias("history_days"),
            F.max("day").alias("last_day"),
            max_by("total", "day").alias("last_plays"),
            null_to_zero(rate).alias("rate"),
        )
        .filter(col("history_days") >= min_history_days)
    )

    horizon = explode(
        lit([start_date + timedelta(days=i) for i in range(horizon_days)])
    )
    elapsed_days = sequence(date_add("last_day", 1), "day")
    factor_sum = aggregate(
        elapsed_days, lit(0.0), lambda acc, day: acc + seasonal_factor(day)
    )
    return (
        videos.withColumn("day", horizon)
        .join(totals.filter(col("day") >= start_date), ["media_id", "day"], "left")
        .select(
            "media_id",
            "day",
            "last_plays",
            col("total").alias("actual_plays"),
            (col("last_plays") + col("rate") * factor_sum).alias("forecast_plays"),
        )
    )


def _with_daily_deltas(totals: DataFrame) -> DataFrame:
    """Add the capped day-over-day increase in plays, or null after a gap or downward correction."""
    video_window = Window.partitionBy("media_id")
    day_window = video_window.orderBy("day")
    delta = col("total") - lag("total").over(day_window)
    is_consecutive = datediff("day", lag("day").over(day_window)) == 1
    cap = SPIKE_LIMIT * (median("gain").over(video_window) + 1)
    return totals.withColumn(
        "gain", when(is_consecutive & (delta >= 0), delta)
    ).withColumn("gain", when(col("gain") > cap, cap).otherwise(col("gain")))


def _weekday_seasonality(history: DataFrame) -> Column:
    """Return an array of seasonal factors, Monday first. Average or unobserved weekdays get 1."""
    by_weekday = history.groupBy(F.weekday("day")).agg(avg("gain").alias("gain"))
    gains = dict(by_weekday.filter(col("gain") > 0).collect())
    mean_gain = fmean(gains.values()) if gains else 1.0
    return lit([gains.get(weekday, mean_gain) / mean_gain for weekday in range(7)])
