"""Queries that train and apply models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.models import forecast, propensity, robots, segments, suggestions
from playledger.sources.tables import read_table
from playledger.star.records import listings

# Predictions cover the week starting on this UTC date. Training uses only earlier data.
CUTOFF = date(2024, 3, 11)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five behavioural segments by loads, plays and visits."""
    return segments.segment_visitors(read_table(spark, data_dir, "visitor_records"))


def visitor_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each known visitor's probability of loading a video again in the next week."""
    return propensity.return_scores(
        read_table(spark, data_dir, "visitor_records"), cutoff
    )


def lead_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each anonymous visitor's probability of providing an email in the next week."""
    return propensity.conversion_scores(
        read_table(spark, data_dir, "visitor_records"), cutoff
    )


def media_play_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each video's lifetime plays for the next seven days."""
    return forecast.forecast_plays(read_table(spark, data_dir, "media_records"), cutoff)


def bot_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor's bot probability from load patterns, plays, browser and IP addresses."""
    return robots.compute_bot_scores(read_table(spark, data_dir, "visitor_records"))


def media_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five videos to each visitor."""
    listings_df = listings(read_table(spark, data_dir, "visitor_records"))
    return suggestions.recommend_videos(
        listings_df, read_table(spark, data_dir, "media_records")
    )
