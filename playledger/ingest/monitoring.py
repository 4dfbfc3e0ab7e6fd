"""Monitoring reports for the stats service and the ingest pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    unix_seconds,
    when,
)

from playledger.functions.columns import is_non_empty, ratio
from playledger.functions.documents import is_well_formed
from playledger.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from playledger.ingest.state import files_by_day, parse_state_files
from playledger.operators.ranking import exact_percentiles
from playledger.operators.selection import union_all
from playledger.schemas import MEDIA, VISITORS
from playledger.sources.service import REQUEST_KEY
from playledger.sources.snapshots import last_snapshot_day
from playledger.sources.workspace import materialize

TOO_MANY_REQUESTS = 429


def summarize_service_health(responses: DataFrame) -> DataFrame:
    """Return request counts, failures by type and exact latency percentiles per run and endpoint."""
    attempts = _classify_attempts(responses)
    group_keys = ["run_ts", "endpoint"]
    counts = attempts.groupBy(*group_keys).agg(
        count_distinct("media_id", "page").alias("requests"),
        count("*").alias("attempts"),
        *[
            count_if(col("failure") == failure_type).alias(failure_type)
            for failure_type in ("timeouts", "throttled", "errors", "bad_bodies")
        ],
    )
    timings = responses.select(*REQUEST_KEY, "attempt", "elapsed_ms").distinct()
    latency = exact_percentiles(timings, group_keys, "elapsed_ms", [50, 95])
    return counts.join(
        latency.toDF(*group_keys, "p50_ms", "p95_ms"), group_keys, "left"
    )


def compute_retry_success_rates(responses: DataFrame) -> DataFrame:
    """Compute retry success rates per endpoint, attempt and failure type, to tune retry limits."""
    attempts = materialize(_classify_attempts(responses))
    retries = attempts.select(
        *REQUEST_KEY,
        (col("attempt").cast("bigint") - 1).alias("attempt"),
        col("failure").isNull().alias("mended"),
    )
    return (
        attempts.filter(col("failure").isNotNull())
        .join(retries, [*REQUEST_KEY, "attempt"], "left")
        .groupBy("endpoint", "attempt", "failure")
        .agg(
            count("*").alias("failed"),
            count("mended").alias("retried"),
            count_if("mended").alias("recovered"),
        )
        .withColumn("recovery_rate", ratio("recovered", "retried"))
    )


def compute_daily_landing_delays(
    media_stats: DataFrame, visitor_records: DataFrame
) -> DataFrame:
    """Summarize snapshot landing delays per entity and day, to size the backfill window."""
    delay = unix_seconds(F.max("landed_at")) - unix_seconds("snapshot_ts")
    delays = materialize(
        union_all(
            df.groupBy(lit(entity).alias("entity"), "media_id", "snapshot_ts")
            .agg(delay.alias("delay"))
            .select("entity", utc_day("snapshot_ts").alias("day"), "delay")
            for entity, df in ((MEDIA, media_stats), (VISITORS, visitor_records))
        )
    )
    group_keys = ["entity", "day"]
    counts = delays.groupBy(*group_keys).agg(
        count("*").alias("snapshots"),
        count_if(col("delay") <= SECONDS_PER_HOUR).alias("within_hour"),
        count_if(col("delay") <= SECONDS_PER_DAY).alias("within_day"),
    )
    percentiles = exact_percentiles(delays, group_keys, "delay", [50, 99, 100])
    return counts.join(
        percentiles.toDF(*group_keys, "p50_seconds", "p99_seconds", "max_seconds"),
        group_keys,
    )


def check_run_completeness(files: DataFrame, state_files: DataFrame) -> DataFrame:
    """Report whether both snapshots landed and state was saved, per media ID and day.

    Snapshot bodies are not read.
    """
    status = (
        when(col("media_files") > col("visitor_files"), "no_visitors")
        .when(col("media_files") < col("visitor_files"), "no_stats")
        .when(col("last_run") >= col("last_stamp"), "complete")
        .otherwise("state_behind")
    )
    return (
        files_by_day(files)
        .join(parse_state_files(state_files), "media_id", "left")
        .select(
            "media_id", "day", "media_files", "visitor_files", status.alias("status")
        )
    )


def check_media_list_coverage(
    media_list: DataFrame, media_stats: DataFrame
) -> DataFrame:
    """Classify each listed or fetched video as current, stale, never fetched or unlisted."""
    listed = (
        media_list.filter(is_non_empty("media_id"))
        .groupBy("media_id")
        .agg(count("*").alias("times_listed"))
    )
    fetched = media_stats.groupBy("media_id").agg(
        count_distinct("snapshot_ts").alias("snapshot_count"),
        F.max("snapshot_ts").alias("newest_ts"),
    )
    status = (
        when(col("times_listed") == 0, "unlisted")
        .when(col("snapshot_count") == 0, "never_fetched")
        .when(utc_day("newest_ts") < last_snapshot_day(media_stats), "stale")
        .otherwise("current")
    )
    return (
        listed.join(fetched, "media_id", "full")
        .fillna(0, ["times_listed", "snapshot_count"])
        .withColumn("status", status)
    )


def missing_days(media_stats: DataFrame) -> DataFrame:
    """Find date ranges with no snapshot, from each video's first snapshot to the table's latest."""
    snapshot_days = media_stats.select(
        "media_id", utc_day("snapshot_ts").alias("day")
    ).distinct()
    next_snapshot_day = lead("day").over(Window.partitionBy("media_id").orderBy("day"))
    gaps = snapshot_days.withColumn("resumed", next_snapshot_day).select(
        "media_id",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub("resumed", 1), last_snapshot_day(media_stats)).alias(
            "gap_end"
        ),
        col("resumed").isNull().alias("ongoing"),
    )
    gap_length = (datediff("gap_end", "gap_start") + 1).alias("missing_days")
    return gaps.filter(col("gap_start") <= col("gap_end")).select(
        "media_id", "gap_start", "gap_end", gap_length, "ongoing"
    )


def _classify_attempts(responses: DataFrame) -> DataFrame:
    """Return each distinct attempt with its ``failure`` type, which is null on success."""
    status = col("status")
    failure_type = (
        when(status.isNull(), "timeouts")
        .when(status == TOO_MANY_REQUESTS, "throttled")
        .when(status >= 400, "errors")
        .when(~is_well_formed("body"), "bad_bodies")
    )
    # Validate response bodies before deduplicating so that they are never shuffled.
    return responses.select(
        *REQUEST_KEY, "attempt", failure_type.alias("failure")
    ).distinct()
