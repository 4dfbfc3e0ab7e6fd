"""Build the three star schema tables from typed records with ``media_id`` and ``snapshot_ts``.

The builders return the *staged* schema, which has every column that a loader may select by name.
:func:`select_processed_columns` projects it to the schema of the analysts' Parquet folders, which
requires only the input fields in ``PROCESSED_FIELDS``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)

from playledger.functions.numbers import as_int
from playledger.functions.times import written_date
from playledger.operators.selection import newest, top_k
from playledger.schemas import (
    DIM_MEDIA,
    DIM_VISITOR,
    FACT_ENGAGEMENT,
    MEDIA_FIELDS,
    VISITOR_FIELDS,
)
from playledger.star.records import RECENCY_ORDER

PROCESSED_COLUMNS = {
    DIM_MEDIA.name: list(DIM_MEDIA.columns),
    DIM_VISITOR.name: ["visitor_id", "ip_address", "country", "first_seen_at"],
    FACT_ENGAGEMENT.name: [
        "media_id",
        "visitor_id",
        "date",
        "play_count",
        "load_count",
        "ingested_at",
        "engagement_id",
    ],
}
PROCESSED_FIELDS = {
    DIM_MEDIA.name: list(MEDIA_FIELDS),
    DIM_VISITOR.name: ["visitor_key", "ip", "country", "created_at"],
    FACT_ENGAGEMENT.name: ["visitor_key", "created_at", "load_count", "play_count"],
}

_VISITOR_COLUMN_RENAMES = {
    "visitor_key": "visitor_id",
    "ip": "ip_address",
    "created_at": "first_seen_at",
}


def select_processed_columns(table: str, staged_df: DataFrame) -> DataFrame:
    """Project a table from its staged schema to its processed schema."""
    return staged_df.select(*PROCESSED_COLUMNS[table])


def build_media_dimension(stats: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one row per video from its latest snapshot, without recomputing any metrics."""
    return newest(stats, ["media_id"], ["snapshot_ts"]).select(
        "media_id",
        as_int("play_count").alias("play_count"),
        "play_rate",
        col("hours_watched").alias("total_watch_time"),
        col("engagement").alias("avg_engagement_rate"),
        as_int("visitors").alias("visitor_count"),
        as_int("load_count").alias("load_count"),
        lit(run_ts).alias("ingested_at"),
    )


def build_visitor_dimension(records: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one row per visitor key from its latest record, treating null as a single key."""
    return to_visitor_rows(get_latest_visitor_records(records), run_ts)


def get_latest_visitor_records(records: DataFrame) -> DataFrame:
    """Return the latest record per visitor key, keeping the ordering columns for later merges.

    Ties are broken by the highest ``record_id``. Records read directly from raw JSON have no id,
    so their ties are broken by the lowest media id and then by each field in turn. This keeps the
    result deterministic regardless of read order.
    """
    fields = [name for name in VISITOR_FIELDS if name in records.columns]
    if "record_id" in records.columns:
        return newest(
            records.select(*RECENCY_ORDER, *fields), ["visitor_key"], RECENCY_ORDER
        )
    tiebreakers = [asc_nulls_last(name) for name in ("media_id", *fields)]
    return top_k(
        records, ["visitor_key"], [desc("snapshot_ts"), *tiebreakers], k=1
    ).drop("place")


def to_visitor_rows(latest_records: DataFrame, run_ts: datetime) -> DataFrame:
    """Map :func:`get_latest_visitor_records` output to the dimension schema, without a shuffle."""
    fields = [name for name in VISITOR_FIELDS if name in latest_records.columns]
    visitors_df = latest_records.select(*fields, lit(run_ts).alias("ingested_at"))
    return with_int_counters(visitors_df).withColumnsRenamed(_VISITOR_COLUMN_RENAMES)


def to_engagement_rows(records: DataFrame) -> DataFrame:
    """Map visitor records to fact rows without a shuffle, preserving any other columns.

    ``date`` is the visitor's first visit date as written by the source service, not a viewing date.
    """
    renamed_df = with_int_counters(records).withColumnRenamed(
        "visitor_key", "visitor_id"
    )
    return renamed_df.withColumn("date", written_date("created_at"))


def build_engagement_fact(records: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one fact row per visitor record, without deduplicating.

    ``engagement_id`` is unique but has gaps, and is stable only once the table is written.
    """
    fact = to_engagement_rows(records).withColumns(
        {"ingested_at": lit(run_ts), "engagement_id": monotonically_increasing_id()}
    )
    staged_columns = [*PROCESSED_COLUMNS[FACT_ENGAGEMENT.name], "last_active_at"]
    return fact.select([name for name in staged_columns if name in fact.columns])


def with_int_counters(df: DataFrame) -> DataFrame:
    """Cast ``play_count`` and ``load_count``, if present, to the star schema's 32-bit integers."""
    counters = [name for name in ("play_count", "load_count") if name in df.columns]
    return df.withColumns({name: as_int(name) for name in counters})
