"""Select the latest records and snapshots from decoded visitor records.

Each visitor's lifetime totals are repeated in every snapshot and for every video of an account.
Records are therefore deduplicated, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, shiftright, struct

from playledger.functions.columns import ColumnOrName, is_non_empty
from playledger.functions.numbers import single_bit_mask
from playledger.operators.selection import newest
from playledger.operators.skew import semi_join
from playledger.sources.workspace import stage

SNAPSHOT_KEYS = ["media_id", "snapshot_ts"]
RECENCY_ORDER = ["snapshot_ts", "record_id"]

# The fields that change when a visitor returns.
ACTIVITY_COLUMNS = ["load_count", "play_count", "last_active_at"]

# The fields needed to build a fact row.
FACT_FIELDS = ["visitor_key", "created_at", *ACTIVITY_COLUMNS]


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Drop null visitor keys, keeping empty strings, and rename the column to ``visitor_id``."""
    keyed_records = records.filter(col("visitor_key").isNotNull())
    return keyed_records.withColumnRenamed("visitor_key", "visitor_id")


def get_latest_per_visitor(
    records: DataFrame, columns: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` from each visitor's latest record, optionally per ``within`` group."""
    keys = [*within, "visitor_id"]
    candidates = filter_keyed_records(records).select(
        *keys, *columns, struct(*RECENCY_ORDER).alias("_recency")
    )
    return newest(candidates, keys, ["_recency"]).drop("_recency")


def get_latest_snapshots(records: DataFrame) -> DataFrame:
    """Return all rows of each video's latest snapshot."""
    latest_keys = records.groupBy("media_id").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    return semi_join(records, stage(latest_keys, "latest"))


def aggregate_record_bitmaps(
    records: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count distinct records and compute ``extra_aggs`` per key and ``block`` of 64 record ids.

    Each id maps to one bit in its block's bitmap, so duplicates count once with one row per block.
    """
    distinct_count = bit_count(bit_or(single_bit_mask("record_id"))).alias("records")
    block = shiftright("record_id", 6).alias("block")
    return records.groupBy(*keys, block).agg(distinct_count, *extra_aggs)


def count_snapshot_records(records: DataFrame) -> DataFrame:
    """Return the number of distinct records in each snapshot as ``record_count``."""
    blocks = aggregate_record_bitmaps(records, SNAPSHOT_KEYS)
    return blocks.groupBy(*SNAPSHOT_KEYS).agg(F.sum("records").alias("record_count"))


def listings(records: DataFrame) -> DataFrame:
    """Return the distinct ``(media_id, visitor_id)`` pairs, excluding null or empty visitor keys."""
    return (
        filter_keyed_records(records)
        .filter(is_non_empty("visitor_id"))
        .select("media_id", "visitor_id")
        .distinct()
    )
