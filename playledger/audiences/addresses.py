"""Detect IP addresses with anomalous traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, when

from playledger.functions.columns import is_non_empty
from playledger.functions.numbers import valid_count_or_null
from playledger.operators.skew import spread_join
from playledger.sources.workspace import materialize
from playledger.star.records import filter_keyed_records


def find_zero_play_addresses(records: DataFrame, min_loads: int = 50) -> DataFrame:
    """Find IP addresses used by visitors with at least ``min_loads`` page loads and no plays."""
    visitor_ip_counts = materialize(
        filter_keyed_records(records)
        .groupBy("visitor_id", "ip")
        .agg(
            F.max(valid_count_or_null("load_count")).alias("loads"),
            F.max(valid_count_or_null("play_count")).alias("plays"),
        )
    )
    zero_play_visitors = (
        visitor_ip_counts.groupBy("visitor_id")
        .agg(F.max("loads").alias("silent_loads"), F.max("plays").alias("plays"))
        .filter((col("silent_loads") >= min_loads) & (col("plays") == 0))
    )
    visitor_ips = visitor_ip_counts.filter(is_non_empty("ip")).select(
        "visitor_id", "ip"
    )
    return (
        spread_join(visitor_ips, zero_play_visitors, ["visitor_id"], "left")
        .groupBy("ip")
        .agg(
            count("*").alias("visitor_count"),
            count("silent_loads").alias("silent_visitors"),
            (count("silent_loads") / count("*")).alias("silent_share"),
            F.sum("silent_loads").alias("silent_loads"),
        )
        .filter(col("silent_visitors") > 0)
    )


def find_heavy_hitter_addresses(
    records: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find IP addresses that account for at least ``min_share`` of the rows with an IP.

    Runs in bounded memory: a frequent-items sketch yields at most ``2 / min_share`` candidates,
    including every heavy hitter. A second scan counts only those, to avoid shuffling all addresses.
    """
    addresses = records.filter(is_non_empty("ip")).select("ip")
    candidates = addresses.stat.freqItems(["ip"], min_share / 2).first()[0]
    counts = addresses.groupBy(
        when(col("ip").isin(candidates), col("ip")).alias("ip")
    ).agg(count("*").alias("row_estimate"))
    summary = counts.select(
        collect_list(struct("ip", "row_estimate")).alias("candidates"),
        F.sum("row_estimate").alias("total_rows"),
    )
    return summary.select(inline("candidates"), "total_rows").filter(
        col("ip").isNotNull() & (col("row_estimate") / col("total_rows") >= min_share)
    )
