"""Build a contact list of leads, and write and read it as CSV."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from playledger.functions.columns import is_non_empty, normalize_email, total
from playledger.functions.numbers import valid_count_or_null
from playledger.functions.times import ISO_FORMAT
from playledger.star.records import RECENCY_ORDER, get_latest_per_visitor

_LEADS_SCHEMA = (
    "email string, visitor_name string, country string, visitor_count bigint, "
    "load_count bigint, play_count bigint, identified_at timestamp"
)

# Escape quotes by doubling and preserve whitespace. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": ISO_FORMAT,
    "timeZone": "UTC",
}


def build_contacts(records: DataFrame) -> DataFrame:
    """Aggregate the latest record of each visitor key into one contact per email."""
    keyed_records = records.filter(is_non_empty("visitor_key")).withColumn(
        "email", normalize_email("visitor_email")
    )
    counter_cols = ["load_count", "play_count"]
    profile_cols = ["visitor_name", "country"]
    first_seen = keyed_records.groupBy("email").agg(
        F.min("snapshot_ts").alias("identified_at")
    )
    return (
        get_latest_per_visitor(
            keyed_records, ["email", *RECENCY_ORDER, *profile_cols, *counter_cols]
        )
        .groupBy("email")
        .agg(
            max_by(struct(*profile_cols), struct(*RECENCY_ORDER)).alias("profile"),
            count("*").alias("visitor_count"),
            *(total(valid_count_or_null(name)).alias(name) for name in counter_cols),
        )
        .join(first_seen, "email")
        .select("email", "profile.*", "visitor_count", *counter_cols, "identified_at")
    )


def write_csv(leads: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, each with a header."""
    leads.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the contacts written by :func:`write_csv`. The round trip is lossless."""
    # Spark would also read "" as null, so use a random sentinel to preserve empty strings.
    empty_sentinel = secrets.token_hex(16)
    leads = spark.read.options(**_CSV_OPTIONS).csv(
        path, _LEADS_SCHEMA, multiLine=True, emptyValue=empty_sentinel
    )
    return leads.replace(empty_sentinel, "")
