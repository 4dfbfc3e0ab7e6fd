"""Data quality checks for raw JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    octet_length,
    struct,
    substr,
    transform,
    unix_seconds,
    when,
)

from playledger.functions.documents import (
    mark_strings,
    get_marked_json_type,
    parse_document,
)
from playledger.functions.times import utc_day
from playledger.schemas import MEDIA, MEDIA_FIELDS
from playledger.sources.snapshots import (
    STATUS_OK,
    classify_files,
    filter_snapshot_files,
    parse_payload_objects,
    unreadable,
)
from playledger.sources.tables import overwrite_parquet
from playledger.sources.workspace import materialize


def audit(files_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Classify every file and quarantine those that the transform cannot read."""
    # Keep only the bodies of rejected files, so one parse serves both the report and the quarantine.
    audited_df = materialize(
        classify_files(files_df).select(
            "file_path",
            "status",
            "record_count",
            octet_length("body").cast("bigint").alias("size_bytes"),
            (unix_seconds("landed_at") - unix_seconds("snapshot_ts")).alias(
                "delay_seconds"
            ),
            when(col("status") != STATUS_OK, col("body")).alias("body"),
        )
    )
    overwrite_parquet(unreadable(audited_df), quarantine_dir)
    return audited_df.drop("body")


def find_missing_stats_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per media file and missing required field. A null value counts as present."""
    present_fields = map_keys(parse_document("body", "map<string, string>"))
    required_fields = lit(list(MEDIA_FIELDS))
    missing_fields = coalesce(array_except(required_fields, "present"), required_fields)
    return (
        filter_snapshot_files(files_df, MEDIA)
        .withColumn("present", present_fields)
        .select(
            "file_path",
            explode(missing_fields).alias("field"),
            "media_id",
            col("present").isNotNull().alias("well_formed"),
        )
    )


def count_field_types_by_day(files_df: DataFrame) -> DataFrame:
    """Count records per entity, day, field and JSON type, and flag new field/type pairs."""
    records_df = filter_snapshot_files(files_df).select(
        "entity",
        utc_day("snapshot_ts").alias("day"),
        explode(
            parse_payload_objects("map<string, string>", mark_strings("body"))
        ).alias("record"),
    )
    record_schema = transform(
        map_entries("record"),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field"),
            get_marked_json_type(entry["value"]).alias("json_type"),
        ),
    )
    # There are few distinct record schemas, so count by schema before exploding into fields.
    schema_counts_df = materialize(
        records_df.groupBy("entity", "day", record_schema.alias("layout")).count()
    )

    daily_totals_df = (
        schema_counts_df.groupBy("entity", "day")
        .agg(F.sum("count").alias("day_records"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("entity")))
    )
    field_type_keys = ["entity", "field", "json_type"]
    field_counts_df = (
        schema_counts_df.select(
            "entity", "day", "count", inline(array_distinct("layout"))
        )
        .groupBy(*field_type_keys, "day")
        .agg(F.sum("count").alias("record_count"))
        .withColumn(
            "first_seen", F.min("day").over(Window.partitionBy(*field_type_keys))
        )
    )
    is_new = (col("day") == col("first_seen")) & (col("day") > col("first_day"))
    return field_counts_df.join(daily_totals_df, ["entity", "day"]).select(
        "entity",
        "day",
        "field",
        "json_type",
        "record_count",
        (col("record_count") / col("day_records")).alias("share"),
        is_new.alias("is_new"),
    )
