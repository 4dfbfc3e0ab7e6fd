"""Convert losslessly between decoded records, snapshots and line-delimited JSON."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    from_json,
    isnull,
    lit,
    map_values,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from playledger.functions.documents import parse_document, quote_fractions
from playledger.functions.numbers import finite_or_null, parse_counter
from playledger.functions.times import utc_day
from playledger.schemas import VISITORS
from playledger.session import get_shuffle_partitions
from playledger.sources import folders, json_lines
from playledger.sources.snapshots import (
    FIELDS_BY_ENTITY,
    STATUS_MALFORMED,
    STATUS_OK,
    STATUS_STRAY,
    FieldProjection,
    filter_snapshot_files,
    parse_payload_objects,
    with_path_columns,
)
from playledger.sources.splitting import split_objects
from playledger.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

RECORDS_PER_PART = 256
RECORDS_PER_TASK = 2**18
SKIPPED = "skipped"

_FIELD_MAP_SCHEMA = "map<string, string>"
_COMPACTED_LINES_SCHEMA = "value string, entity string, day date"


def to_snapshot_parts(records: DataFrame, entity: str) -> DataFrame:
    """Deduplicate decoded records and serialize them into parts for ``RawZone.land``.

    Each visitor list part covers a small range of record IDs, so a long list is never collected
    into one row. Nulls are written explicitly; NaN and infinities become null because JSON cannot
    represent them. Records are repartitioned first so each task can sort its JSON without spilling.
    """
    fields = [
        finite_or_null(name).alias(name) if data_type == "double" else col(name)
        for name, data_type in FIELDS_BY_ENTITY[entity].items()
    ]
    if entity == VISITORS:
        part = floor(col("record_id") / RECORDS_PER_PART)
        record_with_id = struct("record_id", struct(*fields).alias("record"))
        payload = sort_array(collect_set(record_with_id))["record"]
    else:
        part = lit(1).cast("bigint")
        payload = any_value(struct(*fields))
    part_keys = ["media_id", "snapshot_ts", "part"]
    num_partitions = max(
        get_shuffle_partitions(records.sparkSession),
        records.count() // RECORDS_PER_TASK,
    )
    partitioned = records.withColumn("part", part).repartition(
        num_partitions, *part_keys
    )
    body = to_json(payload, {"ignoreNullFields": "false"})
    return partitioned.groupBy(lit(entity).alias("entity"), *part_keys).agg(
        body.alias("body")
    )


def summarize_snapshots(parts: DataFrame) -> DataFrame:
    """Return the record count, null field count and maximum play count of each landed snapshot."""
    record = explode(parse_payload_objects(_FIELD_MAP_SCHEMA)).alias("record")
    return (
        parts.select(col("file_path").alias("snapshot_name"), record)
        .groupBy("snapshot_name")
        .agg(
            count("*").alias("record_count"),
            F.sum(_null_count(col("record"))).alias("null_fields"),
            F.max(parse_counter(col("record")["play_count"])).alias("max_play_count"),
        )
    )


def compact(files: DataFrame, output_dir: str) -> int:
    """Rewrite snapshot documents as one JSON line per record, and return the skipped file count.

    Each body is split and validated in one pass. Output is partitioned by entity and day, in files
    of the session's advisory partition size. A non-snapshot or unreadable file produces one line
    with its path and status, under the entity ``skipped``.
    """
    is_snapshot = col("snapshot_ts").isNotNull()
    is_ok = col("status") == STATUS_OK
    classified = (
        with_path_columns(files)
        .withColumn("split", split_objects(col("body"), col("entity") == VISITORS))
        .withColumn(
            "status", when(is_snapshot, col("split.status")).otherwise(STATUS_STRAY)
        )
    )
    json_records = when(is_ok, col("split.objects")).otherwise(
        array(to_json(struct("status")))
    )
    records = classified.select(
        "file_path",
        when(is_ok, col("entity")).otherwise(SKIPPED).alias("entity"),
        utc_day("snapshot_ts").alias("day"),
        posexplode(json_records).alias("index", "record"),
    )
    origin = struct("file_path", (col("index") + 1).alias("position"))
    lines = records.select("entity", "day", json_lines.line(origin, col("record")))
    json_lines.overwrite(
        lines.hint("rebalance", "entity", "day"), f"{output_dir}/records"
    )

    num_skipped = (
        _read_compacted_lines(files.sparkSession, output_dir)
        .filter(col("entity") == SKIPPED)
        .count()
    )
    logger.info(
        "compaction skipped %d files, see %s/records/entity=%s",
        num_skipped,
        output_dir,
        SKIPPED,
    )
    return num_skipped


def read_compacted(spark: SparkSession, compacted_dir: str) -> DataFrame:
    """Read each compacted record with its source file, position, field count and null count."""
    lines = _read_compacted_lines(spark, compacted_dir).filter(col("entity") != SKIPPED)
    records = lines.select(
        json_lines.header("file_path string, position int").alias("origin"),
        json_lines.payload().alias("record"),
    ).withColumn("fields", from_json("record", _FIELD_MAP_SCHEMA))
    return records.select(
        "origin.*",
        size("fields").alias("field_count"),
        _null_count(col("fields")).alias("null_count"),
        "record",
    )


def recover_truncated_files(files: DataFrame) -> DataFrame:
    """Return the complete, typed records that precede the truncation point of a visitors file.

    The transform quarantines the entire file because its list is incomplete. The records it does
    contain are still valid, and are returned with their ``file_path`` and 1-based ``position``.
    """
    malformed_files = (
        filter_snapshot_files(files, VISITORS)
        .withColumn("split", split_objects(col("body"), lit(True)))
        .filter(col("split.status") == STATUS_MALFORMED)
    )
    json_records = posexplode("split.objects").alias("index", "text")
    projection = FieldProjection(FIELDS_BY_ENTITY[VISITORS])
    return (
        malformed_files.select("file_path", "media_id", "snapshot_ts", json_records)
        .withColumn(
            "record", parse_document(quote_fractions("text"), projection.object_type)
        )
        .select(
            "file_path",
            (col("index") + 1).alias("position"),
            "media_id",
            "snapshot_ts",
            *projection.typed(col("record")),
        )
    )


def _null_count(fields: Column) -> Column:
    return size(F.filter(map_values(fields), isnull))


def _read_compacted_lines(spark: SparkSession, compacted_dir: str) -> DataFrame:
    if not folders.list_children(spark, f"{compacted_dir}/records", "entity=*"):
        return create_empty_df(spark, _COMPACTED_LINES_SCHEMA)
    return spark.read.schema(_COMPACTED_LINES_SCHEMA).text(f"{compacted_dir}/records")
