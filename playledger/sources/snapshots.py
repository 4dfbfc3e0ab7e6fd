"""Parse snapshot paths and payloads.

A snapshot's path is ``<entity>/<media id>/<yyyyMMdd_HHmmss>.json``. Only the path identifies its
video and timestamp. A ``media`` snapshot holds one object, and a ``visitors`` snapshot an array of
objects. Fields are read as strings and then converted, so a bad value nulls only that field.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    explode_outer,
    get_json_object,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from playledger.functions.columns import is_non_empty, let
from playledger.functions.documents import (
    is_well_formed,
    parse_document,
    parse_objects,
    quote_fractions,
)
from playledger.functions.numbers import parse_counter, parse_double
from playledger.functions.times import STAMP_FORMAT, parse_stamp, utc_day
from playledger.schemas import MEDIA, MEDIA_FIELDS, VISITOR_FIELDS, VISITORS

STATUS_OK = "ok"
STATUS_STRAY = "stray"
STATUS_MALFORMED = "malformed"
STATUS_WRONG_SHAPE = "wrong_shape"

FIELDS_BY_ENTITY = {MEDIA: MEDIA_FIELDS, VISITORS: VISITOR_FIELDS}
ALL_FIELDS = {**MEDIA_FIELDS, **VISITOR_FIELDS}

_SNAPSHOT_PATH_PATTERN = (
    rf"\A({MEDIA}|{VISITORS})/([^/]+)/[0-9]{{8}}_[0-9]{{6}}\.json\z"
)

_TYPE_CONVERTERS = {
    "string": lambda text: text,
    "bigint": parse_counter,
    "double": parse_double,
    "boolean": lambda text: when(text.isin("true", "false"), text == "true"),
}


@dataclass(frozen=True)
class FieldProjection:
    """The fields to read from a payload object. The parser skips all others.

    Each field is read from the top-level key of the same name, unless ``paths`` maps it to a
    dotted path, as in ``{"browser": "user_agent.browser"}``.
    """

    names: Collection[str]
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = [
            name for name in (*self.names, *self.paths) if name not in ALL_FIELDS
        ]
        if unknown:
            raise ValueError(f"unknown payload fields: {', '.join(unknown)}")

    @property
    def object_type(self) -> str:
        """The DDL struct type used for parsing, with each needed top-level field as a string."""
        root_fields = dict.fromkeys(self._place(name)[0] for name in self.names)
        return f"struct<{', '.join(f'`{name}`: string' for name in root_fields)}>"

    def typed(self, record: Column) -> list[Column]:
        """Extract the fields from a ``record`` of :attr:`object_type` as typed columns."""

        def extract_field(name: str) -> Column:
            root_field, subpath = self._place(name)
            return (
                get_json_object(record[root_field], f"$.{subpath}")
                if subpath
                else record[root_field]
            )

        return [
            _TYPE_CONVERTERS[ALL_FIELDS[name]](extract_field(name)).alias(name)
            for name in self.names
        ]

    def _place(self, name: str) -> tuple[str, str]:
        root_field, _, subpath = self.paths.get(name, name).partition(".")
        return root_field, subpath


def get_tracked_ids(media_list_df: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty ids in the manually maintained list, untrimmed."""
    return media_list_df.select("media_id").filter(is_non_empty("media_id")).distinct()


def with_path_columns(files_df: DataFrame) -> DataFrame:
    """Add ``entity``, ``media_id`` and ``snapshot_ts`` (null if invalid) from ``file_path``."""
    timestamp_str = substring(
        substring_index("file_path", "/", -1), 1, len(STAMP_FORMAT)
    )
    return files_df.withColumns(
        {
            "entity": regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, 1),
            "media_id": regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, 2),
            "snapshot_ts": when(
                col("file_path").rlike(_SNAPSHOT_PATH_PATTERN),
                parse_stamp(timestamp_str),
            ),
        }
    )


def filter_snapshot_files(files_df: DataFrame, entity: str | None = None) -> DataFrame:
    """Keep files with a valid snapshot path, optionally for one entity, and add path columns."""
    if entity:
        files_df = files_df.filter(col("file_path").startswith(f"{entity}/"))
    return with_path_columns(files_df).filter(col("snapshot_ts").isNotNull())


def filter_tracked_media(
    snapshots_df: DataFrame, media_list_df: DataFrame
) -> DataFrame:
    """Keep the snapshots whose ``media_id`` is in the media list.

    Skew on popular videos comes from snapshot size rather than count. The list is not deduplicated,
    which leaves a plain shuffle on both sides of the join that adaptive execution splits by size.
    """
    return snapshots_df.join(media_list_df.select("media_id"), "media_id", "left_semi")


def last_snapshot_day(df: DataFrame) -> Column:
    """Return the UTC date of the latest ``snapshot_ts`` as a scalar subquery."""
    return df.select(utc_day(F.max("snapshot_ts"))).scalar()


def parse_payload_objects(object_type: str, body: Column | None = None) -> Column:
    """Parse a snapshot into an array of objects, or null if it lacks its entity's JSON structure.

    Defaults to parsing the ``body`` column, preserving the original text of every number.
    """
    body = quote_fractions("body") if body is None else body
    media_objects = let(
        parse_document(body, object_type), lambda obj: when(obj.isNotNull(), array(obj))
    )
    return when(col("entity") == MEDIA, media_objects).otherwise(
        parse_objects(body, object_type)
    )


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add path columns and a ``status`` to every file, and a ``record_count`` to valid ones."""
    is_snapshot = col("snapshot_ts").isNotNull()
    objects = when(
        is_snapshot, parse_payload_objects(FieldProjection([]).object_type, col("body"))
    )
    return (
        with_path_columns(files_df)
        .withColumn("record_count", array_size(objects).cast("bigint"))
        .withColumn(
            "status",
            when(is_snapshot, _snapshot_status("record_count")).otherwise(STATUS_STRAY),
        )
    )


def decode(snapshots_df: DataFrame, projection: FieldProjection) -> DataFrame:
    """Parse each snapshot once into a flat table of its records and parse status.

    Each record becomes a row with ``is_record`` true and the typed fields of ``projection``. A
    snapshot with no records yields one placeholder row, keeping ``body`` unless ``status`` is ok.
    """
    metadata_cols = ["file_path", "entity", "media_id", "snapshot_ts", "landed_at"]
    objects = col("objects")
    return (
        snapshots_df.withColumn(
            "objects", parse_payload_objects(projection.object_type)
        )
        .select(
            *metadata_cols,
            "objects",
            _snapshot_status("objects").alias("status"),
            when(objects.isNull(), col("body")).alias("body"),
        )
        .select(
            *metadata_cols, "status", "body", explode_outer(objects).alias("record")
        )
        .select(
            *metadata_cols,
            "status",
            "body",
            col("record").isNotNull().alias("is_record"),
            *projection.typed(col("record")),
        )
    )


def select_decoded_records(decoded_df: DataFrame, entity: str) -> DataFrame:
    """Select one entity's records from the output of :func:`decode`."""
    field_names = [
        name for name in FIELDS_BY_ENTITY[entity] if name in decoded_df.columns
    ]
    records_df = decoded_df.filter(col("is_record") & (col("entity") == entity))
    return records_df.select("media_id", "snapshot_ts", "landed_at", *field_names)


def unreadable(classified_df: DataFrame) -> DataFrame:
    """Return the path, status and body of the snapshots to quarantine."""
    is_rejected = col("status").isin(STATUS_MALFORMED, STATUS_WRONG_SHAPE)
    return classified_df.filter(is_rejected).select("file_path", "status", "body")


def read_records(snapshots_df: DataFrame, projection: FieldProjection) -> DataFrame:
    """Parse typed records from one entity's snapshots, skipping unreadable snapshots."""
    record = explode(parse_payload_objects(projection.object_type)).alias("record")
    return snapshots_df.select("media_id", "snapshot_ts", record).select(
        "media_id", "snapshot_ts", *projection.typed(col("record"))
    )


def _snapshot_status(parsed_col: str) -> Column:
    """Derive the status from a column that is null on parse failure. Only failures are reparsed."""
    return (
        when(col(parsed_col).isNotNull(), STATUS_OK)
        .when(is_well_formed("body"), STATUS_WRONG_SHAPE)
        .otherwise(STATUS_MALFORMED)
    )
