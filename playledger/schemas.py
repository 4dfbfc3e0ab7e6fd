"""Schemas for the API payloads, input tables and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MEDIA = "media"
VISITORS = "visitors"

# The fields of the two API payloads and their decoded types.
MEDIA_FIELDS = {
    "load_count": "bigint",
    "play_count": "bigint",
    "play_rate": "double",
    "hours_watched": "double",
    "engagement": "double",
    "visitors": "bigint",
}
VISITOR_FIELDS = {
    "visitor_key": "string",
    "ip": "string",
    "country": "string",
    "created_at": "string",
    "last_active_at": "string",
    "load_count": "bigint",
    "play_count": "bigint",
    "browser": "string",
    "browser_version": "string",
    "platform": "string",
    "is_mobile": "boolean",
    "visitor_name": "string",
    "visitor_email": "string",
}

_FILES_SCHEMA = "file_path string, landed_at timestamp, body string"
_SNAPSHOT_METADATA_SCHEMA = (
    "media_id string, snapshot_ts timestamp, landed_at timestamp"
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


INPUT_TABLES = {
    "media_list": "media_id string",
    "api_responses": (
        "media_id string, run_ts timestamp, endpoint string, page int, attempt int, "
        "status int, elapsed_ms int, body string"
    ),
    "raw_files": _FILES_SCHEMA,
    "relanded_files": _FILES_SCHEMA,
    "run_state": "media_id string, body string",
    "erasure_requests": (
        "request_id bigint, visitor_key string, visitor_email string, requested_at timestamp"
    ),
    "media_records": f"{_SNAPSHOT_METADATA_SCHEMA}, {to_ddl(MEDIA_FIELDS)}",
    "visitor_records": f"record_id bigint, {_SNAPSHOT_METADATA_SCHEMA}, {to_ddl(VISITOR_FIELDS)}",
    "staged_media": (
        "media_id string, play_count int, play_rate double, total_watch_time double, "
        "avg_engagement_rate double, visitor_count int, load_count int, ingested_at timestamp"
    ),
    "staged_visitors": (
        "visitor_id string, ip_address string, country string, first_seen_at string, "
        "last_active_at string, play_count int, load_count int, browser string, "
        "browser_version string, platform string, is_mobile boolean, visitor_name string, "
        "visitor_email string, ingested_at timestamp"
    ),
    "staged_facts": (
        "media_id string, visitor_id string, date date, play_count int, load_count int, "
        "ingested_at timestamp, engagement_id bigint, last_active_at string"
    ),
}


@dataclass(frozen=True)
class StarTable:
    """The warehouse definition of a star schema table."""

    name: str
    key: str | None
    columns: Mapping[str, str]

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        return {
            name: int(data_type.removeprefix("varchar(").removesuffix(")"))
            for name, data_type in self.columns.items()
            if data_type.startswith("varchar(")
        }


# The warehouse's column names, order and varchar lengths. Dates and times are stored as strings.
DIM_MEDIA = StarTable(
    "dim_media",
    key="media_id",
    columns={
        "media_id": "varchar(50)",
        "play_count": "int",
        "play_rate": "double",
        "total_watch_time": "double",
        "avg_engagement_rate": "double",
        "visitor_count": "int",
        "load_count": "int",
        "ingested_at": "varchar(50)",
    },
)
DIM_VISITOR = StarTable(
    "dim_visitor",
    key="visitor_id",
    columns={
        "visitor_id": "varchar(200)",
        "first_seen_at": "varchar(50)",
        "last_active_at": "varchar(50)",
        "load_count": "int",
        "play_count": "int",
        "browser": "varchar(100)",
        "browser_version": "varchar(50)",
        "platform": "varchar(100)",
        "is_mobile": "boolean",
        "visitor_name": "varchar(200)",
        "visitor_email": "varchar(200)",
        "ingested_at": "varchar(50)",
    },
)
FACT_ENGAGEMENT = StarTable(
    "fact_engagement",
    key=None,
    columns={
        "media_id": "varchar(50)",
        "visitor_id": "varchar(200)",
        "date": "varchar(50)",
        "load_count": "int",
        "play_count": "int",
        "last_active_at": "varchar(50)",
        "ingested_at": "varchar(50)",
    },
)

# In load order: dimension tables before the fact table.
STAR_TABLES = (DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT)
