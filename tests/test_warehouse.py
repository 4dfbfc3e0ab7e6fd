"""Test loading data into catalog tables and databases. All credentials are fake."""

from __future__ import annotations

import math
import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.schemas import STAR_TABLES
from playledger.warehouse.database import DatabaseConfig, publish, publish_star
from tests.support import at, create_df, collect_rows

STAGING_SOURCES = dict(
    zip(
        [t.name for t in STAR_TABLES],
        ["staged_media", "staged_visitors", "staged_facts"],
    )
)


def row(key: str | None, plays: int | None = 1, **overrides) -> dict:
    """Build a staging row compatible with all three star schema tables."""
    values = {
        "play_count": plays,
        "load_count": 50,
        "date": at().date(),
        "ingested_at": at(),
    }
    return {"media_id": key, "visitor_id": key} | values | overrides


def make_star_schema_dfs(spark, *rows) -> dict:
    return {
        table: create_df(spark, source, rows)
        for table, source in STAGING_SOURCES.items()
    }


@pytest.fixture
def database(spark) -> DatabaseConfig:
    """Return a config for an isolated schema in the session's in-process database."""
    return DatabaseConfig(
        DatabaseConfig.from_session(spark).url,
        schema=f"s{uuid.uuid4().hex}",
        ssl_mode=None,
    )


def test_republishing_overwrites_existing_rows(spark, database):
    publish_star(database, make_star_schema_dfs(spark, row("old")))
    rows = [row("a" * 999, 2**31 - 1, play_rate=math.nan)] * 2 + [row(None, None)]
    totals_df = publish_star(database, make_star_schema_dfs(spark, *rows))
    assert collect_rows(totals_df) == [
        (table.name, 3, 2**32 - 2, 150, 1) for table in STAR_TABLES
    ]

    reader = spark.read.format("jdbc").options(**database.options())
    stored_rows = collect_rows(
        reader.load(dbtable=database.name("dim_media")), "media_id", "play_rate"
    )
    assert stored_rows == [(None, None), ("a" * 999, None), ("a" * 999, None)]


def test_publish_preserves_existing_table_schema(spark, database):
    df = create_df(spark, "play_count int, load_count int, extra int", [(1, 2, 3)])
    publish(database, "counts", df)
    publish(database, "counts", df.drop("extra"))
    reader = spark.read.format("jdbc").options(**database.options())
    assert collect_rows(reader.load(dbtable=database.name("counts"))) == [(1, 2, None)]


def test_database_config_requires_ssl_and_hides_credentials():
    config = DatabaseConfig(
        "jdbc:postgresql://db.example/x?key=made-up", "loader", "made-up"
    )
    assert (
        config.options().items()
        >= {"sslmode": "require", "connectTimeout": "30"}.items()
    )
    assert "made-up" not in repr(config)
    with pytest.raises(ValueError, match="password"):
        DatabaseConfig("jdbc:postgresql://db.example/x", "loader")
