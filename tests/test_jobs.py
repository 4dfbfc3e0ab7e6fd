"""Tests for the ingest, transform and daily jobs on small datasets. All payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from playledger.plans.decode import decode
from playledger.sources.tables import read_table
from playledger.star import queries as star
from tests.support import (
    at,
    create_df,
    collect_rows,
    write_documents,
)

CREATED_AT = "2023-12-30T23:30:00-05:00"
VISITOR = {
    "visitor_key": "v1",
    "created_at": CREATED_AT,
    "agent": {"family": "Lark", "mobile": True},
}
DOCUMENTS = {
    "media/ma/20240101_060000.json": {
        "load_count": 100,
        "play_count": 40,
        "engagement": 0.5,
    },
    "media/ma/20240102_060000.json": {
        "load_count": 120,
        "hours_watched": 3,
        "media_id": "decoy",
    },
    "media/ma/20240103_060000.json": '{"load_count": 1',
    "media/007/20240102_060000.json": {
        "load_count": 2**32,
        "play_count": "7",
        "visitors": 12.7,
    },
    "media/unlisted/20240102_060000.json": {},
    "media/ma/notes.txt": "not a snapshot",
    "visitors/ma/20240101_060000.json": [
        VISITOR | {"ip": "192.0.2.1", "country": "US", "load_count": 3, "play_count": 1}
    ],
    "visitors/ma/20240102_060000.json": [
        VISITOR
        | {"ip": "192.0.2.9", "country": "CA", "load_count": 5, "play_count": 2},
        {"visitor_key": "v2", "created_at": "junk", "load_count": 1, "agent": "none"},
        {"load_count": 1, "play_count": 0},
        {"load_count": 1, "play_count": 0},
    ],
    "visitors/007/20240102_060000.json": [],
}


@pytest.fixture
def raw(tmp_path) -> str:
    return write_documents(tmp_path / "raw", DOCUMENTS)


@pytest.fixture
def media_list(spark):
    return create_df(
        spark, "media_list", [("ma",), ("ma",), ("007",), ("new",), ("",), (None,)]
    )


@pytest.mark.parametrize("query", [star.fact_engagement])
def test_table_query_overwrites_output_with_single_ingestion_timestamp(
    spark, awkward_dir, tmp_path, query
):
    first_run = collect_rows(query(spark, awkward_dir, str(tmp_path)), "ingested_at")
    query(spark, awkward_dir, str(tmp_path))
    second_run = collect_rows(
        spark.read.parquet(str(tmp_path / "fact_engagement")), "ingested_at"
    )
    assert (
        len(second_run) == len(first_run)
        and len(set(second_run)) == 1
        and second_run[0] > first_run[0]
    )
