"""Check the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest

from playledger.registry import get_all_queries
from playledger.schemas import VISITOR_FIELDS, VISITORS
from playledger.sources import snapshots
from playledger.sources.tables import read_table
from playledger.star import tables
from tests.support import at, get_physical_plan

QUERIES = get_all_queries()
REPORT_QUERY_NAMES = [
    name for name in QUERIES if re.search("reports|quality", QUERIES[name].__module__)
]


@pytest.fixture
def session(shuffling):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return shuffling


@pytest.fixture
def raw_records(session, sample_dir):
    files_df = snapshots.filter_snapshot_files(
        read_table(session, sample_dir, "raw_files"), VISITORS
    )
    return snapshots.read_records(files_df, snapshots.FieldProjection(VISITOR_FIELDS))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_engagement_fact_parses_json_once_without_shuffle_or_python_udf(raw_records):
    plan = get_physical_plan(tables.build_engagement_fact(raw_records, at()))
    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_visitor_dimension_applies_window_group_limit_before_single_shuffle(
    raw_records,
):
    plan = get_physical_plan(tables.build_visitor_dimension(raw_records, at()))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_incomplete_runs_prunes_snapshot_body_column(session, sample_dir):
    plan = get_physical_plan(QUERIES["incomplete_runs"](session, sample_dir))
    assert "ReadSchema: struct<file_path:string>" in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("snapshot_change_feed", 1), ("fact_latest_snapshot", 1), ("paging_repeats", 2)],
)
def test_records_are_neither_broadcast_nor_scanned_to_count_keys(
    spark, sample_dir, name, scans
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    lines = [
        line for line in plan.splitlines() if not re.search("- (Project|Filter) ", line)
    ]
    is_scan = re.compile("FileScan.*(record_id|visitor_key)").search
    scan_parents = [parent for parent, line in pairwise(lines) if is_scan(line)]
    assert len(scan_parents) == scans
    assert not any("BroadcastExchange" in parent for parent in scan_parents)


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_and_checks_have_no_cross_join_global_window_or_python_udf(
    spark, data_root, name
):
    plan = get_physical_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
