"""End-to-end query tests on data skewed enough to split hot keys. The skewed rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from playledger.equivalents import get_sql_equivalent
from playledger.operators.skew import ROWS_PER_SPLIT
from playledger.star import queries
from tests import awkward_data
from tests.support import assert_same_rows, record, run_sql


@pytest.fixture(scope="module")
def hot_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write skewed data: a large snapshot, a long visitor history and a heavily duplicated record."""
    num_rows = ROWS_PER_SPLIT + 1_000
    large_snapshot = [record(n, f"v{n}", media_id="long list") for n in range(num_rows)]
    long_history = [
        record(-n, "regular", n / 4_000, country=f"c{n // 70 % 3}", play_count=n // 9)
        for n in range(1, num_rows)
    ]
    stats = pq.read_table(f"{sample_dir}/media_records.parquet").to_pylist()
    stats_by_timestamp = {row["snapshot_ts"]: row | {"media_id": "m"} for row in stats}
    tables = {
        "visitor_records": large_snapshot + long_history + long_history[:1] * num_rows,
        "media_records": list(stats_by_timestamp.values()),
    }
    return awkward_data.write(tables, tmp_path_factory.mktemp("hot"))


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_latest_snapshot,
        queries.fact_with_stats_as_of,
        queries.visitor_profile_history,
        queries.snapshot_change_feed,
    ],
    ids=lambda query: query.__name__,
)
def test_splitting_hot_keys_preserves_results(shuffling, hot_dir, query):
    assert_same_rows(
        query(shuffling, hot_dir), run_sql(get_sql_equivalent(query), hot_dir)
    )
