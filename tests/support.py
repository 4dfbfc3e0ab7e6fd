"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import NoReturn

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.schemas import INPUT_TABLES


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


def interrupt(*args: object, **kwargs: object) -> NoReturn:
    """Raise :class:`Interrupted`. Patch a job step with this to abort the job at that step."""
    raise Interrupted


def at(day: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 4 March 2024, 00:00 UTC."""
    return datetime(2024, 3, 4, tzinfo=timezone.utc) + timedelta(days=day, **offset)


def day(offset_days: int = 0) -> date:
    """Return the date part of :func:`at` for the given day offset."""
    return at(offset_days).date()


def create_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema=arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, selecting only ``columns`` if given."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_documents(root: Path, documents: Mapping[str, object]) -> str:
    """Write each document to its path under ``root``, serializing non-string values as JSON."""
    for relative_path, content in documents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(root)


def get_file_mtimes(root: Path | str) -> dict[str, int]:
    """Return the modification time of every file under ``root``, keyed by relative path."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def make_visitors_page(size: int) -> str:
    """Build the JSON body of a visitors page in which visitor ``v<n>`` has ``n`` plays."""
    return json.dumps([{"visitor_key": f"v{n}", "play_count": n} for n in range(size)])


def make_api_response(
    media_id: str, endpoint: str, body: str | None, **overrides: object
) -> dict:
    """Build a recorded API response. Defaults to page 1, attempt 1, status 200, run time ``at()``."""
    request = {"media_id": media_id, "run_ts": at(), "endpoint": endpoint, "page": 1}
    return request | {"attempt": 1, "status": 200, "body": body} | overrides


def record(
    record_id: int, visitor_key: str | None, day: float = 0, **overrides: object
) -> dict:
    """Build a visitor record. Defaults to video ``m`` and ``landed_at`` equal to ``snapshot_ts``."""
    defaults = {"media_id": "m", "snapshot_ts": at(day), "landed_at": at(day)}
    return {"record_id": record_id, "visitor_key": visitor_key} | defaults | overrides


def make_stats_snapshot(
    day: float = 0, plays: int | None = None, **overrides: object
) -> dict:
    """Build a stats snapshot. Defaults to video ``m`` and ``landed_at`` equal to ``snapshot_ts``."""
    defaults = {"media_id": "m", "snapshot_ts": at(day), "landed_at": at(day)}
    return defaults | {"play_count": plays} | overrides


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary.
    """
    ignored_columns = {"ingested_at", "engagement_id", "record"} - set(
        expected.column_names
    )
    actual = actual_df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [
            (type(value).__name__, value)
            for value in (*non_float_values, *map(str, row))
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
