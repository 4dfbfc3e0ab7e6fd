"""End-to-end CLI tests, from recorded API responses to report output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from playledger import cli
from playledger.registry import get_all_queries
from playledger.schemas import INPUT_TABLES
from tests import awkward_data
from tests.support import (
    make_api_response,
    create_arrow_table,
    at,
    make_visitors_page,
    record,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda command: cli.main(command.split())


def test_daily_runs_append_to_fact_and_load_full_table(run, tmp_path, capsys):
    bodies = {"media": "{}", "visitors": make_visitors_page(7)}
    responses = [
        make_api_response("m", *item, run_ts=at(day))
        for day in (0, 1)
        for item in bodies.items()
    ]
    pq.write_table(
        create_arrow_table(responses, INPUT_TABLES["api_responses"]),
        tmp_path / "answers",
    )
    daily_command = f"""
        daily --media-id m --replay {tmp_path}/answers --raw {tmp_path}/raw --star {tmp_path}/star
        --schema appended --location {tmp_path}/tables --cache {tmp_path}/cache --append
    """
    assert run(f"{daily_command} --run-time 2024-03-04T00:00:00Z") == 0
    first_run_files = set(tmp_path.glob("star/fact_engagement/*.parquet"))
    assert run(f"{daily_command} --run-time 2024-03-05T00:00:00Z") == 0
    assert first_run_files and first_run_files < set(
        tmp_path.glob("star/fact_engagement/*.parquet")
    )
    assert "|fact_engagement|14 " in capsys.readouterr().out


def test_lead_export_excludes_erased_visitors(run, tmp_path):
    # Both visitors and their emails are synthetic.
    records = [
        record(0, key, visitor_email=f"{key}@example.org") for key in ("stays", "goes")
    ]
    awkward_data.write(
        {"visitor_records": records, "erasure_requests": [(1, "goes")]}, tmp_path
    )
    assert run(f"erase --data {tmp_path} --output {tmp_path}/clean") == 0
    assert run(f"leads --data {tmp_path}/clean --output {tmp_path}/leads") == 0
    exported_csv = "".join(path.read_text() for path in tmp_path.glob("leads/*.csv"))
    assert "stays@example.org" in exported_csv and "goes" not in exported_csv


def test_live_ingest_requires_api_token(run, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="2"):
        run(f"ingest --raw {tmp_path} --media-id m --service-url https://stats.example")
    assert f"missing settings: {cli.TOKEN_ENV_VAR}" in capsys.readouterr().err


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries()) and all(descriptions.values())
