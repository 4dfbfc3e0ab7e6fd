"""Test raw file ingestion, batch tables and working directories. All documents are synthetic."""

from __future__ import annotations

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from playledger.ingest import relanding, repacking
from playledger.sources import workspace
from playledger.sources.batches import BatchStore, MergeOnReadTable, last_write_wins
from playledger.sources.snapshots import (
    FieldProjection,
    decode,
    filter_snapshot_files,
    unreadable,
)
from tests.support import (
    at,
    create_df,
    collect_rows,
)

PARTS_SCHEMA = (
    "entity string, media_id string, snapshot_ts timestamp, part bigint, body string"
)


def raw_files(spark, bodies):
    return create_df(
        spark, "raw_files", [(path, at(), body) for path, body in bodies.items()]
    )


def test_compaction_preserves_records_verbatim(spark, tmp_path):
    records = [
        '{"n": 0.12345678901234567890123, "s": "7", "x": null}',
        '{"a": {"b": "}{"}}',
        "{}",
    ]
    bodies = {
        "visitors/m/20240304_000000.json": "[\n" + " ,\r\n".join(records) + "]",
        "media/m/20240304_000000.json": ' {"big": 123456789012345678901234567890}',
        "media/m/20240305_000000.json": '{"cut": ',
        "notes.txt": "{}",
    }
    assert repacking.compact(raw_files(spark, bodies), str(tmp_path)) == 2
    assert collect_rows(
        repacking.read_compacted(spark, str(tmp_path)).drop("file_path")
    ) == [
        (1, 1, 0, '{"big": 123456789012345678901234567890}'),
        (1, 3, 1, records[0]),
        (2, 1, 0, records[1]),
        (3, 0, 0, records[2]),
    ]


def test_recovery_returns_exactly_the_complete_records_before_truncation(spark):
    json_records = [
        json.dumps({"visitor_key": f'{n}"}}', "x": {}, "play_count": n})
        for n in (1, 2, 3)
    ]
    full_body = f"[{', '.join(json_records)}]"
    prefixes = {
        f"visitors/{end}/20240304_000000.json": full_body[:end]
        for end in range(len(full_body) + 1)
    }
    recovered_df = repacking.recover_truncated_files(raw_files(spark, prefixes))
    assert set(
        collect_rows(recovered_df, "file_path", "position", "visitor_key", "play_count")
    ) == {
        (path, n, f'{n}"}}', n)
        for path, body in prefixes.items()
        for n, json_record in enumerate(json_records, start=1)
        if json_record in body and body != full_body
    }


def test_recovery_stops_at_first_malformed_element(spark):
    first = '{"visitor_key": "a"}'
    second = '{"visitor_key": "b"}'
    bad_suffixes = [
        f"{second}[{second}",
        f",,{second}]",
        f"][{second}]",
        f", null, {second}",
        ', {"x": ' + "[" * 10**6,
    ]
    bodies = {
        f"visitors/{n}/20240304_000000.json": f"[{first}{suffix}"
        for n, suffix in enumerate(bad_suffixes)
    }
    bodies["visitors/headless/20240304_000000.json"] = f"{first}, {second}]"
    recovered = collect_rows(
        repacking.recover_truncated_files(raw_files(spark, bodies)),
        "media_id",
        "visitor_key",
    )
    assert recovered == [(str(n), "a") for n in range(len(bad_suffixes))]


def test_decode_does_not_round_or_reformat_numbers(spark):
    body = """[{"visitor_key": 1.10, "browser_version": 17.10, "play_count": 2.99999999999999999},
        {"visitor_key": 1.1, "browser_version": "\\": 1.10, ", "play_count": -1.9E+1}]"""
    files_df = filter_snapshot_files(
        raw_files(spark, {"visitors/m/20240304_000000.json": body})
    )
    fields = ["visitor_key", "browser_version", "play_count"]
    decoded = collect_rows(decode(files_df, FieldProjection(fields)), *fields)
    assert decoded == [("1.1", '": 1.10, ', -19), ("1.10", "17.10", 2)]


def test_reupload_upserts_only_accepted_files(spark, tmp_path):
    cases = {
        "unchanged": ("[{", "[{"),
        "unreadable": ("[{}]", "[{}, {"),
        "fills_gap": (None, "[]"),
        "repairs": ("[{}, null]", "[]"),
        "shorter": ("[{}, {}]", "[{}]"),
        "replaces": ("[{}]", '[{"a": 1}]'),
    }
    paths = {name: f"visitors/{name}/20240304_000000.json" for name in cases}
    old, new = (
        {paths[name]: bodies[n] for name, bodies in cases.items() if bodies[n]}
        for n in (0, 1)
    )
    actions_df = relanding.merge(
        raw_files(spark, old), raw_files(spark, new), f"{tmp_path}/merged"
    )
    assert dict(collect_rows(actions_df, "action", "file_path")) == paths
    merged = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/merged"), "file_path", "body")
    )
    assert merged == old | {
        paths[name]: cases[name][1] for name in relanding.ACCEPTED_OUTCOMES
    }


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchStore(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 1)
    table.write(spark.range(5, 9), 2)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert collect_rows(table.read()) == [(0, 1)]
    table.write(spark.range(7, 8), table.next_number())
    assert collect_rows(table.read()) == [(0, 1), (7, 2)]


def test_merge_on_read_table_is_consistent_across_compactions(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "k int, v int", last_write_wins("k"), rebase_every=2
    )
    for batch_id in range(5):
        table.write(
            create_df(spark, "k int, v int", [(batch_id % 3, batch_id)]), batch_id
        )
    assert collect_rows(table.read()) == [(0, 3), (1, 4), (2, 2)]
    assert collect_rows(table.read(before=3)) == [(0, 0), (1, 1), (2, 2)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_intermediate_results_are_written_to_shared_directory(spark):
    shared_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3).withColumn("noise", rand()))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(shared_dir) in path
        for path in workspace.stage(materialized_df, "noise").inputFiles()
    )


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
