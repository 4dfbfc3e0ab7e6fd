"""Tests for lossless WARC round trips and corruption handling. The corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import tracemalloc
from itertools import accumulate, repeat
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, col, lit

from playledger.llm.warc import read_archives, resolve_revisits, write_archives
from playledger.llm.warc_format import (
    GZIP_MAGIC,
    format_record,
    compress_gzip_member,
    label,
    read_records,
)
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import create_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(payload: bytes, **fields: str) -> bytes:
    default_fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http",
        "WARC-Payload-Digest": label(hashlib.sha1(payload).digest()),
    }
    return format_record(default_fields | fields, b"HTTP/1.1 200 OK\r\n\r\n" + payload)


def test_content_length_delimits_records_regardless_of_payload():
    payloads = [
        b"",
        b"\r\n\r\n" + record(b"inner"),
        Random(1).randbytes(300_000),
        b"\0" * 10**7,
    ]
    members = [compress_gzip_member(record(payload)) for payload in payloads]
    records = list(read_records(b"".join(members)))
    assert [rec.payload for rec in records] == payloads
    assert [rec.offset for rec in records] == [
        len(b"".join(members[:n])) for n in range(4)
    ]


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest:SHA-256:{digest}\r\nNote: a\r\n\tb\r\ncontent-length: 3"
    [parsed] = read_records(gzip.compress(header.encode() + b"\r\n\r\nabc\r\n\r\n"))
    assert (parsed.problem, parsed.payload, parsed.fields["note"]) == (
        None,
        b"abc",
        "a b",
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            compress_gzip_member(record(b"right").replace(b"right", b"wrong")),
            "block-digest",
        ),
        (
            compress_gzip_member(
                record(b"x", **{"WARC-Payload-Digest": label(bytes(20))})
            ),
            "payload-digest",
        ),
        (
            compress_gzip_member(record(b"x", **{"WARC-Payload-Digest": "none:1"})),
            "unreadable digest",
        ),
        (
            compress_gzip_member(record(b"x").replace(b"Length: 20", b"Length: 19")),
            "does not end",
        ),
        (
            compress_gzip_member(record(b"x").replace(b"Length: 20", b"Length: 99")),
            "does not end",
        ),
        (
            compress_gzip_member(record(b"x").replace(b"Length: 20", b"Length: -1")),
            "missing",
        ),
        (compress_gzip_member(record(b"x")[:40]), "header"),
        (compress_gzip_member(b"plain text"), "not a WARC"),
        (compress_gzip_member(record(b"x"))[:-8] + bytes(8), "data check"),
        (b"junk\x1f\x8b\x08\xff junk", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_and_reads_adjacent_records(damaged, problem):
    first, corrupt, last = read_records(
        compress_gzip_member(record(b"a"))
        + damaged
        + compress_gzip_member(record(b"b"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"a", None, b"b")
    assert problem in corrupt.problem


def test_detects_truncation_at_any_offset_within_member():
    member = compress_gzip_member(record(b"payload"))
    for size in range(1, len(member)):
        intact, truncated = read_records(member + member[:size])
        assert truncated.problem and not intact.problem


@pytest.mark.parametrize("size", [1, 2, 7, 8_191])
def test_parsing_is_independent_of_chunk_boundaries(size):
    member = compress_gzip_member(record(b"a"))
    archive = (
        b"".join(member + bytes(gap) for gap in (0, *range(8_190, 8_198))) + member[:-1]
    )
    records = list(
        read_records(
            archive[offset : offset + size] for offset in range(0, len(archive), size)
        )
    )
    assert records == list(read_records(archive))
    assert [rec.payload for rec in records].count(b"a") == 9


def test_peak_memory_does_not_grow_with_archive_size():
    member = compress_gzip_member(record(Random(2).randbytes(100_000)))
    tracemalloc.start()
    valid_count = sum(not rec.problem for rec in read_records(repeat(member, 500)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert valid_count == 500 and peak_bytes < 20 * len(member)


@pytest.mark.parametrize("split_bytes", [100, 2**27])
def test_streams_archives_intact_when_payload_contains_gzip_magic(
    shuffling, tmp_path, split_bytes
):
    shuffling.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    shuffling.conf.set("spark.sql.files.minPartitionNum", 1)
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    payloads = [
        b"\x1f" + GZIP_MAGIC * 3,
        compress_gzip_member(record(b"inner")),
        b"\x1f\x8b\n" * 10**5,
    ]
    members = [gzip.compress(record(payload), compresslevel=0) for payload in payloads]
    for name in ("a", "b %c"):
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    expected = list(zip(accumulate(map(len, members), initial=0), payloads))
    actual = collect_rows(read_archives(shuffling, str(tmp_path)), "offset", "payload")
    assert sorted(actual) == sorted(expected * 2)


def test_reports_trailing_partial_gzip_header_as_corrupt(spark, tmp_path):
    for size in (1, 2, 3):
        (tmp_path / f"{size}.warc.gz").write_bytes(
            compress_gzip_member(record(b"a")) + GZIP_MAGIC[:size]
        )
    records_df = read_archives(spark, str(tmp_path), strict=False)
    actual = collect_rows(records_df.select("payload", col("problem").isNotNull()))
    assert actual == [(None, True)] * 3 + [(b"a", False)] * 3


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        (compress_gzip_member(record(b"a")) * 2)[:-3]
    )
    with pytest.raises(Exception, match="cut.warc.gz, byte"):
        read_archives(spark, str(tmp_path)).collect()
    actual = collect_rows(
        read_archives(spark, str(tmp_path), strict=False), "payload", "problem"
    )
    assert actual == [(None, "the archive ends within a member"), (b"a", None)]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(shuffling, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    rows = [
        (None, None, large_html),
        (1, "http://a/é \r\nX: y", large_html),
        *[(9, "u", large_html)] * 2,
    ]
    rows += [(2, "u", small_html), (3, "u", small_html), (4, "", None), (5, "u", "")]
    rows.append((6, "u", "\0\n" * 2**23))
    pages_df = create_df(shuffling, PAGES_SCHEMA, rows).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )
    write_archives(pages_df, f"{tmp_path}/out", records_per_archive=2)

    records_df = resolve_revisits(read_archives(shuffling, f"{tmp_path}/out"))
    expected_df = pages_df.select("page_id", coalesce("html", lit("")).cast("binary"))
    assert collect_rows(records_df, "page_id", "payload") == collect_rows(expected_df)
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_rows(revisits_df, "page_id", "original_page_id", "url") == [
        (None, 9, "about:blank"),
        (1, 9, "http://a/%C3%A9%20%0D%0AX:%20y"),
    ]
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    record_counts = [content.count(b"WARC/1.1\r\n") for content in contents]
    assert sum(record_counts) == len(rows) and max(record_counts) == 2


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    pages_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "'<p>' AS html"
    )
    write_archives(pages_df.mapInArrow(fail_once, pages_df.schema), f"{tmp_path}/out")
    assert collect_rows(
        read_archives(spark, f"{tmp_path}/out"), "page_id"
    ) == collect_rows(pages_df, "page_id")


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert collect_rows(read_archives(spark, f"{tmp_path}/out")) == []
    with pytest.raises(Exception, match="exists"):
        write_archives(create_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
