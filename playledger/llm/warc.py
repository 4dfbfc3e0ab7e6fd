"""Read and write web pages as compressed WARC archives.

Reads and writes both use Spark's built-in file sources, so they work on any file system Spark
supports, and failed or re-executed tasks leave no partial or duplicate archives.
"""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
)

from playledger.llm import warc_format
from playledger.operators.skew import spread_join
from playledger.sources import folders
from playledger.sources.tasks import Record, flat_map, map_partitions
from playledger.sources.workspace import stage

MIN_REVISIT_BYTES = 1_000
RECORDS_PER_ARCHIVE = 10_000
SUFFIX = ".warc.gz"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = """
    archive string, offset bigint, record_id string, record_type string, refers_to string,
    page_id bigint, url string, date string, http_head string, payload binary,
    payload_digest string, problem string
"""

# These options make Spark's text reader stream an archive's raw bytes in one task, split at every
# possible gzip member start. Hadoop's passthrough codec overrides the gzip codec the suffix implies.
_RAW_READ_OPTIONS = {
    "pathGlobFilter": f"*{SUFFIX}",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": SUFFIX,
    # The same setting, under the key used by Spark's bundled (shaded) Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": SUFFIX,
    "lineSep": warc_format.GZIP_MAGIC.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id
    are written as responses and the rest as revisits. Null ids rank lowest, null html is written as
    an empty payload, a null url becomes ``about:blank``, and other columns are ignored. Pages are
    never split across records. Empty input produces a directory with no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    content_hash = when(
        length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", content_hash
    )
    originals = (
        rows.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    # Small pages never match. Give each a synthetic join key to avoid skew on the null key.
    rows = rows.withColumn(
        "content", coalesce("content", unhex(F.hex(xxhash64("page_id"))))
    )
    rows = spread_join(rows, stage(originals, "originals"), ["content"], "left")

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = flat_map(
        rows.drop("content"),
        partial(_encode_unterminated_member, date=date),
        "member binary",
    )
    # Spark has no binary writer, but its text writer emits arbitrary bytes with a separator after
    # each value. Members are encoded without their trailing zero byte; the separator restores it.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    folders.change_suffix(pages.sparkSession, output_dir, ".txt", SUFFIX)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives at ``path`` into one row per record, verifying digests.

    Each archive, regardless of size, streams through one task that decompresses one record at a
    time. Corrupt data fails the job if ``strict`` is set; otherwise it produces a row with the
    error in ``problem``, and the other records are still read. ``payload_digest`` is hex-encoded,
    and a revisit's ``payload`` is null until :func:`resolve_revisits` fills it.
    """
    chunks = spark.read.load(path, "text", **_RAW_READ_OPTIONS).select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )
    return map_partitions(
        chunks, partial(_parse_archives, strict=strict), _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, column: str = "payload") -> DataFrame:
    """Fill each revisit's ``column`` and ``original_page_id`` from the response it refers to.

    Both are null if the response is missing from ``records``. The input is scanned twice.
    """
    responses = (
        records.filter(col("record_type") == "response")
        .select(
            col("record_id").alias("refers_to"),
            col("page_id").alias("original_page_id"),
            column,
        )
        .dropDuplicates(["refers_to"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = spread_join(
        records.filter(is_revisit).drop(column), responses, ["refers_to"], "left"
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _encode_unterminated_member(page: Record, date: str) -> Iterator[Record]:
    payload = page["payload"]
    digest = warc_format.label(hashlib.sha1(payload).digest())
    is_revisit = page["original"] not in (None, page["page_id"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    member = warc_format.compress_gzip_member(warc_format.format_record(fields, block))
    # A gzip member ends with the high byte of its uncompressed size, which is nonzero from 16 MB
    # up. In that case, append an empty member (which readers skip) so the last byte is zero.
    yield {
        "member": (
            member + warc_format.compress_gzip_member(b"") if member[-1] else member
        )[:-1]
    }


def _parse_archives(pieces: Iterator[Record], strict: bool) -> Iterator[Record]:
    for (archive_path, size), file_chunks in groupby(
        pieces, itemgetter("file_path", "file_size")
    ):
        yield from _records(
            archive_path, _restore_separators(file_chunks, size), strict
        )


def _restore_separators(pieces: Iterable[Record], size: int) -> Iterator[bytes]:
    """Re-append the separator to each chunk, truncating at file ``size`` if the last had none."""
    for chunk in pieces:
        content = (chunk["value"] + warc_format.GZIP_MAGIC)[:size]
        size -= len(content)
        yield content


def _records(
    archive_path: str, chunks: Iterable[bytes], strict: bool
) -> Iterator[Record]:
    for offset, fields, http_head, payload, error in warc_format.read_records(chunks):
        if error and strict:
            raise warc_format.CorruptRecordError(
                f"{archive_path}, byte {offset}: {error}"
            )
        digest = fields.get("warc-payload-digest")
        page_id = fields.get("warc-page-id", "")
        yield {
            "archive": archive_path,
            "offset": offset,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "refers_to": fields.get("warc-refers-to"),
            "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "http_head": http_head.decode("latin-1") if http_head else None,
            "payload": None if fields.get("warc-type") == "revisit" else payload,
            "payload_digest": (
                warc_format.parse_digest(digest)[1].hex() if digest else None
            ),
            "problem": error,
        }
