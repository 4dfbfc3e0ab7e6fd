"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

MAX_HEADER_BYTES = 2**20
MAX_BLOCK_BYTES = 2**29
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 2**13
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class WarcRecord(NamedTuple):
    """A record parsed from the gzip member at ``offset``, with ``fields`` keyed by lowercase name.

    If the record is corrupt, ``problem`` holds the error message.
    """

    offset: int
    fields: Mapping[str, str]
    http_head: bytes | None = None
    payload: bytes | None = None
    problem: str | None = None


def compress_gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into one gzip member, with no timestamp so output is deterministic."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    digest = label(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def label(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a Base32 or hex ``algorithm:value`` digest into its algorithm and raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise CorruptRecordError("unreadable digest") from None


def read_records(archive: bytes | Iterable[bytes]) -> Iterator[WarcRecord]:
    """Yield records in order from an archive passed as bytes or as arbitrarily split chunks.

    Only one gzip member is held in memory at a time. A corrupt region yields one record with
    ``problem`` set, and reading resumes at the next member.
    """
    source = _ArchiveBuffer([archive] if isinstance(archive, bytes) else archive)
    in_corrupt_region = False
    while source.peek(0, 1):
        member = _GzipMemberReader(source)
        try:
            stream = io.BufferedReader(member)
            if stream.peek(1):
                yield _read_record(stream, source.offset)
            source.skip(member.size)
            in_corrupt_region = False
        except (CorruptRecordError, zlib.error) as error:
            if not in_corrupt_region or member.has_output:
                yield WarcRecord(source.offset, {}, problem=str(error))
            source.skip_to_next_member()
            in_corrupt_region = True


class _ArchiveBuffer:
    """Buffers archive bytes from ``offset`` onward, fetching chunks on demand."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._held = bytearray()
        self.offset = 0

    def peek(self, start: int, size: int) -> bytearray:
        while (
            len(self._held) < start + size
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return self._held[start : start + size]

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next_member(self) -> None:
        self.skip(1)
        while lookahead := self.peek(0, _INFLATE_CHUNK_BYTES + len(GZIP_MAGIC)):
            if GZIP_MAGIC in lookahead:
                self.skip(lookahead.index(GZIP_MAGIC))
                return
            self.skip(min(len(lookahead), _INFLATE_CHUNK_BYTES))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the start of an archive buffer."""

    def __init__(self, source: _ArchiveBuffer) -> None:
        self._window = source
        self._fed = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.has_output = False

    @property
    def size(self) -> int:
        """The member's compressed size, valid once it has been fully read."""
        return self._fed - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._window.peek(self._fed, _INFLATE_CHUNK_BYTES)
                self._fed += len(compressed)
            content = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or content or self._inflater.eof):
                raise CorruptRecordError("the archive ends within a member")
        buffer[: len(content)] = content
        self.has_output |= bool(content)
        return len(content)


def _read_record(stream: io.BufferedReader, offset: int) -> WarcRecord:
    fields = _read_fields(stream)
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > MAX_BLOCK_BYTES:
        raise CorruptRecordError("Content-Length is missing or too large")
    block = stream.read(int(length))
    # Request one extra byte to reach the end of the member, where zlib verifies the checksum.
    if stream.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")

    payload_start = 0
    if fields.get("content-type", "").lower().startswith("application/http"):
        header_end = _HTTP_HEAD_END.search(block)
        payload_start = header_end.end() if header_end else len(block)
    _verify_digest(fields, "warc-block-digest", block)
    has_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    _verify_digest(
        fields, "warc-payload-digest", block[payload_start:] if has_payload else None
    )
    return WarcRecord(offset, fields, block[:payload_start], block[payload_start:])


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    if not re.fullmatch(rb"WARC/1\.[01]\r\n", stream.readline(16)):
        raise CorruptRecordError("not a WARC record")
    fields = {}
    name = ""
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode("utf-8", "replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += f" {text.strip()}"
        elif ":" in text:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
        else:
            raise CorruptRecordError("the header is cut, malformed or too long")
    return fields


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes | None) -> None:
    if name in fields:
        algorithm, digest = parse_digest(fields[name])
        if content is not None and hashlib.new(algorithm, content).digest() != digest:
            raise CorruptRecordError(f"{name} does not match")
