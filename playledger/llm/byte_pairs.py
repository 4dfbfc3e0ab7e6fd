"""Byte-level BPE with tiktoken and a local rank file.

Each text's token IDs are packed into one ``binary`` value of little-endian unsigned 32-bit integers.
Training code memory-maps this format, and Spark can move it without processing individual IDs.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from playledger.llm.batches import map_texts
from playledger.session import require

RANK_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4
CHUNK_CHARS = 2**15

# Pre-tokens are encoded independently: contractions, words, numbers, symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No pre-token crosses from non-whitespace into whitespace, or from a letter into punctuation or a
# digit, and the pattern has no lookbehind. Splitting at these boundaries preserves all pre-tokens.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"\S(?=[ \t\n\r])|[A-Za-z\u4e00-\u9fa5](?=[!-@\u3001\u3002\uff0c])"
)


def default_rank_file() -> str:
    """Return the path of the 50,000-token vocabulary in ``TOKENIZER_DIR``."""
    require(TOKENIZER_DIR=os.environ.get("TOKENIZER_DIR"))
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def split_at_safe_boundaries(text: str, size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + size - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


class BytePairTokenizer:
    """Encode and decode columns row by row, without a shuffle.

    The rank file is read on the driver and serialized with the tasks, so executors need no local
    copy. Special token strings are encoded as ordinary text, and nulls are treated as empty. Long
    texts are encoded in chunks of about ``chunk_chars``, which does not change the token IDs. Each
    result depends only on its row's text, so document IDs, duplicates and other columns have no
    effect, and an empty table produces no rows.
    """

    def __init__(
        self, rank_file: str | None = None, chunk_chars: int = CHUNK_CHARS
    ) -> None:
        self._rank_lines = Path(rank_file or default_rank_file()).read_bytes()
        self._chunk_chars = chunk_chars

    def encode(self, text: Column) -> Column:
        """Encode each text as packed token IDs."""
        return map_texts(self._encode_all, text, "binary")

    def decode(self, token_ids: Column) -> Column:
        """Decode packed token IDs to raw bytes. A partial sequence may not be valid UTF-8."""
        return map_texts(self._decode_all, token_ids, "binary")

    def count(self, text: Column) -> Column:
        """Count the tokens in each text."""
        return map_texts(self._count_all, text, "bigint")

    def _encode_all(self, texts: pa.Array) -> list[bytes]:
        def pack_ids(ids: list[int]) -> bytes:
            return np.asarray(array("I", ids), "<u4").tobytes()

        return [b"".join(map(pack_ids, self._ids(text))) for text in texts.to_pylist()]

    def _count_all(self, texts: pa.Array) -> list[int]:
        return [sum(map(len, self._ids(text))) for text in texts.to_pylist()]

    def _decode_all(self, values: pa.Array) -> list[bytes]:
        def decode_chunks(ids: np.ndarray) -> Iterator[bytes]:
            for start in range(0, len(ids), self._chunk_chars):
                yield self._splitting.decode_bytes(
                    ids[start : start + self._chunk_chars].tolist()
                )

        return [
            b"".join(decode_chunks(np.frombuffer(ids or b"", "<u4")))
            for ids in values.to_pylist()
        ]

    def _ids(self, text: str | None) -> Iterator[list[int]]:
        for chunk in split_at_safe_boundaries(text or "", self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                yield self._splitting.encode_ordinary(chunk)
            else:
                # A very long pre-token overflows the stack in tiktoken's regex engine.
                matches = regex.finditer(PRETOKENIZE_PATTERN, chunk)
                yield from (
                    self._unsplitting.encode_ordinary(match[0]) for match in matches
                )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(PRETOKENIZE_PATTERN)

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
