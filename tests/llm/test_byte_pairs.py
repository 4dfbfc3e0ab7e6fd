"""Tests for byte-level BPE: parity with tiktoken on unchunked text, and lossless round trips."""

from __future__ import annotations

import base64
from pathlib import Path
from random import Random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playledger.llm.byte_pairs import (
    PRETOKENIZE_PATTERN,
    BytePairTokenizer,
    default_rank_file,
    split_at_safe_boundaries,
)
from playledger.session import MissingConfigError
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_edge_case_documents
from tests.support import create_df, collect_rows

EDGE_CASE_CHARS = "ab'sll1 \n\t\r\x1c\x85\u00a0\u3000.,!漢。é😀"


@pytest.fixture(scope="module")
def library(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def round_trip(docs_df, tokenizer: BytePairTokenizer) -> list[tuple]:
    text_col, ids_col = col("text"), col("ids")
    encoded_df = docs_df.select(text_col, tokenizer.encode(text_col).alias("ids"))
    return collect_rows(
        encoded_df.select(
            text_col, ids_col, tokenizer.count(text_col), tokenizer.decode(ids_col)
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text(EDGE_CASE_CHARS, max_size=30), st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_pretokens(text, chunk_chars):
    pretokens = [
        token
        for chunk in split_at_safe_boundaries(text, chunk_chars)
        for token in regex.findall(PRETOKENIZE_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(PRETOKENIZE_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [3, 2**15])
def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, library, chunk_chars):
    rng = Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=length)) for length in range(150)
    ] + ["<|endoftext|>"]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *enumerate(texts)])
    for text, ids, token_count, decoded in round_trip(
        docs_df, BytePairTokenizer(chunk_chars=chunk_chars)
    ):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert (token_count, decoded) == (len(ids) // 4, (text or "").encode())


def test_round_trips_pretokens_too_long_for_tiktoken(spark, rank_file):
    docs_df = documents(
        spark, enumerate([" " * 1_200_000 + "a", "a" * 1_200_000, "\n" * 1_200_000])
    )
    assert all(
        decoded == text.encode()
        for text, _, _, decoded in round_trip(docs_df, BytePairTokenizer())
    )


def test_partial_utf8_character_decodes_to_raw_bytes(spark, library):
    first_token = library.encode_ordinary("😀")[0].to_bytes(4, "little")
    ids_df = create_df(spark, "ids binary", [(first_token,), (None,)])
    assert collect_rows(ids_df.select(BytePairTokenizer().decode(col("ids")))) == [
        (b"",),
        (b"\xf0\x9f\x98",),
    ]


def test_preserves_row_count_for_edge_case_and_empty_input(spark, rank_file):
    assert len(
        round_trip(create_edge_case_documents(spark), BytePairTokenizer(rank_file))
    ) == len(EDGE_CASE_TEXTS)
    assert round_trip(documents(spark, []), BytePairTokenizer(rank_file)) == []


def test_missing_tokenizer_dir_raises_config_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(MissingConfigError, match="TOKENIZER_DIR"):
        default_rank_file()
