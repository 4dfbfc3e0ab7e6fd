"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest

from playledger.llm.byte_pairs import default_rank_file


@pytest.fixture(scope="session")
def rank_file() -> str:
    """Return the default BPE rank file path, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_rank_file()
