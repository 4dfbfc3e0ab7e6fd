"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    document document_ row node edited score statistics digest number numbers shard suspect place
    kept keep_id first leader verdict spans n_tokens total piece offset count _route a.b label
    payload content original
""".split()

_SYLLABLES = [
    consonant + vowel
    for consonant in "b d f g k l m n p r s t v ch".split()
    for vowel in "aeiou"
]
_STOP_WORDS = "the of and to in is was that".split()


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng = Random(str(seed))

    def generate_word(position: int) -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else rare_word
        return (word.title() if position % 11 == 0 else word) + "." * (
            position % 11 == 10
        )

    return " ".join(map(generate_word, range(num_words)))


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


LONG_TEXT = "\n".join(generate_text(f"long {line}", 500) for line in range(200))

# Null ids, null and blank texts, a duplicate row, an id with two texts, and a very long text.
EDGE_CASE_TEXTS = [
    (None, generate_text("unnamed")),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, generate_text("repeated")),
    (4, generate_text("repeated")),
    (5, generate_text("one")),
    (5, generate_text("other")),
    (6, LONG_TEXT),
    (-(2**63), "Ünï\0code İ 😀 漢字\u00a0x\r\ny"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS`` and add every column in ``CONFLICTING_COLUMNS``."""
    return documents(spark, EDGE_CASE_TEXTS).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def write_table(corpus_dir: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    """Write one Parquet table to ``corpus_dir`` and return the directory path."""
    pq.write_table(create_arrow_table(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
