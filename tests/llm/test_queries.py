"""Tests for the corpus queries and pipeline on sample data and small synthetic corpora."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from xxhash import xxh64_hexdigest
from playledger.equivalents import get_sql_equivalent
from playledger.llm import queries
from playledger.llm.queries import read_corpus_table
from playledger.sources.workspace import stage
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, generate_text, write_table
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ORIGINAL_TEXT = generate_text("original", 400)

# Exact duplicates, a duplicate with different line breaks, a shared line, junk, and a fake credential.
INJECTED_DOCUMENTS = {
    1_000: ORIGINAL_TEXT,
    1_001: ORIGINAL_TEXT,
    1_002: ORIGINAL_TEXT.replace(". ", ".\n"),
    1_003: f"{generate_text('own')}\n{generate_text(1, 23)}",
    1_004: "### " * 90,
    1_005: f"{generate_text('leak', 300)} password=madeupforthistest",
    1_006: ORIGINAL_TEXT,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n, 20 + 3 * n).replace(" ", " " if n % 4 else "### ")
        for n in range(120)
    }
    rows = [
        (n, text, "en", "web", len(text))
        for n, text in (texts | INJECTED_DOCUMENTS).items()
    ]
    pages = [(n, "u", None if n == 7 else "<p>" * (330 + n % 7)) for n in range(30)]
    write_table(data_dir, "documents", DOCUMENTS_SCHEMA, rows)
    write_table(data_dir, "pages", "page_id bigint, url string, html string", pages)
    return write_table(
        data_dir, "labels", LABELS_SCHEMA, [(n, int(n % 4 > 0), 0) for n in texts]
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.archived_pages])
@pytest.mark.parametrize("data", ["sample_dir", "corpus_dir"])
def test_query_matches_sql_equivalent(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_sql_equivalent(query)).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_minority_class_recall_and_precision_on_held_out_labels(
    spark, data_root, query, label, rare
):
    data_dir = f"{data_root}/sf0.1"
    labelled = query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pairs = collect_rows(labelled.filter("held_out"), label, "predicted")
    true_positives = pairs.count((rare, rare))
    assert true_positives >= 0.93 * (true_positives + pairs.count((rare, 1 - rare)))
    assert true_positives >= 0.97 * (true_positives + pairs.count((1 - rare, rare)))


@pytest.mark.parametrize(
    ("target", "folds", "fold"),
    [(queries.QUALITY_TARGET, 5, 0), (queries.TOXICITY_TARGET, 4, 2)],
)
def test_training_labels_exclude_held_out_fold(spark, corpus_dir, target, folds, fold):
    held_out = {n for n in range(120) if crc32(str(n).encode()) % folds == fold}
    training_rows = collect_rows(target.training_labels(spark, corpus_dir), "doc_id")
    assert {n for (n,) in training_rows} == set(range(120)) - held_out
    report = target.report(
        spark.range(120).selectExpr("id AS doc_id", "id / 100 AS score")
    )
    assert collect_rows(report) == [
        (n, n in held_out, n / 100, int(n >= 30)) for n in range(120)
    ]


def test_digests_and_fingerprints_use_documented_format(spark, tmp_path, rank_file):
    text = "😀 token=0123456789abcdef"
    data_dir = write_table(
        tmp_path, "documents", DOCUMENTS_SCHEMA, [(1, None), (2, text)]
    )
    spans = "assign:2:24,hex:8:24"
    empty_digest = sha256().hexdigest()
    assert collect_rows(queries.secret_spans(spark, data_dir)) == [
        (1, 0, 0, 0, empty_digest, ""),
        (2, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
    ]
    null_row, text_row = collect_rows(queries.token_round_trip(spark, data_dir))
    assert (
        null_row == (1, 0, empty_digest, empty_digest)
        and text_row[3] == sha256(text.encode()).hexdigest()
    )
    expected_groups = [(1, "0" * 16, 1), (2, xxh64_hexdigest(text.encode(), 42), 2)]
    assert collect_rows(queries.near_copy_groups(spark, data_dir)) == expected_groups


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.rule_verdicts, queries.packed_sequences],
)
def test_query_covers_every_document(spark, corpus_dir, rank_file, query):
    doc_ids = query(spark, corpus_dir).select("doc_id").distinct()
    assert collect_rows(doc_ids) == collect_rows(
        read_corpus_table(spark, corpus_dir), "doc_id"
    )
