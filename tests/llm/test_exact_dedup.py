"""Tests for Bloom filters and the exact deduplication built on them."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playledger.llm import bloom, exact_dedup
from playledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from playledger.sources import workspace
from tests.llm.corpus import documents, create_edge_case_documents
from tests.support import collect_rows


def test_bloom_filter_finds_duplicates_within_and_across_partitions(shuffling):
    num_rows = 800_000
    cross_partition_df = shuffling.range(0, 500, 1, 2)
    same_partition_df = shuffling.range(-2_000, 0, 1, 1)
    hashes_df = (
        shuffling.range(0, num_rows, 1, 5)
        .union(cross_partition_df)
        .union(same_partition_df.selectExpr("id >> 1"))
    )
    bloom_filter = bloom.broadcast_filter(hashes_df, num_rows, repeated_only=True).value
    matches = bloom.might_contain(
        bloom_filter, np.arange(-1_000, num_rows).view(np.uint64)
    )
    assert matches[:1_500].all()
    assert matches[1_500:].mean() < 0.02


def test_bloom_filter_has_no_false_negatives_for_unique_values(spark):
    bloom_filter = bloom.broadcast_filter(spark.range(0, 5_000, 1, 3), 5_000).value
    matches = bloom.might_contain(bloom_filter, np.arange(50_000, dtype=np.uint64))
    assert matches[:5_000].all()
    assert matches[5_000:].mean() < 0.02


@pytest.mark.parametrize(
    ("rows_per_filter", "max_words"), [(999, 2**24), (150, 2**24), (999, 1)]
)
def test_dedup_matches_brute_force_with_sharded_or_saturated_filter(
    shuffling, monkeypatch, rows_per_filter, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    texts = [
        (n, "Hot" if n % 3 == 0 else f"{'tT'[n % 2]}ext {n % 301}") for n in range(400)
    ]
    group_sizes = Counter(text.lower() for _, text in texts)
    max_id_by_text = {text.lower(): n for n, text in texts}
    expected = [
        (
            n,
            max_id_by_text[key],
            group_sizes[key],
            n == max_id_by_text[key],
            sha256(key.encode()).hexdigest(),
        )
        for n, key in ((n, text.lower()) for n, text in texts)
    ]
    docs_df = documents(shuffling, texts)
    assert collect_rows(mark_exact_duplicates(docs_df, rows_per_filter)) == expected
    deduplicated_rows = collect_rows(
        drop_exact_duplicates(docs_df, rows_per_filter), "doc_id", "text"
    )
    assert deduplicated_rows == [texts[n] for n in sorted(max_id_by_text.values())]


def test_unique_rows_are_filtered_before_join(spark, monkeypatch):
    join_inputs = []
    original_join = exact_dedup.spread_join
    monkeypatch.setattr(
        exact_dedup,
        "spread_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    docs_df = (
        spark.range(5_000).toDF("doc_id").withColumn("text", col("doc_id") % 4_950)
    )
    assert mark_exact_duplicates(docs_df).filter("kept").count() == 4_950
    assert 100 <= join_inputs[0].count() < 200


def test_dedup_materializes_no_text_and_ranks_only_candidates(
    spark, monkeypatch, tmp_path
):
    top_k_inputs = []
    original_top_k = exact_dedup.top_k
    monkeypatch.setattr(
        exact_dedup,
        "top_k",
        lambda *args: top_k_inputs.append(args[0]) or original_top_k(*args),
    )
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    docs_df = (
        spark.range(5_000).toDF("doc_id").withColumn("text", col("doc_id") % 4_950)
    )
    assert collect_rows(drop_exact_duplicates(docs_df), "doc_id") == [
        (n,) for n in range(50, 5_000)
    ]
    assert 100 <= top_k_inputs[0].count() < 300
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert stored_columns == {"doc_id", "number", "digest", "suspect", "key"}


def test_only_ascii_case_is_ignored(spark):
    docs_df = documents(
        spark, enumerate(["Élan K", "élan K", "Élan k", "Élan \u212a", "Élan k "])
    )
    assert dict(collect_rows(mark_exact_duplicates(docs_df), "doc_id", "keep_id")) == {
        0: 2,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_marks_edge_case_duplicates_and_keeps_one_per_group(spark):
    docs_df = create_edge_case_documents(spark)
    duplicate_rows = collect_rows(
        mark_exact_duplicates(docs_df).filter("group_size > 1").drop("text_sha256")
    )
    empty_text_rows = [(None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]
    assert duplicate_rows == [*empty_text_rows, (4, 4, 2, False), (4, 4, 2, True)]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df) == collect_rows(
        docs_df.filter("text IS NOT NULL").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mark_exact_duplicates(documents(spark, []))) == []
    assert collect_rows(drop_exact_duplicates(documents(spark, []))) == []
