"""Tests for SimHash fingerprints, bit-sliced comparison and grouping against brute force."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playledger.llm import simhash
from playledger.llm.bit_slices import MAX_RADIUS, find_close_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def generate_clustered_fingerprints(count: int, centres: int, flips: int) -> list[int]:
    rng = Random(count)
    cluster_centres = [rng.getrandbits(64) for _ in range(centres)]
    flip_positions = (
        rng.sample(range(64), rng.randint(0, flips)) for _ in range(count)
    )
    return list(
        {
            rng.choice(cluster_centres) ^ sum(1 << bit for bit in bits)
            for bits in flip_positions
        }
    )


@pytest.mark.parametrize("radius", range(MAX_RADIUS + 1))
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(900, centres=3, flips=6)
    boundaries = np.array([1, 3, 64, 65, 128, 200, len(fingerprints)])
    bucket_ends = boundaries[
        np.searchsorted(boundaries, np.arange(len(fingerprints)), side="right")
    ]
    batches = find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    )
    expected = [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_fingerprints_match_reference_implementation(spark):
    short_texts = ["a", "a B", "a b c", "a b c d", "x\x1cy\x0bz \x85", "a " * 999]
    texts = [*EDGE_CASE_TEXTS, *enumerate(short_texts)]
    docs = documents(spark, texts)
    for text, actual in collect_rows(
        docs.select("text", simhash.fingerprint(col("text")))
    ):
        assert actual == reference_fingerprint(text)


@pytest.mark.parametrize("limit", [24, simhash.BUCKET_LIMIT])
def test_splitting_oversized_buckets_preserves_connected_components(shuffling, limit):
    fingerprints = [
        to_signed_int64(bits)
        for bits in generate_clustered_fingerprints(500, centres=2, flips=5)
    ]
    nodes = create_df(shuffling, "node bigint", [(bits,) for bits in fingerprints])
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    edges = collect_rows(simhash.build_hamming_edges(nodes, 3, limit))
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, close_pairs
    )


def test_clique_edge_count_is_bounded_by_nodes_times_blocks(spark):
    nodes = create_df(
        spark, "node bigint", [(to_signed_int64(1 << bit),) for bit in range(64)]
    )
    assert 63 <= simhash.build_hamming_edges(nodes, 3).count() < 4 * 64


def test_no_bucket_exceeds_size_limit(spark):
    nodes = create_df(
        spark,
        "node bigint",
        [
            (to_signed_int64(bits),)
            for bits in generate_clustered_fingerprints(3_000, 1, 4)
        ],
    )
    bucket_sizes = (
        simhash._build_bounded_buckets(nodes, 3, 200)
        .groupBy("mask", expr("node & mask"))
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 200


def test_near_duplicates_are_grouped_transitively(shuffling):
    rng, texts = Random(1), []
    for seed in range(6):
        words = generate_text(seed, 700).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    close_pairs = [
        (i, j)
        for i, j in combinations(ids, 2)
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 3
    ]
    components = brute_force_components(ids, close_pairs)
    assert any(
        hamming_distance(fingerprints[n], fingerprints[components[n]]) > 3 for n in ids
    )

    docs = documents(shuffling, enumerate(texts))
    assert collect_rows(simhash.group_near_duplicates(docs)) == [
        (n, fingerprints[n], components[n]) for n in ids
    ]
    representatives = docs.filter(col("doc_id").isin(*components.values()))
    assert collect_rows(simhash.drop_near_duplicates(docs)) == collect_rows(
        representatives
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    docs = create_edge_case_documents(spark)
    groups = simhash.group_near_duplicates(docs)
    assert groups.count() == len(EDGE_CASE_TEXTS)
    assert collect_rows(groups.filter("fingerprint = 0")) == [
        (n, 0, 1) for n in (None, 1, 2, 3)
    ]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated) == collect_rows(
        docs.filter("doc_id = 1 OR n_chars > 4").distinct()
    )


def test_empty_input_has_no_groups(spark):
    assert collect_rows(simhash.group_near_duplicates(documents(spark, []))) == []


def test_rejects_radius_above_maximum(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.build_hamming_edges(spark.range(1).toDF("node"), MAX_RADIUS + 1)
