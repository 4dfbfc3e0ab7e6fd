"""Tests for fingerprint candidate generation, checked against an all-pairs comparison."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import line_screen
from tests.llm.corpus import brute_force_components
from tests.support import create_df, get_physical_plan, collect_rows


@pytest.mark.parametrize("band_lines", [25, 2**16])
def test_lines_at_radius_and_length_thresholds_share_a_bucket(
    spark, monkeypatch, band_lines
):
    monkeypatch.setattr(line_screen, "BAND_LINES", band_lines)
    rng, rows = Random(1), []
    for pair in range(150):
        bits = rng.getrandbits(128)
        length = rng.choice([5, 50, 50, 55, 60, 1_000])
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(128), 32 if pair < 100 else 33)
        )
        for fingerprint, size in (
            (bits, length),
            (bits ^ flip_mask, length * rng.choice([4, 5]) // 5),
        ):
            rows.append(
                (
                    len(rows),
                    *(half - 2**63 for half in divmod(fingerprint, 2**64)),
                    size,
                )
            )

    lines = create_df(spark, "key bigint, low bigint, high bigint, length bigint", rows)
    buckets_by_key = defaultdict(set)
    for key, bucket in collect_rows(
        line_screen.build_candidate_buckets(lines, 32, 0.8), "key", "bucket"
    ):
        buckets_by_key[key].add(bucket)
    assert set(buckets_by_key) == set(range(200))
    assert all(
        buckets_by_key[key] & buckets_by_key[key + 1] for key in range(0, 200, 2)
    )


@pytest.mark.parametrize("density", [0.005, 0.03, 0.5, 1])
def test_spanning_pairs_preserve_connected_components(density):
    is_close = np.random.default_rng(0).random((8, 500)) < density
    spanning_pairs = line_screen._find_spanning_pairs(is_close).T
    close_pairs = np.argwhere(is_close)
    components = [
        brute_force_components(range(508), (pairs + [0, 8]).tolist())
        for pairs in (spanning_pairs, close_pairs)
    ]
    assert components[0] == components[1] and len(spanning_pairs) < 600


def test_band_comparison_avoids_shuffle_and_broadcast(spark, monkeypatch):
    plans, original_stage = {}, line_screen.stage

    def record_plan_and_stage(df, label):
        plans[label] = get_physical_plan(df)
        return original_stage(df, label)

    monkeypatch.setattr(line_screen, "BAND_LINES", 10)
    monkeypatch.setattr(line_screen, "stage", record_plan_and_stage)
    lines = spark.range(60).selectExpr(
        "id AS key", "id AS low", "0L AS high", "50L AS length"
    )
    bucket_sizes = (
        line_screen.build_candidate_buckets(lines, 32, 0.8).groupBy("bucket").count()
    )
    assert collect_rows(bucket_sizes, "count") == [(10,)] * 6 + [(20,)] * 15
    assert "Exchange" not in plans["buckets"]


def test_band_is_serialized_as_single_value_sorted_by_length(spark):
    rows = [(9, 1, -1, 2**63 - 1), (5, 2, -(2**63), 0), (7, 3, 4, 5)]
    lines = create_df(spark, "length bigint, key bigint, low bigint, high bigint", rows)
    (band,) = line_screen._build_bands(lines).collect()
    assert (band.shortest, band.longest, len(band.lines)) == (5, 9, 3 * 32)
    unpacked = line_screen._unpack_band(pa.scalar(band.lines)).to_pylist()
    assert unpacked == [dict(zip(lines.columns, row)) for row in sorted(rows)]


@pytest.mark.parametrize("radius", [-1, 0, 32, 45, 127, 128])
def test_packed_products_give_same_components_as_hamming_distance(radius):
    def make_band(halves):
        return pa.table(
            {"low": halves[:, 0], "high": halves[:, 1], "length": [9] * len(halves)}
        )

    rng = np.random.default_rng(2)
    left, right = (rng.integers(-(2**63), 2**63, (size, 2)) for size in (772, 520))
    left[-4:] = right[:4] = [[0, 0], [-1, -1], [-1, -1], [0, -1]]
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64)).sum(axis=2)
    batches = line_screen._find_close_pairs(
        make_band(left), make_band(right), radius, 0.8
    )
    actual = np.hstack([np.empty((2, 0), int), *batches]).T
    expected = np.argwhere(distances <= radius)
    assert (distances[tuple(actual.T)] <= radius).all()
    components = [
        brute_force_components(range(1_292), (pairs + [0, 772]).tolist())
        for pairs in (actual, expected)
    ]
    assert components[0] == components[1]
