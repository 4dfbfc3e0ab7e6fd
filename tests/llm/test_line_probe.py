"""Tests for the fingerprint index against brute-force Hamming distance on synthetic data."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import line_probe, line_screen
from tests.llm.corpus import brute_force_components


def halves(fingerprints: list[int]) -> np.ndarray:
    return np.array([divmod(bits, 2**64)[::-1] for bits in fingerprints], np.uint64)


def band(fingerprints: list[int], lengths: list[int]) -> pa.Table:
    low, high = halves(fingerprints).view(np.int64).T
    return pa.table({"low": low, "high": high, "length": lengths})


def flip_bits(bits: int, count: int, rng: Random, positions: range = range(128)) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def brute_force_close_pairs(
    left: list[int], right: list[int], radius: int
) -> set[tuple[int, int]]:
    distances = np.bitwise_count(halves(left)[:, None] ^ halves(right)).sum(axis=2)
    return set(map(tuple, np.argwhere(distances <= radius).tolist()))


def collect_pairs(batches) -> set[tuple[int, int]]:
    return {tuple(pair) for pairs in batches for pair in pairs.T.tolist()}


@pytest.mark.parametrize("radius", [0, 20, 32])
def test_probe_finds_exactly_the_pairs_within_radius(radius):
    rng = Random(radius)
    left = [0, 2**128 - 1, 2**64 - 1] * 4 + [rng.getrandbits(128) for _ in range(2_500)]
    right = left[:12] + [flip_bits(bits, n % 40, rng) for n, bits in enumerate(left)]
    # Keep one block and invert the remaining bits to force arithmetic borrows in the products.
    right += [bits ^ (2**128 - 2**12) for bits in left[:200]]
    rng.shuffle(right)
    actual = collect_pairs(
        line_probe.probe_close_pairs(halves(left), halves(right), radius)
    )
    assert actual == brute_force_close_pairs(left, right, radius)


@pytest.mark.parametrize(
    "flips",
    [
        [2] + [3] * 10,
        [1, 3, 3, 3, 3, 4] + [3] * 5,
        [0, 5] + [3] * 9,
        [0, 4, 4] + [3] * 8,
    ],
)
def test_finds_pair_with_single_matching_block_at_any_position(flips):
    rng, fingerprints = Random(1), []
    blocks = [range(*bounds) for bounds in pairwise(n * 128 // 11 for n in range(12))]
    for pair in range(1_100):
        bits = variant = rng.getrandbits(128)
        for offset, count in enumerate(flips):
            variant = flip_bits(variant, count, rng, blocks[(pair + offset) % 11])
        fingerprints += [bits, variant]
    fingerprints = halves(fingerprints + [rng.getrandbits(128) for _ in range(2_000)])
    actual = {
        frozenset(pair)
        for pair in collect_pairs(
            line_probe.probe_close_pairs(fingerprints, fingerprints, 32)
        )
    }
    assert actual >= {frozenset([n, n + 1]) for n in range(0, 2_200, 2)}


def test_large_bands_avoid_all_pairs_comparison(monkeypatch):
    monkeypatch.setattr(
        line_screen, "_weights", lambda *_: pytest.fail("compared every pair")
    )
    rng = Random(2)
    left = [rng.getrandbits(128) for _ in range(50_000)]
    right = [flip_bits(bits, 32, rng) for bits in left]
    left_band = band(left, [10] * 1_000 + [80] * 49_000)
    right_band = band(right, [100] * 49_000 + [900] * 1_000)
    actual = collect_pairs(
        line_screen._find_close_pairs(left_band, right_band, 32, 0.8)
    )
    assert actual >= {(n, n) for n in range(1_000, 49_000)}
    assert all((left[i] ^ right[j]).bit_count() <= 32 for i, j in actual)


@pytest.mark.parametrize(("copies", "radius"), [(0, 32), (300, 32), (0, 40)])
def test_band_self_join_preserves_components_with_near_duplicates_or_larger_radius(
    monkeypatch, copies, radius
):
    monkeypatch.setattr(line_screen, "PROBED_PAIRS", 1)
    rng = Random(3)
    fingerprints = [rng.getrandbits(128) for _ in range(1_500)]
    fingerprints += [flip_bits(bits, radius, rng) for bits in fingerprints]
    fingerprints += [flip_bits(fingerprints[0], 4, rng) for _ in range(copies)]
    lines = band(fingerprints, [50] * len(fingerprints))
    line_ids = range(len(fingerprints))
    actual = collect_pairs(line_screen._find_close_pairs(lines, lines, radius, 0.8))
    expected = brute_force_close_pairs(fingerprints, fingerprints, radius)
    assert brute_force_components(line_ids, list(actual)) == brute_force_components(
        line_ids, list(expected)
    )
