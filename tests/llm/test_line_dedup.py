"""Tests for fuzzy line deduplication and its components, checked against brute force."""

from __future__ import annotations

from itertools import combinations, filterfalse, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import edit_distance, line_dedup, line_links, line_prints
from playledger.llm.edit_distance import is_similar, within_distance
from playledger.llm.line_dedup import dedup_lines
from playledger.llm.line_links import SimilarityConfig
from playledger.llm.line_prints import NormalizedLines, build_normalization_table
from tests.llm.corpus import (
    documents,
    brute_force_components,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_rows

FOLDING = build_normalization_table()


def levenshtein(left: str, right: str) -> int:
    positions = np.arange(len(right) + 1)
    chars = np.array([*map(ord, right)])
    row = positions
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


def edited(text: str, edits: int, rng: Random) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "q" + text[pos]]) + text[pos + 1 :]
    return text


def make_candidate_predicate(texts: list[str], likeness: SimilarityConfig):
    lines = NormalizedLines(texts, FOLDING)
    halves = dict(
        zip(("low", "high"), lines.fingerprints(lines.keys(), likeness.blocks).tolist())
    )

    def are_candidates(i: int, j: int) -> bool:
        differing_bits = {half: bits[i] ^ bits[j] for half, bits in halves.items()}
        return sum(map(int.bit_count, differing_bits.values())) <= likeness.max_distance

    return are_candidates


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abé😀", max_size=14), st.text("abé😀", max_size=14), st.integers(0, 15))
def test_banded_edit_distance_matches_full_levenshtein(left, right, limit):
    assert within_distance(left, right, limit) == (levenshtein(left, right) <= limit)


def test_edit_distance_is_exact_for_repetitive_near_duplicates():
    rng = Random(5)
    for case in range(600):
        line = "".join(
            rng.choices("ab" if case % 2 else "abcdefgh", k=rng.randint(20, 90))
        )
        variant = edited(line * 2, case % 9, rng)
        distance = levenshtein(line * 2, variant)
        assert within_distance(line * 2, variant, distance)
        assert not within_distance(line * 2, variant, distance - 1)


@pytest.mark.parametrize("edits", [1, 40, 700])
def test_edit_distance_is_exact_for_long_lines(edits):
    line = generate_text(edits, 500)
    variant = edited(line, edits, Random(edits))
    distance = levenshtein(line, variant)
    assert within_distance(line, variant, distance) and within_distance(
        line, variant, 3 * distance
    )
    assert not within_distance(line, variant, distance - 1)


def test_batched_edit_distance_is_exact_for_each_pair():
    rng, checks, expected = Random(7), [], []
    for alphabet in ["ab", "a\0", "abcdé", "aš😀"] * 100:
        left, right = (
            "".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(2)
        )
        distance = levenshtein(left, right)
        for limit in range(distance - 2, distance + 2):
            checks.append(edit_distance.DistanceCheck(left, right, limit))
            expected.append(distance <= limit)
    assert edit_distance.within_distances(checks) == expected


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the batch of distance checks passed to each `_within_bands` call."""
    calls, original = [], edit_distance._within_bands
    monkeypatch.setattr(
        edit_distance,
        "_within_bands",
        lambda checks: calls.append(checks) or original(checks),
    )
    return calls


def find_tile_edges(lines: list[str]) -> list[tuple[int, int]]:
    zeros = [0] * len(lines)
    tile = {
        "tile": zeros,
        "low": zeros,
        "high": zeros,
        "node": range(len(lines)),
        "line": lines,
    }
    (edge_batch,) = line_links._link_tiles(
        iter([pa.record_batch(tile)]), SimilarityConfig()
    )
    return list(zip(*edge_batch.to_pydict().values()))


@pytest.mark.parametrize(("characters", "most_passes"), [(2**22, 30), (6_000, 200)])
def test_tile_batches_distance_checks_into_few_passes(
    monkeypatch, passes, characters, most_passes
):
    monkeypatch.setattr(line_links, "_CHARACTERS_AT_HAND", characters)
    rng, line_ids = Random(8), range(60)
    lines = ["".join(rng.choices("aaab", k=40)) for _ in line_ids]
    similar_pairs = [
        (i, j)
        for i, j in combinations(line_ids, 2)
        if levenshtein(lines[i], lines[j]) <= 8
    ]
    components = brute_force_components(line_ids, similar_pairs)
    edges = find_tile_edges(lines)
    assert brute_force_components(line_ids, edges) == components
    assert 0 < len(edges) == 60 - len(set(components.values())) < 59
    assert len(passes) <= most_passes and sum(map(len, passes)) > 500


def test_heavily_edited_duplicates_need_about_one_distance_check_each(passes):
    # The typos are synthetic.
    rng, line = Random(9), generate_text(9, 40)[:100]
    assert len(find_tile_edges([edited(line, 8, rng) for _ in range(128)])) == 127
    assert 0 < sum(map(len, passes)) < 2 * 128


def test_line_fingerprints_and_positions_are_coalesced_into_few_batches():
    texts = [f"{generate_text(n, 20)}\n--\n{n}" for n in range(6_000)]
    batch = pa.record_batch({"document": range(6_000), "text": texts})
    batches = list(line_dedup._extract_line_occurrences(iter([batch]), 6))
    occurrences = pa.Table.from_batches(batches)
    lines = NormalizedLines(texts, FOLDING)
    assert len(batches) == 2
    assert occurrences["document"].to_pylist() == [n // 2 for n in range(12_000)]
    assert occurrences["number"].to_pylist() == [0, 2] * 6_000
    halves = lines.fingerprints(lines.keys(), 6).view(np.int64).tolist()
    assert [occurrences["low"].to_pylist(), occurrences["high"].to_pylist()] == halves


def test_similarity_threshold_is_inclusive():
    assert is_similar("abcdefghij", "abcXefgYij", 0.8)
    assert not is_similar("abcdefghi", "abcXefgYi", 0.8)


@pytest.mark.parametrize(
    ("words", "recall"), [(4, 0.5), (8, 0.8), (20, 0.85), (50, 0.93), (150, 0.98)]
)
def test_candidate_recall_for_lines_with_one_typo(words, recall):
    rng = Random(words)
    lines = [generate_text(n, words) for n in range(300)]
    are_candidates = make_candidate_predicate(
        lines + [edited(line, 1, rng) for line in lines], SimilarityConfig()
    )
    assert np.mean([are_candidates(n, n + 300) for n in range(300)]) >= recall
    assert not any(are_candidates(i, j) for i, j in combinations(range(300), 2))


def test_ngram_shared_by_short_lines_does_not_skew_buckets():
    rng = Random(4)
    lines = NormalizedLines(
        [f"Order {rng.getrandbits(64):x}" for _ in range(5_000)], FOLDING
    )
    halves = lines.fingerprints(lines.keys(), 6)
    buckets = (
        half & mask for half in halves for mask in line_prints.build_block_masks(6)
    )
    # One line in 256 also shares the next two hex digits, giving three n-grams in common.
    assert (
        max(np.unique_counts(bucket).counts.max() for bucket in buckets) <= 5_000 / 256
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=4, max_size=4), max_size=4))
def test_sparse_block_is_filled_with_next_ngrams_from_same_line(sizes):
    boundaries = np.cumsum([0, *(size for line in sizes for size in line)])
    expected = []
    for block, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        line_start = boundaries[block // 4 * 4]
        line_end = boundaries[block // 4 * 4 + 4]
        target_count = 5 if end - start >= 5 else 3
        expected.append(
            [*range(start, line_end), *range(line_start, start)][:target_count]
        )
    ngram_indices, counts = line_prints._select_block_ngrams(boundaries, 4)
    assert counts.tolist() == [*map(len, expected)]
    assert ngram_indices.tolist() == [index for block in expected for index in block]


@pytest.mark.parametrize(
    ("blocks", "places"), [(2, 8), (4, 4), (6, 3), (10, 2), (18, 1), (128, 1)]
)
def test_block_majority_uses_few_bit_positions_per_byte(monkeypatch, blocks, places):
    requested_positions = []
    original = line_prints.majority_bits
    monkeypatch.setattr(
        line_prints,
        "majority_bits",
        lambda *args: requested_positions.extend(args[2]) or original(*args),
    )
    counts = np.repeat([0, 1, 2, 3, 254, 255, 256, 511, 700], blocks // 2)
    masks = np.tile(line_prints.build_block_masks(blocks), 9)
    hashes = np.random.default_rng(blocks).integers(
        2**64, size=counts.sum(), dtype=np.uint64
    )
    hashes |= np.uint64(2**63 + 1)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(segment >> bit & 1) > len(segment)
        )
        & mask
        for segment, mask in zip(np.split(hashes, np.cumsum(counts)), masks.tolist())
    ]
    assert (
        line_prints._compute_majority_bits(hashes, counts, masks, blocks // 2) & masks
    ).tolist() == expected
    assert len(requested_positions) == places


def test_filtering_long_texts_skips_content_checks_for_ascii_lines(monkeypatch):
    checked_chars = set()
    is_content = line_dedup.is_content
    monkeypatch.setattr(
        line_dedup,
        "is_content",
        lambda char: checked_chars.add(char) or is_content(char),
    )
    monkeypatch.setattr(line_dedup, "_BYTES_AT_HAND", 100)
    texts = pa.array(
        ["a\nb", "\n".join(map(str, range(200))), "", "é\n—\nc\n", "d", "e\nf"]
    )
    keep_masks = [
        [(0, 3)],
        [(192, 2), (0, 1 - 2**63), (64, 1)],
        None,
        None,
        [(0, 0)],
        [(0, 2)],
    ]
    keep_masks = pa.array(
        keep_masks, pa.list_(pa.struct([("start", pa.int64()), ("bits", pa.int64())]))
    )
    filtered = pa.chunked_array(
        line_dedup._filter_line_batches(iter([(texts, keep_masks)]))
    )
    assert filtered.to_pylist() == [None, "0\n63\n64\n193", None, "—\n", "", "f"]
    assert checked_chars == {"é", "—"}


def test_fingerprint_is_independent_of_other_lines(monkeypatch):
    def compute_fingerprints(texts: list[str]) -> list[list[int]]:
        lines = NormalizedLines(texts, FOLDING)
        return lines.fingerprints(lines.keys(), 6).T.tolist()

    texts = [
        "",
        "ab",
        "--",
        generate_text(1, 900),
        "abcde",
        "",
        "😀" * 7,
        generate_text(2, 5),
        ".",
    ]
    expected = [
        fingerprint for text in texts for fingerprint in compute_fingerprints([text])
    ]
    monkeypatch.setattr(line_prints, "_GRAMS_AT_HAND", 3)
    assert compute_fingerprints(texts) == expected and len(expected) == 5


@pytest.mark.parametrize("tile_lines", [3, 512])
def test_keeps_one_line_per_component_regardless_of_tile_size(shuffling, tile_lines):
    rng = Random(2)
    config = SimilarityConfig(min_similarity=0.99)
    lines = [
        edited(generate_text(n % 4, 60), rng.randrange(5), rng) for n in range(200)
    ]
    lines += [generate_text(f"unique {n}", 12) for n in range(100)]
    rng.shuffle(lines)

    normalized = ["".join(filter(str.isalnum, line.lower())) for line in lines]
    are_candidates = make_candidate_predicate(lines, config)
    candidate_pairs = [
        pair for pair in combinations(range(300), 2) if are_candidates(*pair)
    ]
    edges = [
        (i, j)
        for i, j in candidate_pairs
        if is_similar(normalized[i], normalized[j], 0.99)
    ]
    assert 200 < len(edges) < len(candidate_pairs) - 200
    retained_ids = set(brute_force_components(range(300), edges).values())

    def build_text(doc_id: int, line_ids) -> str:
        return "\n".join(
            lines[n] for n in range(5 * doc_id, 5 * doc_id + 5) if n in line_ids
        )

    docs = documents(
        shuffling, [(doc_id, build_text(doc_id, range(300))) for doc_id in range(60)]
    )
    expected = [
        (
            doc_id,
            build_text(doc_id, retained_ids),
            len(build_text(doc_id, retained_ids)),
        )
        for doc_id in range(60)
    ]
    assert (
        collect_rows(dedup_lines(docs, config, tile_lines), "doc_id", "text", "n_chars")
        == expected
    )


def get_retained_line_ids(spark, lines: list[str]) -> set[int]:
    deduplicated = dedup_lines(documents(spark, enumerate(lines)))
    return {
        line_id
        for (line_id,) in collect_rows(deduplicated.filter("text != ''"), "doc_id")
    }


def test_removes_similar_lines_within_radius_regardless_of_which_bits_differ(spark):
    # The typos are synthetic.
    rng, lines = Random(6), [generate_text(n, 40) for n in range(100)]
    lines += [edited(line, 8, rng) for line in lines]
    are_candidates = make_candidate_predicate(lines, SimilarityConfig())
    duplicate_ids = {n + 100 for n in range(100) if are_candidates(n, n + 100)}
    assert len(duplicate_ids) > 90
    assert get_retained_line_ids(spark, lines) == set(range(200)) - duplicate_ids


def test_sample_corpus_dedup_approximates_brute_force_edit_similarity(spark, data_root):
    texts = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    lines = list(
        dict.fromkeys(
            NormalizedLines("\n".join(texts).split("\n"), FOLDING).normalised()
        )
    )
    char_counts = np.array(
        [np.bincount([ord(char) % 64 for char in line], minlength=64) for line in lines]
    )
    lengths, edges = char_counts.sum(axis=1), []
    for i, line in enumerate(lines):
        # Each edit changes the length and the number of excess characters by at most one.
        shorter_ids = np.flatnonzero(
            (lengths <= len(line)) & (5 * lengths >= 4 * len(line))
        )
        excess = np.maximum(char_counts[i] - char_counts[shorter_ids], 0).sum(axis=1)
        ngrams = [line[pos : pos + 3] for pos in range(0, len(line) - 2, 3)]
        for j in shorter_ids[(5 * excess <= len(line)) & (shorter_ids != i)].tolist():
            # Each edit also affects at most one of the non-overlapping n-grams.
            missing_over_limit = islice(
                filterfalse(lines[j].__contains__, ngrams), len(line) // 5, None
            )
            if not next(missing_over_limit, None) and is_similar(line, lines[j], 0.8):
                edges.append((i, j))

    are_candidates = make_candidate_predicate(lines, SimilarityConfig())
    line_ids = range(len(lines))
    edges_in_radius = [edge for edge in edges if are_candidates(*edge)]
    retained_ids = get_retained_line_ids(spark, lines)
    brute_force_ids = set(brute_force_components(line_ids, edges).values())
    assert (
        len(lines) - len(retained_ids) >= 0.9 * (len(lines) - len(brute_force_ids)) > 0
    )
    assert retained_ids == set(
        brute_force_components(line_ids, edges_in_radius).values()
    )


def test_keeps_first_occurrence_and_non_content_lines(spark):
    texts = [
        (None, "ALL RIGHTS RESERVED\nonly here"),
        (2, "all rights  reserved\r\n\n---\nÉté\nété!"),
        (1, "Head\n\n---\nAll rights reserved.\nhead"),
        (3, "Head"),
    ]
    expected = [
        (None, "only here"),
        (1, "Head\n\n---\nAll rights reserved."),
        (2, "\n---\nÉté"),
    ]
    assert collect_rows(dedup_lines(documents(spark, texts)), "doc_id", "text") == [
        *expected,
        (3, ""),
    ]


def test_very_long_line_is_compared_without_truncation(spark):
    line = generate_text("huge", 60_000)
    docs = documents(
        spark,
        enumerate([line, edited(line, 30, Random(3)), generate_text("other", 60_000)]),
    )
    assert collect_rows(dedup_lines(docs).filter("text = ''"), "doc_id") == [(1,)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = create_edge_case_documents(spark)
    deduplicated = dedup_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_rows(deduplicated) == collect_rows(docs)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "\n")]])
def test_input_without_content_lines_is_unchanged(spark, texts):
    assert collect_rows(dedup_lines(documents(spark, texts)), "doc_id", "text") == texts
