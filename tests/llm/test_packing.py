"""Tests for best-fit packing into sequences of multiple lengths."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playledger.llm.best_fit import pack_best_fit
from playledger.llm.byte_pairs import BytePairTokenizer
from playledger.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    estimate_training_costs,
)
from tests.llm.corpus import documents, create_edge_case_documents
from tests.support import create_df, collect_rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
COSTS = {8: 9.0, 16: 19.0, 32: 42.0}


def total_cost(lengths: list[int], costs: dict[int, float]) -> float:
    bin_sizes = {
        bin_id: size for bin_id, _, size in pack_best_fit(sorted(lengths), costs)
    }
    return sum(costs[size] for size in bin_sizes.values())


def brute_force_min_cost(lengths: list[int], loads: tuple[int, ...] = ()) -> float:
    if not lengths:
        return sum(
            min(cost for size, cost in COSTS.items() if size >= load) for load in loads
        )
    updated_loads = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    choices = [choice for choice in updated_loads if max(choice) <= max(COSTS)] + [
        (*loads, lengths[0])
    ]
    return min(brute_force_min_cost(lengths[1:], choice) for choice in choices)


def assert_valid_sequences(placements, costs) -> None:
    sequences = defaultdict(list)
    non_empty = placements.filter("n_tokens > 0")
    for *key, offset, size in collect_rows(
        non_empty, "sequence_id", "capacity", "offset", "n_tokens"
    ):
        sequences[tuple(key)].append((offset, size))
    assert len(sequences) == len({sequence_id for sequence_id, _ in sequences})
    for (_, capacity), pieces in sequences.items():
        *offsets, load = accumulate((size for _, size in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets
        assert capacity == min(size for size in costs if size >= load)


def test_item_is_assigned_to_best_fit_across_bin_sizes():
    assert pack_best_fit([2, 6, 11], COSTS) == [(1, 6, 8), (1, 0, 8), (0, 0, 16)]


def test_new_bin_uses_size_with_lowest_cost_per_token():
    assert {size for *_, size in pack_best_fit([4] * 8, COSTS)} == {8}
    assert {size for *_, size in pack_best_fit([4] * 8, {8: 18, 16: 26, 32: 42})} == {
        32
    }


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([7, 7, 7], {8: 9, 15: 14, 18: 15}) == [
        (1, 0, 8),
        (0, 7, 15),
        (0, 0, 15),
    ]


def test_cost_is_near_optimal_for_small_inputs():
    rng = Random(4)
    cases = [[rng.randint(1, 24) for _ in range(7)] for _ in range(60)]
    cost_ratios = [
        total_cost(case, COSTS) / brute_force_min_cost(case) for case in cases
    ]
    assert min(cost_ratios) >= 1 and np.mean(cost_ratios) < 1.05


def test_multiple_sequence_lengths_cost_less_than_max_length_only():
    rng, costs = Random(6), estimate_training_costs()
    lengths = [min(int(rng.lognormvariate(6.4, 1)) + 1, 8_192) for _ in range(5_000)]
    assert total_cost(lengths, costs) < 0.9 * total_cost(
        lengths, estimate_training_costs([8_192])
    )


def test_every_token_is_packed_once_regardless_of_partitioning(shuffling):
    rng = Random(8)
    sizes = [(n, rng.choice([32, 64, rng.randint(1, 90)])) for n in range(500)]
    lengths = create_df(shuffling, LENGTHS_SCHEMA, sizes)
    placements = pack_lengths(lengths, COSTS, shard_pieces=200)
    starts = ((n, size, start) for n, size in sizes for start in range(0, size, 32))
    expected = [
        (n, start // 32, start, min(size - start, 32)) for n, size, start in starts
    ]
    assert (
        collect_rows(placements, "doc_id", "piece", "token_start", "n_tokens")
        == expected
    )
    assert_valid_sequences(placements, COSTS)
    assert collect_rows(
        pack_lengths(lengths.repartition(7), COSTS, 200)
    ) == collect_rows(placements)


def test_many_identical_rows_are_distributed_across_shards(spark):
    placements = pack_lengths(
        create_df(spark, LENGTHS_SCHEMA, [(None, 4)] * 5_000), COSTS, shard_pieces=500
    )
    shard_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_rows(placements, "sequence_id")
    )
    assert shard_sizes.total() == 5_000 and max(shard_sizes.values()) < 1_000


def test_assembles_sequences_from_placements(spark):
    tokens = {1: range(100, 140), 2: range(200, 205), None: range(2)}
    lengths = create_df(
        spark, LENGTHS_SCHEMA, [(n, len(ids)) for n, ids in tokens.items()]
    )
    encoded_rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in tokens.items()]
    encoded = create_df(spark, "doc_id bigint, token_ids binary", encoded_rows)
    sequences = assemble_sequences(pack_lengths(lengths, COSTS), encoded, pad_id=7)
    assert [
        (np.frombuffer(ids, "<u4").tolist(), offsets)
        for _, ids, offsets in collect_rows(sequences)
    ] == [
        ([*range(100, 132)], [0]),
        ([*range(132, 140)], [0]),
        ([*range(200, 205), 7, 7, 7], [0, 5]),
    ]


def test_packs_edge_case_rows_and_leaves_empty_documents_unassigned(spark, rank_file):
    docs = create_edge_case_documents(spark)
    tokenizer = BytePairTokenizer(rank_file)
    placements = pack_documents(docs, tokenizer)
    assert_valid_sequences(placements, estimate_training_costs())
    unassigned = placements.filter("sequence_id IS NULL")
    assert collect_rows(unassigned, "doc_id", "n_tokens") == [(None, 0), (1, 0), (2, 0)]
    token_counts = collect_rows(docs.select(tokenizer.count(col("text"))))
    assert placements.agg(F.sum("n_tokens")).first()[0] == sum(
        count for (count,) in token_counts
    )
    assert collect_rows(pack_documents(documents(spark, []), tokenizer)) == []


def test_packing_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="length"):
        pack_lengths(create_df(spark, LENGTHS_SCHEMA, []), {})
