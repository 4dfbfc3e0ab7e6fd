"""Check generic operators against brute-force results on skewed and multi-partition data."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, combinations, groupby, permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    when,
)

from playledger.operators import overlaps, sets
from playledger.operators.components import connected_components
from playledger.operators.ranking import exact_percentiles, with_running_totals
from playledger.operators.selection import flag_first_per_key, newest, top_k, union_all
from playledger.operators.skew import HotKeys, fan_out_join, semi_join, spread_join
from playledger.operators.timeline import as_of, with_lag_and_lead
from tests.support import at, create_df, get_physical_plan, collect_rows


def make_skewed_df(spark, num_rows=6_000):
    """Build a DataFrame where half the rows have key 0 and the rest have a unique or null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 25 != 0, col("id"))
    return spark.range(0, num_rows, 1, 24).select(key.alias("key"))


def compute_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(shuffling, how):
    df = make_skewed_df(shuffling, 600)
    lookup_df = create_df(
        shuffling, "key bigint, v int", [(0, 1), (0, 2), (3, 3), (None, 4), (-1, 5)]
    )
    joined_df = spread_join(df, lookup_df, ["key"], how)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


def test_spread_join_splits_hot_key_when_plain_join_stays_skewed(shuffling):
    for size in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        shuffling.conf.set(f"spark.sql.adaptive.{size}", "1k")
    df = make_skewed_df(shuffling, 60_000).withColumn("payload", rand(1))
    lookup_df = df.groupBy("key").count()
    assert compute_max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert compute_max_partition_fraction(spread_join(df, lookup_df, ["key"])) < 0.25


def test_fan_out_join_salts_hot_key_regardless_of_byte_size(shuffling):
    left_df = make_skewed_df(shuffling).withColumn("row", monotonically_increasing_id())
    right_df = shuffling.range(6_000).toDF("key")
    joined_df = fan_out_join(left_df, right_df, ["key"], "row", rows_per_split=30)
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    assert compute_max_partition_fraction(joined_df) < 0.25


def test_all_hot_keys_are_split_at_high_cardinality(shuffling):
    df = shuffling.range(60_000).select((col("id") % 20_000).alias("key"))
    splits_df = HotKeys(df, ["key"], rows_per_split=1).with_splits(df)
    assert collect_rows(splits_df.groupBy("_splits").count()) == [(3, 60_000)]


def test_spread_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        spread_join(spark.range(1), spark.range(1), ["id"], "full")


def test_semi_join_preserves_duplicates_of_matching_keys(shuffling):
    df = make_skewed_df(shuffling)
    keys_df = shuffling.range(-700, 7_000, 7).toDF("key")
    assert collect_rows(semi_join(df, keys_df)) == collect_rows(
        df.filter("key % 7 = 0")
    )


def test_newest_returns_entire_latest_row_and_keeps_null_keys(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "old"), (None, 3, "new")]
    latest_df = newest(
        create_df(spark, "key string, time int, v string", rows), ["key"], ["time"]
    )
    assert collect_rows(latest_df) == [(None, 3, "new"), ("a", 2, None)]


def test_top_k_limits_each_partition_before_shuffle(shuffling):
    df = shuffling.range(0, 100, 1, 4).withColumn("key", col("id") % 2)
    top_df = top_k(df, ["key"], [desc("id")], 2)
    assert collect_rows(top_df, "key", "place", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


def test_flag_first_per_key_flags_one_row_without_partition_skew(shuffling):
    df = make_skewed_df(shuffling).withColumn("order", monotonically_increasing_id())
    flagged_df = flag_first_per_key(df, ["key"], [desc("order")])
    assert flagged_df.count() == df.count()
    expected_df = df.groupBy("key").agg(F.max("order"))
    assert collect_rows(flagged_df.filter("is_first"), "key", "order") == collect_rows(
        expected_df
    )
    assert compute_max_partition_fraction(flagged_df) < 0.25


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)] * 2),
        create_df(spark, "b int", [(3,)]),
    ]
    assert collect_rows(union_all(dfs)) == [(None, 3), (1, 2), (1, 2)]


def test_running_totals_carry_across_partition_boundaries(shuffling):
    weights = Random(0).choices(range(-3, 9), k=200)
    rows = [
        (group, n, weight) for group in ("a", None) for n, weight in enumerate(weights)
    ]
    totals_df = with_running_totals(
        create_df(shuffling, "g string, n int, w int", rows), "n", ["w"], ["g"]
    )
    prefix_sums = list(accumulate(weights))
    assert set(collect_rows(totals_df)) == {
        (*row, prefix_sums[row[1]], prefix_sums[-1]) for row in rows
    }
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_percentiles_are_exact_despite_ties_and_nulls(shuffling):
    values = sorted([7] * 60 + Random(0).choices(range(100), k=141))
    rows = [("a", value) for value in (*values, None)] + [("nulls", None)]
    percentiles = [1, 33, 50, 95, 100]
    result_df = exact_percentiles(
        create_df(shuffling, "g string, v int", rows), ["g"], "v", percentiles
    )
    assert collect_rows(result_df) == [
        ("a", *[values[math.ceil(p * 201 / 100) - 1] for p in percentiles])
    ]


@pytest.mark.parametrize("hot_above", [2, 100])
def test_lag_and_lead_find_adjacent_rows_within_hours_and_across_gaps(
    shuffling, hot_above
):
    minutes = [0, 1, 59, 60, 6_000, 6_001, 30_000]
    rows = [(1, at(minutes=minute), minute) for minute in minutes] + [
        (2, at(minutes=30), -1)
    ]
    history_df = create_df(shuffling, "k int, t timestamp, v int", rows)
    result_df = with_lag_and_lead(history_df, ["k"], "t", ["v"], hot_above)
    next_times = [at(minutes=minute) for minute in minutes[1:]] + [None]
    assert collect_rows(result_df, "k", "ordinal", "previous.v", "next_time") == [
        *zip([1] * 7, range(1, 8), [None, *minutes], next_times),
        (2, 1, None, None),
    ]


@pytest.mark.parametrize("hot_above", [2, 100])
def test_as_of_matches_latest_row_at_or_before_timestamp(shuffling, hot_above):
    history = [(1, at(minutes=minute), minute) for minute in (5, 5, 6, 200)]
    lookups = [(1, at(minutes=minute)) for minute in (4, 5, 7, 7, 100, 199, 200)] + [
        (2, at(9))
    ]
    matched_df = as_of(
        create_df(shuffling, "k int, t timestamp", lookups),
        create_df(shuffling, "k int, t timestamp, v int", history),
        ["k"],
        "t",
        hot_above,
    )
    values = [value for _, _, value in collect_rows(matched_df, "k", "t", "match.v")]
    assert values == [None, 5, 6, 6, 6, 200, None]


def test_connected_components_on_chain_star_and_random_graphs(shuffling):
    rng = Random(0)
    chain = [(n, n + 1) for n in range(400)]
    star = [(600, n) for n in range(500, 700)]
    random_edges = [tuple(rng.choices(range(1_000, 1_300), k=2)) for _ in range(160)]
    edges = [(f"n{a}", f"n{b}") for a, b in chain + star + random_edges]

    components: dict[str, set[str]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    result_df = connected_components(
        create_df(shuffling, "node string, other string", edges)
    )
    assert collect_rows(result_df) == sorted(expected)


def families(seed: int) -> dict[str, set[int]]:
    """Generate duplicates and near-duplicates of a few base sets, with one item shared by half."""
    rng = Random(seed)
    bases = [rng.sample(range(90), rng.choice([1, 4, 10, 30])) for _ in range(8)]
    return {
        f"s{n:02}": {
            item for item in rng.choice(bases) if n % 3 == 0 or rng.random() < 0.9
        }
        | {-1 if n % 2 else rng.randrange(200)}
        for n in range(70)
    }


def make_membership_df(spark, items_by_owner):
    rows = [(owner, item) for owner, items in items_by_owner.items() for item in items]
    return create_df(spark, "owner string, item int", rows)


def make_near_duplicate_sets(
    num_sets: int, size: int, max_changes: int
) -> dict[str, set[int]]:
    """Generate variants of one base set by randomly adding and removing a few items."""
    rng = Random(num_sets)
    diffs = (
        rng.sample(range(2 * size), rng.randint(0, max_changes))
        for _ in range(num_sets)
    )
    return {f"s{n:03}": set(range(size)) ^ set(diff) for n, diff in enumerate(diffs)}


@pytest.mark.parametrize(
    "owned",
    [
        families(0),
        families(1),
        make_near_duplicate_sets(60, 25, 6),
        make_near_duplicate_sets(40, 4, 8),
    ],
    ids=len,
)
def test_top_k_similar_matches_brute_force(spark, owned):
    ranked = sorted(
        (a, -len(shared) / len(owned[a] | owned[b]), -len(shared), b)
        for a, b in permutations(owned, 2)
        if (shared := owned[a] & owned[b])
    )
    expected = [
        (owner, rank, other, -shared, -jaccard)
        for _, candidates in groupby(ranked, key=lambda pair: pair[0])
        for rank, (owner, jaccard, shared, other) in zip((1, 2, 3), candidates)
    ]
    assert (
        collect_rows(overlaps.find_top_k_similar(make_membership_df(spark, owned), 3))
        == expected
    )


def test_top_k_similar_avoids_all_pairs_comparison_of_near_duplicates(
    spark, monkeypatch
):
    calls = []
    block_overlaps = overlaps._block_overlaps
    monkeypatch.setattr(
        overlaps, "_block_overlaps", lambda df: calls.append(df) or block_overlaps(df)
    )
    assert (
        overlaps.find_top_k_similar(
            make_membership_df(spark, make_near_duplicate_sets(300, 300, 6)), 3
        ).count()
        == 900
    )
    assert block_overlaps(calls[0]).count() < 300**2 / 20


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pairs_match_brute_force(spark, threshold):
    item_sets = families(2)
    expected = [
        (a, b, jaccard)
        for a, b in combinations(item_sets, 2)
        if (
            jaccard := len(item_sets[a] & item_sets[b])
            / len(item_sets[a] | item_sets[b])
        )
        >= threshold
    ]
    assert (
        collect_rows(
            sets.find_similar_pairs(make_membership_df(spark, item_sets), threshold)
        )
        == expected
    )
