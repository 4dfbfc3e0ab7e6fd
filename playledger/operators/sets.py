"""Exact set similarity joins that avoid all-pairs comparison.

Sets are represented as distinct ``(owner, item)`` rows and are never collected into arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playledger.functions.numbers import single_bit_mask
from playledger.operators.selection import top_k
from playledger.operators.skew import fan_out_join, spread_join
from playledger.sources.workspace import materialize

# Rows per key at which a fan-out join is salted; much lower than the threshold for a lookup join.
FAN_OUT_ROWS = 256

# Columns holding a set's 256-bit parity signature. Each item flips one bit.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]


def fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into a fingerprint of its ``size`` and a 128-bit hash.

    Nulls are ignored. The hash is order-independent, so large sets can be hashed in parallel.
    """
    hashes = [
        bit_xor(when(col(column).isNotNull(), xxhash64(lit(half), column))).alias(half)
        for half in ("low", "high")
    ]
    return struct(count(column).alias("size"), *hashes)


def find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs ``owner < other`` with a ``jaccard`` similarity of at least ``threshold``.

    Identical sets are deduplicated first. Similar sets must share one of their rarest items, so
    only those generate candidates, which are then verified exactly (prefix filtering; see Xiao,
    Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008). When
    even the rarest items are frequent, a 256-bit signature per set prunes most pairs in the join.
    """
    members = materialize(members)
    signatures = materialize(
        members.groupBy("owner").agg(
            fingerprint("item").alias("content"), *_parity_words("item")
        )
    )
    unique_sets = materialize(top_k(signatures, ["content"], ["owner"], 1))
    summaries = unique_sets.select("owner", "content.size", *_PARITY_COLUMNS)
    items = materialize(
        find_shared_items(spread_join(members, summaries.select("owner"), ["owner"]))
    )

    candidates = materialize(_find_prefix_candidates(items, summaries, threshold))
    candidate_items = salted_join(
        items.select("owner", "item", "weight"), candidates, "owner", by="item"
    )
    similar = (
        candidate_items.join(
            alias_as_other(items, "owner", keep=["item"]), ["other_owner", "item"]
        )
        .groupBy(*candidates.columns)
        .agg(F.sum("weight").alias("shared"))
        .select("owner", "other_owner", jaccard(col("shared")).alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
    self_pairs = unique_sets.select(
        "owner", col("owner").alias("other_owner"), lit(1.0)
    )

    owners = signatures.select(col("owner").alias("copy"), "content")
    owner_map = materialize(
        spread_join(owners, unique_sets, ["content"]).select("owner", "copy")
    )
    left_expanded = materialize(
        salted_join(owner_map, similar.union(self_pairs), "owner", by="copy")
    )
    expanded = salted_join(
        left_expanded,
        alias_as_other(owner_map, "owner", "copy"),
        "other_owner",
        by="copy",
    )
    is_canonical = (col("owner") != col("other_owner")) | (
        col("copy") < col("other_copy")
    )
    return expanded.filter(is_canonical).select(
        least("copy", "other_copy").alias("owner"),
        greatest("copy", "other_copy").alias("other"),
        "jaccard",
    )


def find_shared_items(members: DataFrame) -> DataFrame:
    """Return the rows whose item has multiple owners, with the owner count as ``reach``.

    Items with identical owners are deduplicated to one representative, with their count as
    ``weight``.
    """
    representatives = (
        members.groupBy("item")
        .agg(fingerprint("owner").alias("owners"))
        .filter(col("owners.size") > 1)
        .groupBy("owners")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
        .select("item", "weight", col("owners.size").alias("reach"))
    )
    return spread_join(members, representatives, ["item"])


def _find_prefix_candidates(
    items: DataFrame, summaries: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with the smaller set first."""
    # Window partitions stay small: a set has under sqrt(2 * member rows) distinct reach values.
    frequency_window = Window.partitionBy("owner").orderBy(desc("reach"))
    suffix_sizes = (
        items.groupBy("owner", "reach")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "owner", "reach", F.sum("weight").over(frequency_window).alias("remainder")
        )
        .join(summaries, "owner")
    )

    def in_prefix(min_fraction: float) -> Column:
        return col("remainder") >= col("size") * (min_fraction - 1e-9)

    prefixes = materialize(
        spread_join(
            items, suffix_sizes.filter(in_prefix(threshold)), ["owner", "reach"]
        )
    )
    smaller = prefixes.filter(in_prefix(2 * threshold / (1 + threshold)))
    larger = alias_as_other(prefixes, *summaries.columns, keep=["item"])
    is_ordered = struct("size", "owner") < struct("other_size", "other_owner")
    return (
        salted_join(smaller, larger, "item", by="owner")
        .filter((jaccard(_overlap_upper_bound()) >= threshold) & is_ordered)
        .select("owner", "size", "other_owner", "other_size")
        .distinct()
    )


def _parity_words(column: str) -> list[Column]:
    item_hash = xxhash64(column)
    word_index = pmod(shiftright(item_hash, 6), len(_PARITY_COLUMNS))
    return [
        bit_xor(when(word_index == i, single_bit_mask(item_hash)).otherwise(0)).alias(
            name
        )
        for i, name in enumerate(_PARITY_COLUMNS)
    ]


def _overlap_upper_bound() -> Column:
    """Return an upper bound on set overlap: each differing parity bit implies an unshared item."""
    hamming_dist = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _PARITY_COLUMNS
    )
    return least(
        "size", "other_size", (col("size") + col("other_size") - hamming_dist) / 2
    )


def salted_join(left: DataFrame, right: DataFrame, join_key: str, by: str) -> DataFrame:
    """Perform a fan-out join on ``join_key``, salting hot keys using the ``by`` column."""
    return fan_out_join(left, right, [join_key], by, FAN_OUT_ROWS)


def alias_as_other(
    df: DataFrame, *columns: str, keep: list[str] | None = None
) -> DataFrame:
    """Select ``keep`` unchanged and ``columns`` with an ``other_`` prefix, for pairwise joins."""
    return df.select(
        *(keep or []), *[col(name).alias(f"other_{name}") for name in columns]
    )


def jaccard(overlap: Column) -> Column:
    """Compute Jaccard similarity from ``overlap`` and the ``size`` and ``other_size`` columns."""
    return overlap / (col("size") + col("other_size") - overlap)
