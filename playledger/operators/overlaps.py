"""Exact top-k set similarity search without comparing every pair of sets that share an item.

Two optimisations prune the pairs generated by duplicates, near-duplicates and very frequent items.

*Delta encoding.* Similar sets form a cluster (``family``), whose core items are those present in
most of its sets. The overlap of two sets in a cluster is the core size, minus the core items each
is missing, plus their shared deltas. They can therefore be compared by their sparse deltas instead
of their full contents. Across clusters, sets are compared by items that occur in multiple clusters.

*Blocking.* Encoded items are bucketed into frequency tiers. A set's block at a tier contains its
items from that tier and all more frequent ones. Two sets have the same overlap as their blocks at
the rarest tier where they share an item, and for equal overlap the smaller set always ranks higher.
So only distinct blocks are compared, and only the few smallest sets per block are candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    log,
    struct,
)

from playledger.functions.columns import total
from playledger.operators.selection import newest, top_k, union_all
from playledger.operators.sets import (
    alias_as_other,
    salted_join,
    fingerprint,
    jaccard,
    find_shared_items,
)
from playledger.operators.skew import spread_join
from playledger.sources.workspace import materialize, stage

# Log base for frequency tiers: owner counts within a tier differ by less than this factor.
TIER_FACTOR = 4


def find_top_k_similar(members: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``owner`` by non-zero Jaccard similarity.

    ``members`` are distinct ``(owner, item)`` rows. Returns ``owner``, ``place``, ``other``,
    ``shared`` and ``jaccard``. Ties are broken by largest overlap, then by lowest ``other``.
    """
    tier = floor(log(float(TIER_FACTOR), "reach")).cast("int")
    items = stage(
        _delta_encode_sets(_assign_clusters(members)).withColumn("tier", tier),
        "differences",
    )

    view_window = Window.partitionBy("view")
    block_key = collect_list(struct("tier", "content")).over(
        view_window.orderBy(desc("tier"))
    )
    blocks = stage(
        items.groupBy("view", "tier")
        .agg(fingerprint("item").alias("content"), total("lacks").alias("lacks"))
        .withColumns({"block": block_key, "lacks": F.sum("lacks").over(view_window)})
        .select("view", "tier", "block", "lacks", "view.owner", "view.size"),
        "blocks",
    )
    representatives = top_k(blocks, ["block"], ["view"], 1).select(
        "view", "tier", "block"
    )
    overlaps = _block_overlaps(spread_join(items, representatives, ["view", "tier"]))

    smallest_sets = top_k(blocks, ["block", "lacks"], ["size", "owner"], k + 1)
    candidates = spread_join(
        overlaps,
        alias_as_other(smallest_sets, "block", "owner", "size", "lacks"),
        ["other_block"],
    ).withColumn("shared", col("shared") - col("other_lacks"))
    top_candidates = top_k(
        candidates, ["block", "shared"], ["other_size", "other_owner"], k + 1
    )
    # Take the max per pair: only the match at its rarest shared tier counts the full overlap.
    pairs = (
        spread_join(blocks, top_candidates, ["block"])
        .filter((col("owner") != col("other_owner")) & (col("shared") > col("lacks")))
        .groupBy("owner", "size", col("other_owner").alias("other"), "other_size")
        .agg(F.max(col("shared") - col("lacks")).alias("shared"))
        .withColumn("jaccard", jaccard(col("shared")))
    )
    ranked = top_k(pairs, ["owner"], [desc("jaccard"), desc("shared"), "other"], k)
    return ranked.select("owner", "place", "other", "shared", "jaccard")


def _assign_clusters(members: DataFrame) -> DataFrame:
    """Return the shared items with their owner's set ``size`` and cluster (``family``).

    Each item votes for the largest set containing it, and each set joins the cluster with the most
    votes from its items. The assignment affects only performance, not the result.
    """
    members = stage(members, "members")
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    items = stage(
        spread_join(find_shared_items(members), sizes, ["owner"], "left"), "items"
    )
    largest_sets = items.groupBy("item").agg(
        F.max(struct("size", "owner"))["owner"].alias("family")
    )
    votes = spread_join(items, largest_sets, ["item"], "left").groupBy(
        "owner", "family"
    )
    clusters = newest(
        votes.agg(F.sum("weight").alias("votes")), ["owner"], ["votes", "family"]
    )
    return stage(
        spread_join(items, clusters.drop("votes"), ["owner"], "left"), "families"
    )


def _delta_encode_sets(items: DataFrame) -> DataFrame:
    """Encode each set as item rows in two views: within-cluster and cross-cluster.

    The within-cluster view contains the set's missing core items (``lacks``), its non-core items,
    and one placeholder item representing the entire core.
    """
    owners = items.select("family", "owner", "size").distinct()
    cluster_sizes = owners.groupBy("family").agg(count("*").alias("kin"))
    item_counts = items.groupBy("family", "item", "weight").agg(
        count("*").alias("holders")
    )
    item_stats = stage(
        spread_join(item_counts, cluster_sizes, ["family"], "left"), "usage"
    )

    core_items = item_stats.filter("2 * holders > kin")
    core = item_stats.filter("kin > 1").groupBy("family", col("kin").alias("reach"))
    core = core.agg(total(expr("if(2 * holders > kin, weight, 0)")).alias("weight"))
    missing = core_items.selectExpr(
        "family", "item", "weight", "kin - holders AS reach", "weight AS lacks"
    )
    expected = salted_join(
        owners, union_all([core, missing.filter("reach > 0")]), "family", by="owner"
    )
    present = spread_join(items, item_stats.drop("weight"), ["family", "item"], "left")
    views = [
        expected.join(items, ["owner", "item"], "left_anti"),
        present.filter("holders > 1 AND 2 * holders <= kin").withColumn(
            "reach", col("holders")
        ),
        present.filter("holders < reach").drop("family"),
    ]
    view = struct("owner", "size", "family")
    item = struct("family", "item")
    key_cols = [view.alias("view"), item.alias("item")]
    return union_all(views).select(*key_cols, "weight", "reach", "lacks")


def _block_overlaps(block_items: DataFrame) -> DataFrame:
    """Count ``shared`` items across all tiers for block pairs that overlap in their rarest tier."""
    block_items = materialize(block_items.select("block", "item", "weight"))
    pair_cols = ["block", "other_block"]
    tier_overlaps = materialize(
        salted_join(
            block_items,
            alias_as_other(block_items, "block", keep=["item"]),
            "item",
            by="block",
        )
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("shared"))
    )

    def truncate_to_tier(block_col: str) -> Column:
        return F.filter(block_col, lambda entry: entry["tier"] >= col("tier")).alias(
            block_col
        )

    common_tier = explode(array_intersect("block.tier", "other_block.tier"))
    pair_tiers = tier_overlaps.withColumn("tier", common_tier).select(
        struct(*pair_cols).alias("pair"), *map(truncate_to_tier, pair_cols)
    )
    pair_tier_overlaps = spread_join(pair_tiers, tier_overlaps, pair_cols)
    pair_totals = pair_tier_overlaps.groupBy("pair").agg(
        F.sum("shared").alias("shared")
    )
    return materialize(pair_totals.select("pair.*", "shared"))
