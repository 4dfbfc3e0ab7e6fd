"""Recommend videos to visitors using item-based collaborative filtering on audience overlap.

The service lists an account's visitors under each of its videos, so the fact table records audience
membership, not views. Videos with identical audiences form a *class*, and visitors with identical
classes form a *profile*. A video's score is the fraction of a class's audience that is also in the
video's audience, summed over the visitor's classes. Duplicate audiences therefore count once, and
the cost scales with the number of class pairs that share a visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from playledger.functions.numbers import is_valid_count
from playledger.operators.ranking import with_running_totals
from playledger.operators.selection import top_k, union_all
from playledger.operators.sets import alias_as_other, salted_join, fingerprint
from playledger.operators.skew import spread_join
from playledger.sources.workspace import stage

# Explode popularity ranks in blocks of this size to limit skew from visitors with many listings.
CHART_BLOCK = 10_000


def recommend_videos(listings: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` videos per visitor, excluding those the visitor is already listed for.

    The most played videos win ties and fill any slots left after videos with a positive ``score``;
    ``basis`` records the source of each recommendation. Avoids a cross join of visitors and videos.
    """
    listings = stage(listings, "listings")
    popularity = stage(_rank_by_popularity(stats), "chart")
    videos = stage(_classes(listings), "classes")
    classes = videos.filter(col("media_id") == col("class"))
    members = stage(spread_join(listings, classes, ["media_id"]), "members")
    visitors = stage(_build_profiles(members), "profiles")
    top_videos = _select_top_videos(
        _score_classes(members, visitors), videos, popularity, k
    )
    similar = spread_join(
        visitors.select("visitor_id", "profile"), top_videos, ["profile"]
    )

    # For a visitor listed for n videos, the n + k most popular include at least k new ones.
    ranks = _explode_ranks(
        visitors.select("visitor_id", (col("videos") + k).alias("depth"))
    )
    popular = spread_join(
        ranks.withColumnRenamed("rank", "chart_place"), popularity, ["chart_place"]
    )
    candidates = (
        union_all([similar, popular, listings.withColumn("is_listed", lit(True))])
        .groupBy("visitor_id", "media_id")
        .agg(
            coalesce(F.max("score"), lit(0.0)).alias("score"),
            F.min("chart_place").alias("chart_place"),
            bool_or("is_listed").alias("is_listed"),
        )
        .filter(col("is_listed").isNull())
    )
    order = [desc("score"), asc_nulls_last("chart_place"), "media_id"]
    basis = when(col("score") > 0, "similar_audience").otherwise("most_played")
    return top_k(candidates, ["visitor_id"], order, k).select(
        "visitor_id", "place", "media_id", "score", basis.alias("basis")
    )


def _classes(listings: DataFrame) -> DataFrame:
    """Return each video's ``class`` (lowest media ID), ``copies`` count and ``audience`` size."""
    audiences = listings.groupBy("media_id").agg(
        fingerprint("visitor_id").alias("list")
    )
    classes = audiences.groupBy("list").agg(
        F.min("media_id").alias("class"), count("*").alias("copies")
    )
    return spread_join(audiences, classes, ["list"]).select(
        "media_id", "class", "copies", col("list.size").alias("audience")
    )


def _build_profiles(members: DataFrame) -> DataFrame:
    """Return each visitor's ``profile`` (lowest visitor ID) and ``videos`` and ``peers`` counts."""
    visitors = members.groupBy("visitor_id").agg(
        fingerprint("class").alias("classes"), F.sum("copies").alias("videos")
    )
    profiles = visitors.groupBy("classes").agg(
        F.min("visitor_id").alias("profile"), count("*").alias("peers")
    )
    return spread_join(visitors, profiles, ["classes"]).drop("classes")


def _score_classes(members: DataFrame, visitors: DataFrame) -> DataFrame:
    """Score classes by audience overlap for each ``profile``, excluding its own classes."""
    profiles = visitors.filter(col("visitor_id") == col("profile"))
    memberships = spread_join(members, profiles, ["visitor_id"])
    memberships = stage(
        memberships.select("profile", "peers", "class", "audience"), "held"
    )
    # Decimal sums are order-independent, so ties do not depend on partitioning.
    overlap_ratio = (F.sum("peers") / F.max("audience")).cast("decimal(20, 18)")
    overlaps = (
        salted_join(
            memberships,
            alias_as_other(memberships, "class", keep=["profile"]),
            "profile",
            by="class",
        )
        .groupBy("class", "other_class")
        .agg(overlap_ratio.alias("share"))
    )
    score = F.round(F.sum("share"), 12).cast("double")
    is_member = bool_or(col("class") == col("other_class"))
    return (
        salted_join(
            memberships.select("profile", "class"),
            stage(overlaps, "shares"),
            "class",
            by="profile",
        )
        .groupBy("profile", "other_class")
        .agg(score.alias("score"), is_member.alias("is_held"))
        .filter(~col("is_held"))
        .select("profile", col("other_class").alias("class"), "score")
    )


def _select_top_videos(
    scores: DataFrame, videos: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` videos per profile.

    Videos in a class have the same score, so only the ``k`` most played per class are candidates.
    """
    by_plays = [asc_nulls_last("chart_place"), "media_id"]
    candidates = top_k(
        spread_join(videos, popularity, ["media_id"], "left"), ["class"], by_plays, k
    )
    scored = spread_join(scores, candidates.drop("place"), ["class"])
    top_videos = top_k(scored, ["profile"], [desc("score"), *by_plays], k)
    return top_videos.select("profile", "media_id", "score", "chart_place")


def _explode_ranks(depths: DataFrame) -> DataFrame:
    """Generate one row per visitor and ``rank``, from 1 through the visitor's ``depth``."""
    block_start = explode(sequence(lit(1), "depth", lit(CHART_BLOCK)))
    block_end = least(col("first") + CHART_BLOCK - 1, "depth")
    blocks = depths.withColumn("first", block_start).repartition("visitor_id", "first")
    return blocks.select(
        "visitor_id", explode(sequence("first", block_end)).alias("rank")
    )


def _rank_by_popularity(stats: DataFrame) -> DataFrame:
    """Assign each video a unique, 1-based rank (``chart_place``) by descending lifetime plays."""
    plays = (
        stats.filter(is_valid_count("play_count"))
        .groupBy("media_id")
        .agg(max_by("play_count", "snapshot_ts").alias("plays"), lit(1).alias("videos"))
    )
    ranked = with_running_totals(plays, struct(-col("plays"), "media_id"), ["videos"])
    return ranked.select("media_id", col("running_videos").alias("chart_place"))
