"""Group visitors and videos into connected components based on shared values.

Nodes that share a value are linked to the minimum node (the hub) instead of pairwise, so a value
shared by ``n`` nodes produces ``n - 1`` edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playledger.functions.columns import is_non_empty, normalize_email, total
from playledger.operators.components import connected_components
from playledger.operators.skew import spread_join
from playledger.sources.workspace import materialize


def resolve_identities(records: DataFrame, max_keys_per_address: int = 5) -> DataFrame:
    """Resolve visitor keys into people or households by shared email or IP address.

    An IP with more than ``max_keys_per_address`` keys is treated as a gateway and creates no links.
    """
    email = normalize_email("visitor_email").alias("email")
    visitor_attributes = materialize(
        records.filter(is_non_empty("visitor_key"))
        .select(col("visitor_key").alias("node"), email, "ip")
        .distinct()
    )
    join_keys = ["kind", "value"]
    identifiers = (
        visitor_attributes.unpivot("node", ["email", "ip"], *join_keys)
        .filter(is_non_empty("value"))
        .distinct()
    )
    is_linkable = (col("kind") == "email") | (col("holders") <= max_keys_per_address)
    hubs = _find_hub_nodes(identifiers, join_keys).filter(
        is_linkable & (col("holders") > 1)
    )
    components = connected_components(spread_join(identifiers, hubs, join_keys))
    return (
        visitor_attributes.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("visitor_id"),
            _component_id().alias("identity_id"),
            coalesce("size", lit(1)).alias("identity_size"),
        )
    )


def group_media_by_shared_visitors(records: DataFrame) -> DataFrame:
    """Group videos connected by shared visitors, so that reach is additive across groups."""
    media_visitors = materialize(
        records.select(col("media_id").alias("node"), "visitor_key").distinct()
    )
    memberships = media_visitors.filter(is_non_empty("visitor_key"))
    hubs = materialize(_find_hub_nodes(memberships, ["visitor_key"]))
    components = connected_components(spread_join(memberships, hubs, ["visitor_key"]))

    # Attribute each visitor to their minimum media ID so they count exactly once in their group.
    visitor_counts = hubs.groupBy(col("other").alias("node")).agg(
        count("*").alias("visitors")
    )
    media = materialize(
        media_visitors.select("node")
        .distinct()
        .join(components, "node", "left")
        .join(visitor_counts, "node", "left")
        .select(
            col("node").alias("media_id"), _component_id().alias("group_id"), "visitors"
        )
    )
    group_totals = media.groupBy("group_id").agg(
        count("*").alias("group_media"), total("visitors").alias("group_visitors")
    )
    return spread_join(media, group_totals, ["group_id"]).select(
        "media_id", *group_totals.columns
    )


def _find_hub_nodes(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )


def _component_id() -> Column:
    return coalesce("component", "node")
