"""Select a representative for each connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.components import connected_components
from playledger.operators.skew import spread_join
from playledger.sources.workspace import stage


def find_group_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node with an edge, find the minimum ``first`` in its connected component.

    ``nodes`` has columns ``(node, first)`` and ``edges`` holds undirected ``(node, other)`` pairs.
    Returns ``node``, ``first`` and the component minimum as ``leader``.
    """
    components = stage(connected_components(edges).drop("size"), "components")
    members = stage(nodes.select("node", "first").join(components, "node"), "members")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return spread_join(members, representatives, ["component"]).select(
        "node", "first", "leader"
    )
