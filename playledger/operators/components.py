"""Connected components by randomised contraction.

Each iteration ranks nodes in a new pseudo-random order, labels every node with the lowest-ranked
node it can reach, and merges nodes with the same label. Using only direct neighbours, this shrinks
any graph by a constant fraction in expectation, so even long chains converge in a logarithmic
number of iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE
2020). This implementation follows all edges buffered in a task, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from playledger.operators.skew import spread_join
from playledger.sources.tasks import ship_package_to_executors
from playledger.sources.workspace import materialize

# Coalesce small partitions up to this many edges, since a task with more edges merges more nodes.
EDGES_PER_TASK = 250_000

# Maximum Arrow batches buffered per task: one million edges with Spark's default batch size.
MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(node, other)``.

    Returns ``node``, ``component`` (the lowest node of its component) and ``size`` for each node
    that has an edge to another node.
    """
    remaining = materialize(_normalize_edges(edges))
    label_maps = [materialize(_assign_labels(remaining, seed=0))]
    while not (
        remaining := materialize(_contract_edges(remaining, label_maps[-1]))
    ).isEmpty():
        label_maps.append(materialize(_assign_labels(remaining, seed=len(label_maps))))

    # Compose the label mappings in reverse, smallest first, so each is joined only once.
    labels = label_maps.pop()
    while label_maps:
        final_labels = labels.select(
            F.col("node").alias("name"), F.col("name").alias("final_name")
        )
        labels = materialize(
            spread_join(label_maps.pop(), final_labels, ["name"], "left").select(
                "node", coalesce("final_name", "name").alias("name")
            )
        )

    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return spread_join(labels, components, ["name"]).select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("node") != F.col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    ship_package_to_executors()
    ranked = edges.coalesce(edges.count() // EDGES_PER_TASK + 1).withColumns(
        {f"{col}_rank": xxhash64(lit(seed), col) for col in ("node", "other")}
    )
    node_type = dict(edges.dtypes)["node"]
    return (
        ranked.mapInPandas(
            _propose_labels, f"node {node_type}, rank bigint, name {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("rank", "name"))["name"].alias("name"))
    )


def _propose_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the lowest-ranked node reachable through the buffered edges."""
    while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
        edges = pd.concat(buffered)
        endpoints = {col: edges[[col, f"{col}_rank"]] for col in ("node", "other")}
        nodes = pd.concat(
            pdf.set_axis(["node", "rank"], axis=1) for pdf in endpoints.values()
        )
        nodes = nodes.drop_duplicates("node").sort_values("rank")
        get_indices = pd.Index(nodes["node"]).get_indexer
        roots = nodes.iloc[
            find_component_roots(
                len(nodes), *(get_indices(edges[col]) for col in endpoints)
            )
        ]
        yield roots.rename(columns={"node": "name"}).assign(
            node=nodes["node"].to_numpy()
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node index in ``range(size)`` to the lowest index in its connected component."""
    parents = np.arange(size)
    while (parents[left] != parents[right]).any():
        roots = np.stack([parents[left], parents[right]])
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge in one join, then drop self-loops and duplicates."""
    endpoints = edges.withColumn("end", explode(array("node", "other")))
    relabelled = (
        spread_join(endpoints, labels.withColumnRenamed("node", "end"), ["end"])
        .groupBy("node", "other")
        .agg(F.min("name").alias("low"), F.max("name").alias("high"))
    )
    return _normalize_edges(
        relabelled.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
