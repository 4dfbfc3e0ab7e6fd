"""Find near-duplicates among distinct normalized lines.

Candidates are first identified from fingerprints and lengths alone. Only their texts are then
fetched and compared, in tiles of bounded size. Each tile skips pairs it has already connected and
emits a spanning forest, so a cluster of near-duplicates costs about one comparison and one edge per
line rather than per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playledger.llm.arrays import slice_by_weight, concat_ranges
from playledger.llm.batches import (
    split_lines,
    slice_by_bytes,
    as_uint64,
    align_batches_to_groups,
)
from playledger.llm.bloom import broadcast_filter, might_contain
from playledger.llm.edit_distance import are_similar
from playledger.llm.groups import find_group_representatives
from playledger.llm.line_prints import NormalizedLines, build_normalization_table
from playledger.llm.line_screen import build_candidate_buckets
from playledger.operators.components import connected_components, find_component_roots
from playledger.operators.skew import spread_join
from playledger.session import get_shuffle_partitions
from playledger.sources.workspace import stage

_FINGERPRINT_COLUMNS = ("low", "high")
_PAIRS_AT_HAND, _CHARACTERS_AT_HAND = 2**16, 2**22

# When sizing tiles, a line counts as one extra line for each multiple of this many bytes.
_LONG_LINE_LENGTH = 8_192


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for treating two lines as near-duplicates.

    The Hamming distance between their 128-bit fingerprints must be at most ``max_distance``, and
    their edit similarity at least ``min_similarity``. Every such pair is found, whichever bits
    differ. ``blocks`` is the number of fingerprint blocks a line's n-grams are distributed across.
    """

    min_similarity: float = 0.8
    blocks: int = 6
    max_distance: int = 32

    def __post_init__(self) -> None:
        if self.blocks not in range(2, 129, 2):
            raise ValueError("blocks must be an even number from 2 to 128")


def find_near_duplicate_lines(
    lines: DataFrame, texts: DataFrame, likeness: SimilarityConfig, tile_lines: int
) -> DataFrame:
    """Return the ``first`` occurrence of each line whose connected component has an earlier line.

    ``lines`` has one ``(key, low, high, length, first)`` row per distinct line of ``texts``.
    """
    candidates = build_candidate_buckets(
        lines, likeness.max_distance, likeness.min_similarity
    )
    node_id = concat_ws(":", F.hex("key"), F.hex("low"))
    members = stage(candidates.drop("length"), "contested").withColumn("node", node_id)
    edges = _build_edges(
        members.drop("first").join(_fetch_line_texts(members, texts), "key"),
        likeness,
        tile_lines,
    )
    nodes = members.select("node", "first").distinct()
    return (
        find_group_representatives(nodes, edges)
        .filter("first != leader")
        .select("first")
    )


def _fetch_line_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``key`` and normalized ``line`` of every bucket member.

    A Bloom filter selects lines during the scan, so the result may include false positives.
    """
    location_keys = members.select(
        col("first.document.text_hash").bitwiseXOR(col("first.number"))
    )
    extract_lines = partial(
        _extract_requested_lines,
        wanted=broadcast_filter(location_keys, members.count()),
    )
    line_texts = texts.select("document.text_hash", "text").mapInArrow(
        extract_lines, "key bigint, line string"
    )
    return line_texts.distinct()


def _build_edges(
    members: DataFrame, likeness: SimilarityConfig, tile_lines: int
) -> DataFrame:
    """Build ``(node, other)`` edges with the same components as the full similarity graph."""
    members = stage(members, "lines")
    members = spread_join(
        members, _count_chunks(members, tile_lines), ["bucket"], "left"
    )
    edges = stage(
        _verify_tiles(members.withColumn("tile", _tile_id(_chunk_id())), likeness),
        "links",
    )
    split_members = stage(members.filter("chunks > 1"), "split")
    if split_members.isEmpty():
        return edges
    return edges.union(
        _verify_tiles(
            _build_cross_chunk_tiles(split_members, edges, tile_lines), likeness
        )
    )


def _count_chunks(members: DataFrame, tile_lines: int) -> DataFrame:
    weight = F.sum(1 + floor(octet_length("line") / _LONG_LINE_LENGTH))
    return members.groupBy("bucket").agg(ceil(weight / tile_lines).alias("chunks"))


def _chunk_id(num_chunks_col: str = "chunks") -> Column:
    """Assign a line to a chunk of its bucket. The hash is salted by bucket so chunks overlap."""
    return pmod(xxhash64("key", "bucket"), col(num_chunks_col))


def _tile_id(*chunk_ids: Column | str) -> Column:
    return xxhash64("bucket", *chunk_ids)


def _build_cross_chunk_tiles(
    split_members: DataFrame, edges: DataFrame, tile_lines: int
) -> DataFrame:
    """Build tiles for pairs that were assigned to different chunks and are not yet connected.

    At least one line of such a pair is an outlier, outside its bucket's largest component. Each
    outlier chunk is therefore paired with every chunk of the bucket. Node ids are replaced with
    their component ids.
    """
    components = connected_components(edges).select("node", "component")
    labeled = split_members.join(components, "node", "left").withColumn(
        "node", coalesce("component", "node")
    )
    labeled = stage(labeled.drop("component"), "named")
    sizes = labeled.groupBy("bucket", "node").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "node"))["node"].alias("node")
    )
    outliers = stage(
        spread_join(labeled, largest, ["bucket", "node"], "left_anti"), "strays"
    )
    chunk_counts = _count_chunks(outliers, tile_lines).withColumnRenamed(
        "chunks", "stray_chunks"
    )

    def replicate(df: DataFrame, num_replicas_col: str) -> DataFrame:
        replica_id = explode(sequence(lit(0), col(num_replicas_col) - 1))
        return spread_join(df, chunk_counts, ["bucket"]).withColumn("copy", replica_id)

    outlier_tiles = replicate(outliers, "chunks").withColumn(
        "tile", _tile_id("copy", _chunk_id("stray_chunks"))
    )
    member_tiles = replicate(labeled, "stray_chunks").withColumn(
        "tile", _tile_id(_chunk_id(), "copy")
    )
    return outlier_tiles.unionByName(member_tiles)


def _verify_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return (
        tiles.select("tile", *_FINGERPRINT_COLUMNS, "node", "line")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_link_tiles, likeness=likeness), "node string, other string"
        )
    )


def _find_candidate_pairs(
    rows: pa.Table, tile_ends: np.ndarray, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield batches of same-tile index pairs within the Hamming distance limit, closest first."""
    halves = [as_uint64(rows[half]) for half in _FINGERPRINT_COLUMNS]
    positions = np.arange(len(rows))
    pair_counts = tile_ends - positions - 1
    for part in slice_by_weight(pair_counts, _PAIRS_AT_HAND):
        left = np.repeat(positions[part], pair_counts[part])
        right = left + 1 + concat_ranges(pair_counts[part])
        distance = sum(np.bitwise_count(bits[left] ^ bits[right]) for bits in halves)
        candidate_idx = np.flatnonzero(distance <= likeness.max_distance)
        candidate_idx = candidate_idx[
            np.argsort(distance[candidate_idx], kind="stable")
        ]
        yield np.stack([left[candidate_idx], right[candidate_idx]], axis=1)


def _extract_requested_lines(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    normalization_table = build_normalization_table()
    for batch in batches:
        texts, row_idx, line_numbers = split_lines(batch["text"])
        location_keys = as_uint64(batch["text_hash"])[row_idx] ^ line_numbers.view(
            np.uint64
        )
        selected = texts.filter(might_contain(wanted.value, location_keys))
        for part in slice_by_bytes(selected):
            lines = NormalizedLines.from_arrow(selected[part], normalization_table)
            normalized = pa.array(lines.normalised(), pa.string())
            yield pa.record_batch(
                {"key": lines.keys().view(np.int64), "line": normalized}
            )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for rows, tile_ends in align_batches_to_groups(batches, "tile"):
        nodes = rows["node"].combine_chunks()
        lines = rows["line"].to_numpy()
        lengths = np.array([*map(len, lines)])
        component_ids = nodes.dictionary_encode().indices.to_numpy()
        edge_batches = [np.empty((0, 2), int)]
        for pairs in _find_candidate_pairs(rows, tile_ends, likeness):
            # The closest pairs usually connect near-duplicates. Increase k for components left unmerged.
            k = 1
            while len(pairs := _filter_unconnected_pairs(pairs, component_ids)):
                is_selected = _is_top_k_edge(component_ids[pairs], k)
                similar = _filter_similar_pairs(
                    pairs[is_selected], lines, lengths, likeness.min_similarity
                )
                while len(similar := _filter_unconnected_pairs(similar, component_ids)):
                    edge_batches.append(
                        similar[_is_top_k_edge(component_ids[similar], 1)]
                    )
                    component_ids = find_component_roots(
                        len(rows), *component_ids[edge_batches[-1]].T
                    )[component_ids]
                pairs, k = pairs[~is_selected], 4 * k
        edges = np.concatenate(edge_batches)
        yield pa.record_batch(
            {"node": nodes.take(edges[:, 0]), "other": nodes.take(edges[:, 1])}
        )


def _filter_unconnected_pairs(
    pairs: np.ndarray, component_ids: np.ndarray
) -> np.ndarray:
    return pairs[np.not_equal(*component_ids[pairs].T)]


def _is_top_k_edge(edges: np.ndarray, k: int) -> np.ndarray:
    """Flag edges among the first ``k`` of either endpoint. For ``k=1`` they form no cycle."""
    endpoints = edges.ravel()
    ranks = np.empty(edges.size, int)
    ranks[np.argsort(endpoints, kind="stable")] = concat_ranges(np.bincount(endpoints))
    return np.minimum(ranks[::2], ranks[1::2]) < k


def _filter_similar_pairs(
    pairs: np.ndarray, lines: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return the index pairs whose lines have an edit similarity of at least ``min_similarity``."""
    parts = slice_by_weight(lengths[pairs].sum(axis=1), _CHARACTERS_AT_HAND)
    masks = [are_similar(lines[pairs[part]].tolist(), min_similarity) for part in parts]
    return pairs[np.concatenate(masks)]
