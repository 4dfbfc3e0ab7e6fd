"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so identical documents cost one row. Two fingerprints within
Hamming distance ``radius`` match on at least one of any ``radius + 1`` disjoint bit blocks, and so
share a bucket. Oversized buckets, caused by corpus size or skew, are split the same way on their
remaining bits (Manku, Jain and Das Sarma, WWW 2007). This caps each bucket at ``bucket_limit``
fingerprints without losing matches. Buckets are compared in bit-sliced form and emit at most one
edge per fingerprint rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from playledger.llm.arrays import majority_bits
from playledger.llm.batches import map_texts, as_uint64, align_batches_to_groups
from playledger.llm.bit_slices import MAX_RADIUS, find_close_pairs
from playledger.llm.documents import document_key, sanitize_text
from playledger.llm.groups import find_group_representatives
from playledger.operators.components import find_component_roots
from playledger.operators.skew import spread_join
from playledger.sources.workspace import stage

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_LIMIT = 2_048
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a ``bigint``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. Text shorter than ``shingle_words``
    words forms a single shingle, and text with no words hashes to zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for
    every row, including duplicates; other columns are ignored. Null and empty texts have
    fingerprint zero and are matched normally. ``component_id`` is null only if every id in the
    component is null. Long texts are not truncated. Empty input returns no rows.
    """
    return _with_representatives(docs, shingle_words, radius, bucket_limit).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept. If several rows tie, exactly one of them is kept.
    """
    grouped = _with_representatives(docs, shingle_words, radius, bucket_limit)
    duplicate_keys = stage(
        grouped.filter("document != leader").select("document").distinct(), "copies"
    )
    dedup_window = Window.partitionBy("document").orderBy("document")
    return (
        docs.select(document_key().alias("document"), struct("*").alias("row"))
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(duplicate_keys, "document", "left_anti")
        .select("row.*")
    )


def build_hamming_edges(
    nodes: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as all pairs within Hamming distance ``radius``.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_limit at least 2**radius"
        )
    return (
        _build_bounded_buckets(nodes, radius, bucket_limit)
        .repartition(_bucket())
        .withColumn("bucket", _bucket())
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_link_buckets, radius=radius), "node bigint, other bigint")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    node = fingerprint(sanitize_text(), shingle_words).alias("node")
    fingerprints = stage(
        docs.select(document_key().alias("document"), node), "fingerprints"
    )
    nodes = stage(
        fingerprints.groupBy("node").agg(F.min("document").alias("first")), "nodes"
    )
    linked_nodes = find_group_representatives(
        nodes, build_hamming_edges(nodes, radius, bucket_limit)
    ).drop("first")
    representatives = nodes.join(linked_nodes, "node", "left").select(
        "node", coalesce("leader", "first").alias("leader")
    )
    return spread_join(fingerprints, representatives, ["node"], "left")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes = []
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes.append(np.fromiter(digests, np.uint64))
    return majority_bits(np.concatenate(hashes), np.array([*map(len, hashes)])).view(
        np.int64
    )


def _bucket() -> Column:
    """Return the bucket key: a hash of ``mask`` and the fingerprint bits it selects."""
    return xxhash64("mask", col("node").bitwiseAND(col("mask")))


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``(node, mask)`` rows that form buckets of at most ``bucket_limit`` nodes.

    Any two nodes within Hamming distance ``radius`` share at least one bucket.
    """
    rows, masks, bounded_dfs = (
        nodes.select("node", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refinements = [(mask, _refine_mask(mask, radius + 1)) for mask in masks]
        mask_map = create_map(
            *(column for pair in refinements for column in _mask_literals(*pair))
        )
        rows = rows.select("node", explode(mask_map[col("mask")]).alias("mask"))
        rows = rows.withColumn("bucket", _bucket())
        bucket_sizes = rows.groupBy("mask", "bucket").count()
        oversized = stage(bucket_sizes.filter(col("count") > bucket_limit), "crowded")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        bounded_dfs.append(
            spread_join(rows, oversized, ["bucket"], "left_anti") if masks else rows
        )
        rows = spread_join(rows, oversized, ["bucket"], "left_semi")
    return reduce(DataFrame.unionByName, bounded_dfs).select("node", "mask")


def _refine_mask(mask: int, blocks: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into blocks, round-robin.

    Returns one mask per block: the original mask with that block's bits set.
    """
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    unset_bits = [bit_value for bit_value in bit_values if not mask & bit_value]
    return [mask + sum(unset_bits[block::blocks]) for block in range(blocks)]


def _mask_literals(mask: int, refined_masks: list[int]) -> tuple[Column, Column]:
    return lit(mask).cast("long"), lit(refined_masks).cast("array<long>")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, bucket_ends in align_batches_to_groups(batches, "bucket"):
        nodes = as_uint64(batch["node"])
        indices = np.arange(len(batch))
        roots = indices
        for left, right in find_close_pairs(nodes, bucket_ends, radius):
            roots = find_component_roots(len(batch), roots[left], roots[right])[roots]
        is_non_root = roots != indices
        signed_nodes = nodes.view(np.int64)
        yield pa.record_batch(
            {
                "node": signed_nodes[is_non_root],
                "other": signed_nodes[roots[is_non_root]],
            }
        )
