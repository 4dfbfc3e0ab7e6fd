"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the text hashes that occur more than once, and the second
probes it for every row. Rows that miss the filter are unique and skip the shuffle; the rest are
grouped by their full SHA-256, so false positives never change the result. Hashes are processed in
shards of ``rows_per_filter`` to bound both the filter's size and its false positive rate.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from playledger.llm.batches import map_texts, as_uint64
from playledger.llm.bloom import CAPACITY, broadcast_filter, might_contain
from playledger.llm.documents import sanitize_text
from playledger.operators.selection import top_k
from playledger.operators.skew import spread_join
from playledger.sources.workspace import stage, create_work_folder

# Each task writes one file per shard, so use a few large tasks to avoid many small files.
_ROWS_PER_WRITE_TASK = 20_000_000


def mark_exact_duplicates(
    docs: DataFrame, rows_per_filter: int = CAPACITY
) -> DataFrame:
    """Mark the row to keep in each group of duplicate texts: the one with the largest ``doc_id``.

    Texts of any length are compared in full after lowercasing A-Z; null is treated as empty.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lowercased
    text for every row, ignoring other columns. Null ids rank lowest. Identical rows are counted
    separately, and exactly one row per group is kept. Empty input returns no rows.
    """
    flagged = _flag_duplicate_candidates(docs, rows_per_filter)
    unique = flagged.filter(~col("suspect")).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy("digest").agg(
        F.max(struct("doc_id", "number")).alias("keeper"),
        count("*").alias("group_size"),
    )
    marked_candidates = spread_join(candidates, groups, ["digest"], "left").withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("number") == col("keeper.number")}
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    result = unique.unionByName(marked_candidates.drop("keeper"))
    return result.select("doc_id", "keep_id", "group_size", "kept", digest)


def drop_exact_duplicates(
    docs: DataFrame, rows_per_filter: int = CAPACITY
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all their columns.

    No text is staged. An additional Bloom filter of the candidate hashes from all shards splits the
    rows during the scan, and each task shuffles at most one row per candidate text. Beyond
    ``CAPACITY`` distinct candidate texts, false positives send more unique rows into the shuffle.
    """
    candidates = _flag_duplicate_candidates(docs, rows_per_filter).filter("suspect")
    keys = stage(candidates.select(_digest_key().alias("key")).distinct(), "suspects")
    is_candidate = _probe_bloom_filter(
        broadcast_filter(keys, keys.count()), _digest_key()
    )
    rows = docs.select(struct("*").alias("row"), _text_digest())
    deduplicated = top_k(
        rows.filter(is_candidate), ["digest"], [desc_nulls_last("row.doc_id")], 1
    )
    return (
        rows.filter(~is_candidate)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _flag_duplicate_candidates(docs: DataFrame, rows_per_filter: int) -> DataFrame:
    """Stage each row's ``doc_id`` with a unique row id, digest and candidate duplicate flag."""
    row_id = monotonically_increasing_id().alias("number")
    hashed = stage(docs.select("doc_id", row_id, _text_digest()), "hashed")
    path = f"{create_work_folder(docs.sparkSession, 'copies')}/screened"
    row_count = hashed.count()
    num_shards = row_count // rows_per_filter + 1
    for shard in (
        _write_shards(hashed, row_count, num_shards) if num_shards > 1 else [hashed]
    ):
        bloom_filter = broadcast_filter(
            shard.select(_digest_key()), row_count // num_shards, repeated_only=True
        )
        flagged = shard.withColumn(
            "suspect", _probe_bloom_filter(bloom_filter, _digest_key())
        )
        flagged.write.mode("append").parquet(path)
        bloom_filter.destroy()
    return docs.sparkSession.read.schema(flagged.schema).parquet(path)


def _write_shards(
    hashed: DataFrame, row_count: int, num_shards: int
) -> list[DataFrame]:
    """Write the rows hash-partitioned by digest and return one DataFrame per shard."""
    path = f"{create_work_folder(hashed.sparkSession, 'copies')}/shards"
    sharded = hashed.withColumn("shard", pmod(F.hash("digest"), num_shards))
    sharded.coalesce(row_count // _ROWS_PER_WRITE_TASK + 1).write.partitionBy(
        "shard"
    ).parquet(path)
    sharded = hashed.sparkSession.read.schema(sharded.schema).parquet(path)
    return [
        sharded.filter(col("shard") == shard).drop("shard")
        for shard in range(num_shards)
    ]


def _text_digest() -> Column:
    return map_texts(_compute_digests, sanitize_text(), "binary").alias("digest")


def _digest_key() -> Column:
    return xxhash64("digest")


def _compute_digests(texts: pa.Array) -> list[bytes]:
    return [
        hashlib.sha256(text.lower()).digest()
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _probe_bloom_filter(words: Broadcast, key: Column) -> Column:
    def might_be_duplicate(keys: pa.Array) -> pa.Array:
        return pa.array(might_contain(words.value, as_uint64(keys)))

    return arrow_udf(might_be_duplicate, "boolean")(key)
