"""Pack documents into training sequences of several allowed lengths.

Only ids and token counts are shuffled. Pieces are hash-partitioned into shards, each representative
of the corpus's length distribution and small enough for one task. Shards are packed independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from playledger.llm.best_fit import pack_best_fit
from playledger.llm.byte_pairs import ID_BYTES, BytePairTokenizer
from playledger.llm.documents import sanitize_text
from playledger.operators.skew import spread_join
from playledger.sources.tasks import ship_package_to_executors
from playledger.sources.workspace import stage

CAPACITIES = (512, 1_024, 2_048, 4_096, 8_192)
SHARD_PIECES = 20_000

_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens"]
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "capacity"]


def estimate_training_costs(
    capacities: Iterable[int] = CAPACITIES,
    overhead: float = 64,
    attention_tokens: float = 24_576,
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    Each sequence has a fixed ``overhead``. Attention cost is quadratic in sequence length and
    doubles the cost at ``attention_tokens``, which is about six times the model's hidden size.
    """
    return {
        capacity: overhead + capacity * (1 + capacity / attention_tokens)
        for capacity in capacities
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Count each document's tokens and apply :func:`pack_lengths`. Null text counts as empty."""
    lengths = docs.select("doc_id", tokenizer.count(sanitize_text()).alias("n_tokens"))
    return pack_lengths(lengths, costs, shard_pieces)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all tokens of ``lengths (doc_id, n_tokens)`` into sequences of the lengths in ``costs``.

    Only documents longer than the longest sequence are split, into full-length pieces and a
    remainder. Returns one row per piece: ``doc_id``, ``piece``, ``token_start`` and ``n_tokens``
    identify it, and ``sequence_id``, ``offset`` and ``capacity`` give its placement. A zero or null
    token count produces an empty piece with a null placement. Rows with null ids and duplicate rows
    are all packed, and other columns are ignored. Ties are broken by id, so the result does not
    depend on input partitioning. Empty input returns no rows.
    """
    costs = estimate_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    ship_package_to_executors()
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    pieces = stage(
        _pieces(lengths.select("doc_id", total_tokens), max(costs)), "pieces"
    )
    nonempty_pieces = pieces.filter("n_tokens > 0")
    n_shards = nonempty_pieces.count() // shard_pieces + 1

    # Duplicate pieces would all hash to one shard, so count them and salt them in batches.
    batch_size = shard_pieces // 20 + 1
    piece_batches = (
        nonempty_pieces.groupBy(*_PIECE_COLUMNS)
        .count()
        .withColumn("lot", explode(sequence(lit(0), col("count") - 1, lit(batch_size))))
        .select(
            *_PIECE_COLUMNS,
            least(col("count") - col("lot"), lit(batch_size)).alias("copies"),
            pmod(xxhash64(*_PIECE_COLUMNS, "lot"), n_shards).alias("shard"),
        )
    )
    placement_schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    )
    placements = piece_batches.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs),
        StructType([*pieces.schema, *placement_schema]),
    )
    return placements.unionByName(
        pieces.filter("n_tokens = 0"), allowMissingColumns=True
    )


def assemble_sequences(
    placements: DataFrame, encoded_docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build each sequence's padded ``token_ids`` and the start ``offsets`` of its pieces.

    ``encoded_docs`` has one row per ``doc_id``, with its packed ``token_ids``. A piece with no
    matching row, including any piece with a null id, is filled with padding.
    """
    pad = lit(pad_id.to_bytes(ID_BYTES, "little"))
    n_bytes = col("n_tokens") * ID_BYTES
    token_ids = substring("token_ids", col("token_start") * ID_BYTES + 1, n_bytes)
    piece = struct("offset", rpad(coalesce(token_ids, pad), n_bytes, pad).alias("ids"))
    return (
        spread_join(placements.filter("n_tokens > 0"), encoded_docs, ["doc_id"], "left")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        )
        .select(
            "sequence_id",
            rpad("ids", col("capacity") * ID_BYTES, pad).alias("token_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(lengths: DataFrame, max_capacity: int) -> DataFrame:
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_capacity))
    return (
        lengths.select("*", posexplode(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", least(col("total") - col("token_start"), lit(max_capacity))
        )
        .select(*_PIECE_COLUMNS)
    )


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("n_tokens", "doc_id", "piece")]
    )
    pieces = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
    sequence_index, offset, capacity = np.array(
        pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    ).T
    sequence_id = (shard["shard"][0].as_py() << 32) + sequence_index
    columns = [*pieces.select(_PIECE_COLUMNS).columns, sequence_id, offset, capacity]
    return pa.table(columns, _PIECE_COLUMNS + _PLACEMENT_COLUMNS)
