"""Skew-aware joins that distribute a hot key across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playledger.functions.columns import make_unique_name
from playledger.session import get_shuffle_partitions

ROWS_PER_SPLIT = 50_000


def spread_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(lookup, keys, how)`` when ``rows`` may be skewed on the join keys.

    Adaptive query execution (AQE) splits a skewed join partition and replicates the matching lookup
    rows, without a separate pass to count keys. It skips this optimization when the lookup is
    aggregated on the join key or the next step reuses the join's partitioning, both of which are
    common here. Adding a hash of the keys to the join condition avoids both cases.

    Join keys must have the same types on both sides. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``; for all but ``inner``, only the lookup can be broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a spread join cannot keep unmatched lookup rows: {how}")
    hash_col = make_unique_name("_route", [*rows.columns, *lookup.columns])
    rows, lookup = (df.withColumn(hash_col, F.hash(*keys)) for df in (rows, lookup))
    return rows.join(lookup, [hash_col, *keys], how).drop(hash_col)


def semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``wanted``, using all columns of ``wanted`` as join keys."""
    return spread_join(rows, wanted, wanted.columns, "left_semi").select(*rows.columns)


class HotKeys:
    """Detects hot keys, those with more than ``rows_per_split`` rows, in a counting pass."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_split: int = ROWS_PER_SPLIT
    ) -> None:
        self._key_hash = xxhash64(*keys).alias("_key_hash")
        self._splits = (
            rows.groupBy(self._key_hash)
            .count()
            .filter(col("count") > rows_per_split)
            .select("_key_hash", ceil(col("count") / rows_per_split).alias("_splits"))
        )

    def with_splits(self, rows: DataFrame) -> DataFrame:
        """Add ``_splits``, the number of tasks needed for each row's key (1 for non-hot keys)."""
        hashed_df = rows.select("*", self._key_hash)
        return spread_join(hashed_df, self._splits, ["_key_hash"], "left").select(
            *rows.columns, coalesce("_splits", lit(1)).alias("_splits")
        )


def fan_out_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_split: int,
) -> DataFrame:
    """Run a salted inner join for high fan-out keys, where input size understates the work.

    Rows with a hot key are salted on the ``salt_by`` column into splits of about ``rows_per_split``
    rows. Matching ``right_df`` rows are replicated to each split; other keys are not replicated.
    """
    hot_keys = HotKeys(rows, keys, rows_per_split)
    num_splits = col("_splits")
    salt = pmod(xxhash64(salt_by), num_splits)
    all_salts = explode(sequence(lit(0), num_splits - 1))
    salted_df = hot_keys.with_splits(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = hot_keys.with_splits(right_df).select(
        *right_df.columns, all_salts.alias("_salt")
    )
    salted_df = salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys, "_salt"
    )
    return salted_df.hint("merge").join(replicated_df, [*keys, "_salt"]).drop("_salt")
