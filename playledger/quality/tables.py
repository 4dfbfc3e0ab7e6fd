"""Data quality checks for the star schema tables, mostly mirroring warehouse constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)

from playledger.operators.selection import union_all
from playledger.operators.skew import spread_join
from playledger.schemas import (
    DIM_MEDIA,
    DIM_VISITOR,
    FACT_ENGAGEMENT,
    STAR_TABLES,
    StarTable,
)

DIMENSIONS = (DIM_MEDIA, DIM_VISITOR)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including 0 for empty tables."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate dimension keys with their row counts."""
    keys_df = union_all(
        tables[table.name].select(
            lit(table.name).alias("table_name"), col(table.key).alias("key_value")
        )
        for table in DIMENSIONS
    )
    is_null = col("key_value").isNull()
    violation_type = (
        when(is_null, "null_key").otherwise("repeated_key").alias("problem")
    )
    return (
        keys_df.groupBy("table_name", "key_value", violation_type)
        .agg(count("*").alias("row_count"))
        .filter(is_null | (col("row_count") > 1))
    )


def profile_text_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the over-limit value count and maximum length of each length-limited text column."""
    return union_all(
        _profile_table_text_lengths(tables[table.name], table) for table in STAR_TABLES
    )


def find_unmatched_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned fact keys and unreferenced dimension keys.

    Counting both sides in one aggregation avoids join skew and fan-out from duplicate keys.
    """
    keys_df = union_all(
        tables[name].select(
            lit(dimension.name).alias("dimension"),
            col(dimension.key).alias("key_value"),
            lit(name == FACT_ENGAGEMENT.name).alias("in_fact"),
        )
        for dimension in DIMENSIONS
        for name in (FACT_ENGAGEMENT.name, dimension.name)
    )
    counts_df = keys_df.groupBy("dimension", "key_value").agg(
        count_if("in_fact").alias("orphan"), count_if(~col("in_fact")).alias("unused")
    )
    return (
        counts_df.filter(col("key_value").isNull() | (least("orphan", "unused") == 0))
        .unpivot(
            ["dimension", "key_value"], ["orphan", "unused"], "problem", "row_count"
        )
        .filter(col("row_count") > 0)
        .select("dimension", "problem", "key_value", "row_count")
    )


def count_column_changes(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Count the changes per column that upserting ``source_df`` into ``target_df`` would make.

    ``source_df`` must have one row per key. Counts the matched target rows and, among them, the
    values that would be changed, filled in or set to null. Many values set to null suggest that the
    service has dropped a field.
    """
    value_cols = [name for name in source_df.columns if name != key]
    matched_df = spread_join(
        target_df.select(key, struct(*value_cols).alias("old")),
        source_df.select(key, struct(*value_cols).alias("new")),
        [key],
    )

    def count_changes(col_name: str) -> Column:
        old = col("old")[col_name]
        new = col("new")[col_name]
        return struct(
            lit(col_name).alias("column_name"),
            count("*").alias("compared"),
            count_if(old != new).alias("changed"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )

    return _aggregate_to_rows(matched_df, [count_changes(name) for name in value_cols])


def _profile_table_text_lengths(df: DataFrame, table: StarTable) -> DataFrame:
    dtypes = dict(df.dtypes)
    agg_structs = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(limit).alias("max_allowed"),
            count_if(length(name) > limit).alias("too_long"),
            F.max(length(name)).alias("longest"),
        )
        for name, limit in table.limits.items()
        if dtypes.get(name) == "string"
    ]
    return _aggregate_to_rows(df, agg_structs)


def _aggregate_to_rows(df: DataFrame, agg_structs: list[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass, and return each as a row."""
    return df.select(array(*agg_structs).alias("findings")).select(inline("findings"))
