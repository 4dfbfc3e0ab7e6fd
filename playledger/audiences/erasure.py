"""Copy a data folder, excluding visitors who requested erasure (right to be forgotten).

A request specifies a visitor key, an email or both. A key is erased if it is requested, or if any
row pairs it with a requested email; matching is not transitive. Rows with an erased key or a
requested email are dropped. The source is not modified, and erased keys and emails never appear
in reports or logs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from playledger.functions.columns import is_non_empty, null_to_zero, normalize_email
from playledger.functions.documents import parse_objects, quote_fractions
from playledger.operators.selection import union_all
from playledger.operators.skew import spread_join
from playledger.schemas import VISITORS
from playledger.sources.splitting import split_objects
from playledger.sources.tables import read_table, table_path
from playledger.sources.workspace import stage

RAW_FILES = "raw_files"

_TABLES = ("visitor_records", "staged_visitors", "staged_facts")
_VISITOR_IDENTITY_SCHEMA = "struct<visitor_key: string, visitor_email: string>"


def erase(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the filtered tables to a new data folder and report erased and kept counts per unit.

    A unit is a visitors file, a video, or the whole visitor dimension. A visitors file that is not
    a JSON array of objects cannot be filtered, so it is excluded entirely and its counts are null.
    """
    files = read_table(spark, data_dir, RAW_FILES)
    tables = {name: read_table(spark, data_dir, name) for name in _TABLES}
    raw_visitors = stage(_explode_visitor_files(files), "elements")
    requests = read_table(spark, data_dir, "erasure_requests")
    targets = _ErasureTargets(requests, [raw_visitors, *tables.values()])

    flagged_tables = {name: targets.mark(df) for name, df in tables.items()}
    for name, df in flagged_tables.items():
        retained_df = df.filter(~col("is_erased")).select(*tables[name].columns)
        retained_df.write.parquet(table_path(output, name))
    flagged_tables[RAW_FILES] = targets.mark(raw_visitors)
    _erase_from_files(files, flagged_tables[RAW_FILES]).write.parquet(
        table_path(output, RAW_FILES)
    )

    output_tables = {name: read_table(spark, output, name) for name in flagged_tables}
    output_tables[RAW_FILES] = _explode_visitor_files(output_tables[RAW_FILES]).filter(
        col("position").isNotNull()
    )
    return union_all(
        _build_erasure_report(name, flagged_tables[name], output_tables[name])
        for name in flagged_tables
    )


class _ErasureTargets:
    """The identifiers to erase: requested emails, requested keys and keys linked to those emails."""

    def __init__(self, requests: DataFrame, sources: Iterable[DataFrame]) -> None:
        requests = _with_identity_columns(requests)
        self._emails = _stage_distinct_values(requests, "email")
        key_email_pairs = union_all(
            _with_identity_columns(df).select("key", "email") for df in sources
        ).dropna()
        linked_keys = spread_join(key_email_pairs, self._emails, ["email"], "left_semi")
        self._keys = _stage_distinct_values(union_all([requests, linked_keys]), "key")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an ``is_erased`` column that flags rows matching a target key or email."""
        joined_df = spread_join(_with_identity_columns(df), self._keys, ["key"], "left")
        if "visitor_email" not in df.columns:
            return joined_df.withColumn("is_erased", col("named_key").isNotNull())
        joined_df = spread_join(joined_df, self._emails, ["email"], "left")
        return joined_df.withColumn(
            "is_erased", coalesce("named_key", "named_email").isNotNull()
        )


def _with_identity_columns(df: DataFrame) -> DataFrame:
    key = col("visitor_key" if "visitor_key" in df.columns else "visitor_id")
    email = "visitor_email" if "visitor_email" in df.columns else lit("")
    return df.withColumns({"key": key, "email": normalize_email(email)})


def _stage_distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    values = df.filter(is_non_empty(col_name)).select(col_name).distinct()
    return stage(values, "forgotten").withColumn(f"named_{col_name}", lit(True))


def _explode_visitor_files(files: DataFrame) -> DataFrame:
    """Explode visitors files by ``position``. A file with no elements gets one null-position row."""
    visitor_files = files.filter(col("file_path").startswith(f"{VISITORS}/"))
    return (
        visitor_files.select(
            "file_path",
            parse_objects(quote_fractions("body"), _VISITOR_IDENTITY_SCHEMA).alias(
                "people"
            ),
        )
        .withColumn("is_withheld", col("people").isNull())
        .select("*", posexplode_outer("people").alias("position", "person"))
        .select("file_path", "is_withheld", "position", "person.*")
    )


def _erase_from_files(files: DataFrame, flagged_visitors: DataFrame) -> DataFrame:
    """Rewrite only the files with erased visitors, preserving the remaining objects verbatim."""
    affected_files = (
        flagged_visitors.filter("is_erased OR is_withheld")
        .groupBy("file_path", "is_withheld")
        .agg(collect_list("position").alias("erased"))
    )
    affected_files = stage(affected_files, "cuts")
    objects = split_objects(col("body"), lit(True))["objects"]
    retained_positions = array_except(sequence(lit(0), size("objects") - 1), "erased")
    retained_json = array_join(
        transform(retained_positions, lambda pos: col("objects")[pos]), ","
    )
    rewritten_files = (
        files.join(affected_files.filter(~col("is_withheld")), "file_path")
        .withColumn("objects", objects)
        .withColumn("body", concat(lit("["), retained_json, lit("]")))
    )
    return files.join(affected_files, "file_path", "left_anti").unionByName(
        rewritten_files.select(*files.columns)
    )


def _build_erasure_report(
    source: str, flagged_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    unit_by_source = {RAW_FILES: col("file_path"), "staged_visitors": lit("all")}
    unit = unit_by_source.get(source, col("media_id")).alias("unit")
    is_withheld = bool_or("is_withheld") if source == RAW_FILES else lit(False)
    erased_counts = flagged_df.groupBy(unit).agg(
        count_if("is_erased").alias("erased_rows"), is_withheld.alias("is_withheld")
    )
    retained_counts = (
        _with_identity_columns(output_df)
        .groupBy(unit)
        .agg(
            count("*").alias("kept_rows"), count_distinct("key").alias("kept_visitors")
        )
    )

    def build_metric(name: str) -> Column:
        return when(~col("is_withheld"), null_to_zero(name)).alias(name)

    metrics = map(build_metric, ("erased_rows", "kept_rows", "kept_visitors"))
    return erased_counts.join(retained_counts, "unit", "left").select(
        lit(source).alias("source"), "unit", *metrics
    )
