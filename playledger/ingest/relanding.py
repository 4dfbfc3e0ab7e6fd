"""Merge re-uploaded raw files without overwriting a valid snapshot with a bad one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, when

from playledger.sources.snapshots import STATUS_OK, classify_files
from playledger.sources.workspace import stage

ACCEPTED_OUTCOMES = ("fills_gap", "repairs", "replaces")


def review(files: DataFrame, relanded: DataFrame) -> DataFrame:
    """Return each relanded file's ``action``, with the old and new record counts where readable.

    The first matching action applies: ``unchanged``; ``unreadable``; ``fills_gap`` if there is no
    old file; ``repairs`` if the old file was unreadable; ``shorter`` if the old file had more
    records, since a lifetime visitor list only grows; otherwise ``replaces``. Old files are parsed
    only if they were re-uploaded.
    """

    def summarize_files(df: DataFrame, alias: str) -> DataFrame:
        summary = struct("status", "record_count", sha2("body", 256).alias("digest"))
        return classify_files(df).select("file_path", summary.alias(alias))

    existing = files.join(relanded.select("file_path"), "file_path", "left_semi")
    old, new = col("old"), col("new")
    action = (
        when(new["digest"] == old["digest"], "unchanged")
        .when(new["status"] != STATUS_OK, "unreadable")
        .when(old.isNull(), "fills_gap")
        .when(old["status"] != STATUS_OK, "repairs")
        .when(new["record_count"] < old["record_count"], "shorter")
        .otherwise("replaces")
    )
    counts = [
        col(side)["record_count"].alias(f"{side}_records") for side in ("old", "new")
    ]
    joined = summarize_files(relanded, "new").join(
        summarize_files(existing, "old"), "file_path", "left"
    )
    return joined.select("file_path", action.alias("action"), *counts)


def merge(files: DataFrame, relanded: DataFrame, output_dir: str) -> DataFrame:
    """Write a copy of ``files`` with accepted uploads upserted, and return the review.

    An upload is accepted if its action is in ``ACCEPTED_OUTCOMES``.
    """
    reviewed = stage(review(files, relanded), "review")
    accepted = reviewed.filter(col("action").isin(*ACCEPTED_OUTCOMES)).select(
        "file_path"
    )
    retained = files.join(accepted, "file_path", "left_anti")
    retained.unionByName(
        relanded.join(accepted, "file_path", "left_semi")
    ).write.parquet(output_dir)
    return reviewed
