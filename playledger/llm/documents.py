"""Column expressions shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from playledger.functions.columns import make_unique_name


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by ``doc_id`` with nulls last. Rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )


def update_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if it exists."""
    temp_col = make_unique_name("edited", docs.columns)
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def get_valid_labels(labels: DataFrame, like: DataFrame) -> DataFrame:
    """Return the distinct ``(doc_id, label)`` rows with a non-null id and a label of 0 or 1.

    ``doc_id`` is cast to its type in ``like``.
    """
    doc_id = col("doc_id").try_cast(like.schema["doc_id"].dataType)
    typed = labels.select(
        doc_id.alias("doc_id"), col("label").try_cast("int").alias("label")
    )
    return typed.filter(col("doc_id").isNotNull() & col("label").isin(0, 1)).distinct()
