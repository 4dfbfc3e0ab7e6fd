"""Queries that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from playledger.functions.columns import null_to_zero
from playledger.llm import exact_dedup, quality, secret_scan, simhash, toxicity, warc
from playledger.llm.byte_pairs import ID_BYTES, BytePairTokenizer
from playledger.llm.documents import sanitize_text
from playledger.llm.line_dedup import dedup_lines
from playledger.llm.packing import pack_documents
from playledger.llm.quality_rules import apply_rules
from playledger.sources.tables import table_path
from playledger.sources.workspace import stage, create_work_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


@dataclass(frozen=True)
class LabelTarget:
    """A target ``column`` in ``labels``, with one fold held out by CRC-32 of ``doc_id``."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float = 0.3

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``(doc_id, label)`` for the training folds."""
        labels = read_corpus_table(spark, data_dir, "labels").filter(
            ~self._is_held_out()
        )
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scores: DataFrame) -> DataFrame:
        """Add the holdout flag and predicted label to ``(doc_id, score)`` rows."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self._is_held_out().alias("held_out"), "score", predicted
        )

    def _is_held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)


QUALITY_TARGET = LabelTarget("quality", folds=5, held_out_fold=0)
TOXICITY_TARGET = LabelTarget("toxic", folds=4, held_out_fold=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a discriminant model trained on four of the five label folds."""
    docs = read_corpus_table(spark, data_dir)
    labels = QUALITY_TARGET.training_labels(spark, data_dir)
    return QUALITY_TARGET.report(quality.score_quality(docs, labels))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return exact_dedup.mark_exact_duplicates(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    byte_length = null_to_zero(octet_length("text")).cast("long")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", byte_length.alias("before")
    )
    removed_bytes = (col("before") - byte_length).alias("removed_bytes")
    return dedup_lines(docs).select("doc_id", "text", removed_bytes)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Fingerprints are connected when their Hamming distance is at most 3.
    """
    groups = simhash.group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, with revisit records for duplicates, and read them back."""
    archive_dir = f"{create_work_folder(spark, 'archives')}/pages"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = warc.resolve_revisits(stage(records, "records"), "payload_bytes")
    refers_to = col("original_page_id").alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its text."""
    docs = read_corpus_table(spark, data_dir)
    labels = TOXICITY_TARGET.training_labels(spark, data_dir)
    return TOXICITY_TARGET.report(
        toxicity.score_toxicity(docs, toxicity.ToxicityModel(docs, labels))
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules based on word counts and document- and chunk-level compression ratios."""
    return apply_rules(read_corpus_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer()
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", tokenizer.encode(sanitize_text()).alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        (length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode(col("token_ids")), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end`` and count the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    strong_kinds = secret_scan.STRONG_KINDS
    return secret_scan.scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir), BytePairTokenizer())
