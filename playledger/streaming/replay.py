"""Replay historical data through a streaming job, for a backfill or a test run."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from playledger.streaming.job import StreamJob


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay tables through a new job in ``landed_at`` order and return its final result.

    The job starts and stops once per batch, so every run after the first resumes from its
    checkpoint.
    """
    sources = [(df, f"{job.folder}/inbox/{index}") for index, df in enumerate(tables)]
    for batch_filter in _build_landing_time_filters(tables[-1], num_batches):
        for df, path in sources:
            df.filter(batch_filter).write.mode("append").parquet(path)
        job.run(
            *[
                job.spark.readStream.schema(df.schema).parquet(path)
                for df, path in sources
            ]
        )
    return job.read()


def _build_landing_time_filters(df: DataFrame, num_batches: int) -> list[Column]:
    """Build ``landed_at`` filters that cover all times and split ``df`` into near-equal batches."""
    micros_df = df.select(unix_micros("landed_at").alias("micros"))
    quantiles = micros_df.approxQuantile(
        "micros", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    cutoff_filters = [
        col("landed_at") <= timestamp_micros(lit(int(q))) for q in quantiles
    ]
    return [
        curr & ~prev
        for prev, curr in pairwise([lit(False), *cutoff_filters, lit(True)])
    ]
