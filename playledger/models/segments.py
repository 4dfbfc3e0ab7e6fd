"""Behavioural segmentation of visitors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit, log1p

from playledger.functions.columns import null_to_zero
from playledger.functions.numbers import valid_count_or_null
from playledger.sources.workspace import materialize
from playledger.star.records import filter_keyed_records

FEATURE_COLUMNS = ["loads", "plays", "visits"]


def segment_visitors(
    records: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster visitors with k-means on log-transformed loads, plays and visits.

    Segments are numbered from 0 in ascending order of loads. Many visitors have identical features,
    so the model is fitted to the distinct feature vectors, weighted by visitor count.
    """
    visitors = materialize(
        filter_keyed_records(records)
        .groupBy("visitor_id")
        .agg(
            null_to_zero(F.max(valid_count_or_null("load_count"))).alias("loads"),
            null_to_zero(F.max(valid_count_or_null("play_count"))).alias("plays"),
            count_distinct("last_active_at").alias("visits"),
        )
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))

    vector = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    points = materialize(visitors.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", vector
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-2, seed=seed
    ).fit(points)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(visitors.withColumn("features", vector)).select(
        *visitors.columns, segment_ids[col("prediction")].alias("segment")
    )
