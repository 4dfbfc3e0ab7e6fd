"""Predict whether a visitor returns, or submits an email address, in the week after a cutoff.

Both models compute visitor features as of each earlier weekly cutoff, label them with the following
week's outcome, fit a logistic regression, and score visitors at the requested cutoff. Data from the
cutoff onward never leaks into a score; it only populates the outcome column for evaluation. With
under a week of history there is no training data, so every score is 0.5 and a warning is logged.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from playledger.functions.columns import null_to_zero
from playledger.functions.times import utc_day
from playledger.models.features import build_daily_visitor_features
from playledger.sources.workspace import materialize

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7


def return_scores(records: DataFrame, cutoff: date) -> DataFrame:
    """Score the probability that each visitor seen before the cutoff loads a video again."""
    examples = _build_examples(records, cutoff).withColumnRenamed("returned", "label")
    return _fit_and_score(examples, cutoff).withColumnRenamed("label", "returned")


def conversion_scores(records: DataFrame, cutoff: date) -> DataFrame:
    """Score the probability that each visitor anonymous at the cutoff submits an email address."""
    anonymous = _build_examples(records, cutoff).filter(~col("was_identified"))
    scores = _fit_and_score(anonymous.withColumnRenamed("converted", "label"), cutoff)
    return scores.withColumnRenamed("label", "converted")


def _build_examples(records: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and labels for the scoring and training cutoffs (``as_of``)."""
    first_day = records.select(utc_day(F.min("snapshot_ts"))).first()[0] or cutoff
    day_offsets = range(0, max((cutoff - first_day).days, 1), HORIZON_DAYS)
    cutoffs = [cutoff - timedelta(days=offset) for offset in day_offsets]
    days_ago = datediff("as_of", "day")
    is_past = days_ago > 0

    def lookback(value: Column | str, days: int | None = None) -> Column:
        in_window = is_past if days is None else days_ago.between(1, days)
        return when(in_window, col(value) if isinstance(value, str) else value)

    def days_since(day: Column) -> Column:
        return datediff("as_of", day)

    loads = null_to_zero(F.max(lookback("loads")))
    first_seen = F.min(lookback("day"))
    last_load_day = F.max(lookback(when(col("new_loads") > 0, date_sub("day", 1))))
    last_visit = coalesce(
        greatest(last_load_day, F.max(lookback("last_visit"))), first_seen
    )
    raw_features = [
        loads,
        F.max(lookback("plays")),
        F.sum(lookback("new_loads", days=7)),
        F.sum(lookback("new_plays", days=7)),
        F.sum(lookback("new_plays", days=14)),
        count_if(lookback("new_loads", days=14) > 0),
        count(lookback("day", days=14)),
        days_since(last_visit),
        days_since(least(F.min(lookback("first_visit")), first_seen)),
        days_since(F.max(lookback("day"))),
    ]
    return (
        build_daily_visitor_features(records)
        .withColumn("as_of", explode(lit(cutoffs)))
        .filter(days_ago > -HORIZON_DAYS)
        .groupBy("visitor_id", "as_of")
        .agg(
            array(*[log1p(null_to_zero(column)) for column in raw_features]).alias(
                "features"
            ),
            bool_or(lookback("is_identified")).alias("was_identified"),
            (null_to_zero(F.max("loads")) > loads).alias("returned"),
            bool_or(~is_past & col("is_identified")).alias("converted"),
        )
        .filter(col("was_identified").isNotNull())
    )


def _fit_and_score(examples: DataFrame, cutoff: date) -> DataFrame:
    examples = materialize(examples.select("visitor_id", "as_of", "label", "features"))
    training_df = examples.filter(col("as_of") < cutoff)
    scoring_df = examples.filter(col("as_of") == cutoff)

    if training_df.isEmpty():
        logger.warning("no week before %s has examples, so all scores are 0.5", cutoff)
        return scoring_df.select("visitor_id", "label", lit(0.5).alias("score"))

    ml_columns = {
        "label": col("label").cast("double"),
        "features": array_to_vector("features"),
    }
    regression = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-5)
    model = regression.fit(training_df.withColumns(ml_columns))
    # Send only the coefficients to the executors. The model references its session, which Spark
    # cannot serialise once any query in that session has observed metrics.
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    log_odds = sum(terms, lit(model.intercept))
    return scoring_df.select(
        "visitor_id", "label", (1 / (1 + exp(-log_odds))).alias("score")
    )
