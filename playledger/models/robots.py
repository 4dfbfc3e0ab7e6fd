"""Unsupervised bot detection for visitors.

Spark derives a few binary signals per visitor. None is conclusive alone: engaged users have high
load counts, and offices share an IP address. A Bernoulli mixture with three components (casual,
engaged and bot) is fitted to the signals. The score is the posterior probability of being a bot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from playledger.functions.columns import is_non_empty, null_to_zero, ratio
from playledger.models.features import build_daily_visitor_features
from playledger.operators.skew import spread_join
from playledger.sources.workspace import materialize
from playledger.star.records import filter_keyed_records

# Keywords that identify automated browsers.
BOT_BROWSER_PATTERN = r"(?i)headless|bot\b|crawler|spider"

# A signal is flagged when its metric exceeds this quantile of the non-null values.
OUTLIER_QUANTILE = 0.9

# Initial probability of each signal for casual visitors, engaged visitors and bots.
# These values only determine which mixture component represents which visitor type.
BOT_SIGNALS = {
    "loads_in_bursts": (0.05, 0.3, 0.8),
    "active_most_days": (0.05, 0.6, 0.4),
    "rarely_plays": (0.05, 0.05, 0.9),
    "crowded_address": (0.05, 0.05, 0.8),
    "automated_browser": (0.001, 0.001, 0.5),
}
INITIAL_MIXTURE_WEIGHTS = (0.85, 0.13, 0.02)
BOT_COMPONENT = 2

EM_ITERATIONS = 200


def compute_bot_scores(records: DataFrame) -> DataFrame:
    """Return each visitor's ``loads``, ``plays``, flagged signals (``signs``) and bot ``score``."""
    visitors = materialize(_compute_signal_metrics(records))
    metric_cols = [name for name in BOT_SIGNALS if name != "automated_browser"]
    thresholds = dict(
        zip(
            metric_cols, visitors.approxQuantile(metric_cols, [OUTLIER_QUANTILE], 0.001)
        )
    )
    flags = {
        name: coalesce(col(name) > max(thresholds.get(name, []), default=0), lit(False))
        for name in BOT_SIGNALS
    }
    bitmask = sum(flag.cast("int") * 2**bit for bit, flag in enumerate(flags.values()))

    # Fitting only needs the visitor count for each of the 32 signal patterns.
    counts = dict(visitors.groupBy(bitmask).count().collect())
    bot_probs = _estimate_bot_probabilities(
        np.array([counts.get(mask, 0) for mask in range(2 ** len(BOT_SIGNALS))])
    )
    return visitors.select(
        "visitor_id",
        "loads",
        "plays",
        concat_ws(",", *[when(flag, name) for name, flag in flags.items()]).alias(
            "signs"
        ),
        lit(bot_probs.tolist())[bitmask].alias("score"),
    )


def _compute_signal_metrics(records: DataFrame) -> DataFrame:
    """Compute one numeric column per signal, where higher values are more bot-like."""
    active_days = count_if(col("new_loads") > 0)
    loads = null_to_zero(F.max("loads"))
    plays = null_to_zero(F.max("plays"))
    # A visitor seen on only one day has no daily deltas, so fall back to cumulative loads.
    new_loads = coalesce(F.sum("new_loads"), loads)
    activity_metrics = (
        build_daily_visitor_features(records)
        .groupBy("visitor_id")
        .agg(
            loads.alias("loads"),
            plays.alias("plays"),
            ratio(new_loads, greatest(active_days, lit(1))).alias("loads_in_bursts"),
            (active_days / (count("new_loads") + 2)).alias("active_most_days"),
            (loads / (plays + 1)).alias("rarely_plays"),
        )
    )
    visitor_ips = materialize(
        filter_keyed_records(records)
        .groupBy("visitor_id", "ip")
        .agg(bool_or(col("browser").rlike(BOT_BROWSER_PATTERN)).alias("is_automated"))
    )
    visitors_per_ip = visitor_ips.filter(is_non_empty("ip")).groupBy("ip").count()
    client_metrics = (
        spread_join(visitor_ips, visitors_per_ip, ["ip"], "left")
        .groupBy("visitor_id")
        .agg(
            F.max("count").alias("crowded_address"),
            bool_or("is_automated").cast("int").alias("automated_browser"),
        )
    )
    return activity_metrics.join(client_metrics, "visitor_id")


def _estimate_bot_probabilities(pattern_counts: np.ndarray) -> np.ndarray:
    """Fit the mixture by expectation-maximisation and return each pattern's bot probability."""
    flags = (np.arange(len(pattern_counts))[:, None] >> np.arange(len(BOT_SIGNALS))) & 1
    prior_rates = np.array(list(BOT_SIGNALS.values()))
    prior_weights = np.array(INITIAL_MIXTURE_WEIGHTS)
    rates, weights = prior_rates, prior_weights
    for _ in range(EM_ITERATIONS):
        joint = weights * np.exp(flags @ np.log(rates) + (1 - flags) @ np.log1p(-rates))
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        expected_counts = posteriors * pattern_counts[:, None]
        # The priors act as one pseudo-observation, keeping every rate strictly between 0 and 1.
        rates = (flags.T @ expected_counts + prior_rates) / (
            expected_counts.sum(axis=0) + 1
        )
        weights = (expected_counts.sum(axis=0) + prior_weights) / (
            pattern_counts.sum() + 1
        )
    return posteriors[:, BOT_COMPONENT]
