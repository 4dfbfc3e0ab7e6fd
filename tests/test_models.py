"""Evaluate models on held-out data. All visitors created by these tests are synthetic."""

from __future__ import annotations

from datetime import datetime, time, timezone
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, xxhash64

from playledger.models import forecast, propensity, queries, robots, suggestions
from playledger.operators.selection import top_k
from playledger.registry import get_all_queries
from playledger.sources.tables import read_table
from playledger.star.records import listings
from tests.support import at, create_df, record, collect_rows

MODEL_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ == queries.__name__
]
CUTOFF_TIME = datetime.combine(queries.CUTOFF, time(), timezone.utc)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def split_visitor_activity_at_cutoff(
    spark, data_dir
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return per-visitor load counts and email flags before the cutoff and in the holdout week."""
    columns = ["visitor_key", "snapshot_ts", "load_count", "visitor_email"]
    records = to_pandas(read_table(spark, data_dir, "visitor_records").select(*columns))
    records["loads"] = records.load_count.where(
        records.load_count.between(0, 2**31 - 1), 0
    )
    records["identified"] = records.visitor_email.fillna("").str.strip(" ") != ""
    days_since_cutoff = (records.snapshot_ts - CUTOFF_TIME).dt.days
    before, after = (
        records[mask].groupby("visitor_key")[["loads", "identified"]].max()
        for mask in (days_since_cutoff < 0, days_since_cutoff.between(0, 6))
    )
    return before, after


def test_return_scores_beat_constant_baseline_on_holdout_week(spark, sample_dir):
    scored = to_pandas(queries.visitor_return_model(spark, sample_dir)).set_index(
        "visitor_id"
    )
    before, after = split_visitor_activity_at_cutoff(spark, sample_dir)
    returned = after.loads.reindex(before.index, fill_value=0) > before.loads
    assert scored.returned.to_dict() == returned.to_dict()
    assert compute_roc_auc(scored.returned, scored.score) >= 0.8
    assert ((scored.score - scored.returned) ** 2).mean() < scored.returned.var(ddof=0)


def test_conversion_scores_meet_auc_and_calibration_targets_on_holdout_week(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    scored = to_pandas(queries.lead_conversion_model(spark, data_dir)).set_index(
        "visitor_id"
    )
    before, after = split_visitor_activity_at_cutoff(spark, data_dir)
    converted = after.identified.reindex(
        before.index[~before.identified], fill_value=False
    )
    assert scored.converted.to_dict() == converted.to_dict()
    assert compute_roc_auc(scored.converted, scored.score) >= 0.75
    assert 0.5 <= scored.score.mean() / scored.converted.mean() <= 2


@pytest.mark.parametrize(
    "model", [propensity.return_scores, propensity.conversion_scores]
)
def test_records_after_cutoff_do_not_leak_into_scores(spark, sample_dir, model):
    records_df = read_table(spark, sample_dir, "visitor_records")
    full_scores, pre_cutoff_scores = (
        dict(collect_rows(model(df, queries.CUTOFF), "visitor_id", "score"))
        for df in (records_df, records_df.where(col("snapshot_ts") < CUTOFF_TIME))
    )
    assert full_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)


def test_return_model_trains_on_sparse_historical_examples(spark):
    engaged = [record(n, "keen", n - 40, load_count=10 * n) for n in range(20)]
    inactive = [record(n + 50, "idle", n - 40, load_count=0) for n in range(20)]
    recent = [record(n + 100, "fresh", n - 6, load_count=10 * n) for n in range(6)]
    records_df = create_df(spark, "visitor_records", engaged + inactive + recent)
    scores = dict(
        collect_rows(
            propensity.return_scores(records_df, at().date()), "visitor_id", "score"
        )
    )
    assert scores["fresh"] > 0.5 > scores["idle"]


def test_missing_training_examples_are_logged(spark, caplog):
    records_df = create_df(spark, "visitor_records", [record(1, "new", -1)])
    assert collect_rows(propensity.return_scores(records_df, at().date())) == [
        ("new", False, 0.5)
    ]
    assert "has examples" in caplog.text


def test_forecast_halves_naive_baseline_error(spark, sample_dir):
    daily = to_pandas(queries.media_play_forecast(spark, sample_dir)).sort_values("day")
    assert (daily.forecast_plays >= daily.last_plays).all()
    assert daily.groupby("media_id").forecast_plays.is_monotonic_increasing.all()
    assert (daily.groupby("media_id").size() == 7).all()
    median_abs_error = (daily.forecast_plays - daily.actual_plays).abs().median()
    assert (
        median_abs_error <= (daily.last_plays - daily.actual_plays).abs().median() / 2
    )


def test_forecast_extrapolates_constant_rate_regardless_of_future_data(spark):
    def make_snapshot(media_id, day, plays):
        return {"media_id": media_id, "snapshot_ts": at(day), "play_count": plays}

    steady = [make_snapshot("steady", day, 1_000 + 10 * day) for day in range(-16, -1)]
    edge_cases = [
        make_snapshot("steady", -1, -5),
        make_snapshot("steady", 0, 10**6),
        make_snapshot("young", -1, 5),
    ]
    forecast_df = forecast.forecast_plays(
        create_df(spark, "media_records", steady * 2 + edge_cases), at().date(), 2
    )
    assert collect_rows(forecast_df) == [
        ("steady", at(0).date(), 980, 10**6, pytest.approx(1_000)),
        ("steady", at(1).date(), 980, None, pytest.approx(1_010)),
    ]


def test_segments_have_lower_inertia_than_load_quintiles(spark, sample_dir):
    visitors = to_pandas(queries.visitor_segments(spark, sample_dir))
    visitors = visitors.sort_values(["loads", "visitor_id"])
    features = np.log1p(visitors[["loads", "plays", "visits"]].to_numpy(float))
    labels = visitors.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert (visitors.groupby(["loads", "plays", "visits"]).segment.nunique() == 1).all()

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(features, 5)
    )
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.9 * baseline_inertia
    )


def test_synthetic_bots_score_above_casual_and_engaged_visitors(spark):
    rng = Random(0)

    def make_history(key, daily_loads, play_rate, ip, browser="Lark"):
        cumulative_loads = np.cumsum(rng.choices(daily_loads, k=10)).tolist()
        client_fields = {"ip": ip, "browser": browser}
        return [
            record(
                0,
                key,
                day,
                load_count=total,
                play_count=int(total * play_rate),
                **client_fields,
            )
            for day, total in enumerate(cumulative_loads)
        ]

    casual_loads = [0, 0, 0, 1, 2]
    histories = [
        make_history(f"casual{n}", casual_loads, rng.random(), f"a{n}")
        for n in range(300)
    ]
    histories += [make_history(f"keen{n}", [3, 6], 0.6, f"b{n}") for n in range(25)]
    histories += [
        make_history(f"office{n}", [0, 0, 1], 0.5, "office") for n in range(12)
    ]
    histories += [make_history(f"robot{n}", [0, 40, 90], 0, "farm") for n in range(7)]
    histories += [
        make_history(f"robot{n}", [50], 0, "farm", "HeadlessLark") for n in range(7, 12)
    ]
    records_df = create_df(
        spark, "visitor_records", [row for rows in histories for row in rows]
    )
    scores = dict(
        collect_rows(robots.compute_bot_scores(records_df), "visitor_id", "score")
    )
    assert {key for key, score in scores.items() if score > 0.5} == {
        f"robot{n}" for n in range(12)
    }


def test_recommendations_recall_held_out_videos_and_exclude_seen_videos(
    spark, monkeypatch
):
    monkeypatch.setattr(suggestions, "CHART_BLOCK", 7)
    rng = Random(0)
    videos = [f"topic{topic}-{n}" for topic in range(10) for n in range(6)]
    videos_by_visitor = {
        f"v{n}": rng.sample(videos[n % 10 * 6 :][:6], 4) for n in range(200)
    }
    interactions = {
        (video, key) for key, seen in videos_by_visitor.items() for video in seen[1:]
    }
    interactions |= {
        ("obscure", "loner"),
        *((video, "collector") for video in videos[2:]),
    }
    stats = [
        {"media_id": m, "snapshot_ts": at(), "play_count": n}
        for n, m in enumerate(videos)
    ]

    recommendations = collect_rows(
        suggestions.recommend_videos(
            create_df(
                spark, "media_id string, visitor_id string", sorted(interactions)
            ),
            create_df(spark, "media_records", stats),
            k=3,
        )
    )
    pairs = {(video, key) for key, _, video, _, _ in recommendations}
    assert not pairs & interactions
    assert (
        np.mean([(seen[0], key) in pairs for key, seen in videos_by_visitor.items()])
        >= 0.9
    )
    assert {video for video, key in pairs if key == "collector"} == set(videos[:2])
    assert [row[2:] for row in recommendations if row[0] == "loner"] == [
        (video, 0.0, "most_played") for video in videos[:-4:-1]
    ]


def test_recommendation_scores_sum_overlap_fractions_across_distinct_audiences(spark):
    rng = Random(1)
    keys = [f"v{n}" for n in range(40)]
    audiences = {
        f"m{n}": frozenset(rng.sample(keys, rng.randint(2, 8))) for n in range(14)
    }
    audiences |= {f"copy{n}": audiences["m0"] for n in range(7)} | {
        "hot": frozenset(keys[:30])
    }
    plays = {video: n for n, video in enumerate(audiences)}

    expected = []
    for key in frozenset().union(*audiences.values()):
        visitor_audiences = {
            audience for audience in audiences.values() if key in audience
        }
        scores = [
            (
                sum(
                    Fraction(len(source & audience), len(source))
                    for source in visitor_audiences
                ),
                plays[video],
                video,
            )
            for video, audience in audiences.items()
            if key not in audience
        ]
        for rank, (score, _, video) in enumerate(sorted(scores, reverse=True)[:5], 1):
            expected.append((key, rank, video, float(round(score, 12))))

    interactions = [
        (video, key) for video, audience in audiences.items() for key in audience
    ]
    stats = [
        {"media_id": m, "snapshot_ts": at(), "play_count": n} for m, n in plays.items()
    ]
    recommendations_df = suggestions.recommend_videos(
        create_df(spark, "media_id string, visitor_id string", interactions),
        create_df(spark, "media_records", stats),
    )
    assert collect_rows(
        recommendations_df, "visitor_id", "place", "media_id", "score"
    ) == sorted(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_listings(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    listings_df = listings(read_table(spark, data_dir, "visitor_records"))
    sampled_df = top_k(
        listings_df, ["visitor_id"], [xxhash64("visitor_id", "media_id")], 2
    )
    holdout_df = sampled_df.where("place = 2 AND pmod(hash(visitor_id), 10) = 0").drop(
        "place"
    )
    stats_df = read_table(spark, data_dir, "media_records")
    recommendations_df = suggestions.recommend_videos(
        listings_df.subtract(holdout_df), stats_df
    )
    popular_df = suggestions._rank_by_popularity(stats_df).where("chart_place <= 10")
    assert (
        holdout_df.join(recommendations_df, listings_df.columns).count()
        > 0.9 * holdout_df.count()
    )
    assert holdout_df.join(popular_df, "media_id").count() < 0.3 * holdout_df.count()


@pytest.mark.parametrize("model", MODEL_QUERIES, ids=lambda model: model.__name__)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, model
):
    result_df = model(spark, awkward_dir)
    empty_df = model(spark, empty_dir)
    numeric_values = to_pandas(result_df.drop("actual_plays")).select_dtypes("number")
    assert len(numeric_values) and np.isfinite(numeric_values).all(axis=None)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
