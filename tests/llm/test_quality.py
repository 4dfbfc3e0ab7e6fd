"""Tests for the quality classifier and quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import base64
import re
from random import Random

import numpy as np
import pytest

from playledger.llm import quality
from playledger.llm.quality import QuadraticDiscriminant, ClassMoments
from playledger.llm.quality_rules import QualityRules, apply_rules, filter_by_rules
from playledger.llm.text_statistics import TextStatistics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def moments(rows: np.ndarray) -> ClassMoments:
    return ClassMoments(len(rows), rows.mean(axis=0), np.cov(rows.T, bias=True))


def junk(seed: int) -> str:
    words = generate_text(seed, 40 + seed).split()
    variants = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:6] * 30)]
    return variants[seed // 4 % 3]


def noise(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def test_scores_match_posteriors_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    samples = [
        rng.normal(size=(size, 4)) @ rng.normal(size=(4, 4)) for size in (30, 70)
    ]
    classes = dict(enumerate(map(moments, samples)))
    points = rng.normal(size=(20, 4))
    pooled_cov = 0.3 * classes[0].covariance + 0.7 * classes[1].covariance

    def unnormalized_posterior(stats: ClassMoments) -> np.ndarray:
        shrunk_cov = 0.6 * (0.8 * stats.covariance + 0.2 * pooled_cov) + 0.4 * np.diag(
            np.diag(pooled_cov)
        )
        distances = (
            (points - stats.mean) @ np.linalg.inv(shrunk_cov) * (points - stats.mean)
        ).sum(axis=1)
        return (
            (stats.count + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    expected = unnormalized_posterior(classes[1]) / (
        unnormalized_posterior(classes[0]) + unnormalized_posterior(classes[1])
    )
    actual = QuadraticDiscriminant(classes, pooling=0.2, shrinkage=0.4).probabilities(
        points
    )
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_distributed_fit_matches_local_fit_and_classifies_unseen_texts(
    shuffling, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", broadcast_ids)
    texts = [generate_text(n, 30 + 3 * n) if n % 4 else junk(n) for n in range(240)]
    docs = documents(shuffling, enumerate(texts))
    labels = create_df(
        shuffling, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(160)]
    )
    features = np.array([*map(TextStatistics(), texts)])
    is_good = np.arange(240) % 4 > 0
    local_model = QuadraticDiscriminant(
        {label: moments(features[:160][is_good[:160] == label]) for label in (0, 1)}
    )

    scores = [score for _, score in collect_rows(quality.score_quality(docs, labels))]
    assert scores == pytest.approx(local_model.probabilities(features), abs=1e-6)
    filtered = quality.filter_by_quality(docs, quality.fit(docs, labels))
    assert collect_rows(filtered) == collect_rows(docs.filter("doc_id % 4 > 0"))


def test_text_statistics_include_end_of_long_text():
    extract_features = TextStatistics()
    assert extract_features(LONG_TEXT + " ###") != extract_features(LONG_TEXT + " aaa")


def test_scores_edge_case_rows_with_one_training_example_per_class(spark):
    labels = create_df(
        spark, LABELS_SCHEMA, [(2, 0), (6, 1), (6, 1), (5, None), (None, 1), (99, 0)]
    )
    docs = create_edge_case_documents(spark)
    scores = collect_rows(quality.score_quality(docs, labels))
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.3 < dict(scores)[6]
    assert (
        quality.filter_by_quality(docs, quality.fit(docs, labels))
        .toArrow()
        .column_names
        == docs.columns
    )


def test_missing_class_warns_and_returns_constant_score(spark):
    with pytest.warns(UserWarning, match="examples"):
        docs = documents(spark, enumerate("ab"))
        labels = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
        scores = dict(collect_rows(quality.score_quality(docs, labels)))
        assert scores == pytest.approx({0: 0.75, 1: 0.75})
        assert collect_rows(quality.score_quality(documents(spark, []), labels)) == []


def reference_counts(text: str) -> tuple:
    def split_words(part: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    words, lines = split_words(text), text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_starts = [
        i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    n_repeated_words = len({i + offset for i in repeated_starts for offset in range(3)})
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_word_counts_match_brute_force(spark):
    rng = Random(5)
    parts = [
        "a ",
        "A ",
        "é😀 ",
        "<#>",
        "\n",
        "a\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "b ",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(250)]
    rule_results = apply_rules(documents(spark, enumerate(texts)))
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert collect_rows(rule_results, *rule_results.columns[:7]) == expected


def test_compression_rules_reject_texts_that_pass_word_count_rules(spark):
    template = " ".join(f"catalogue-entry-number-{n}" for n in range(300))
    cases = {
        generate_text(1, 50): None,
        generate_text(2, 400): None,
        LONG_TEXT: None,
        generate_text(3, 49): "few_words",
        " ".join([generate_text(4, 40)] * 2): "repeated_words",
        template: "repetitive",
        noise(1, 60): "incompressible",
        noise(2, 9_000): "incompressible",
        f"{template} {noise(3, 500)}": "odd_chunks",
    }
    docs = documents(spark, enumerate(cases))
    expected = [(n, reason is None, reason) for n, reason in enumerate(cases.values())]
    assert collect_rows(apply_rules(docs), "doc_id", "kept", "reason") == expected


def test_compression_thresholds_depend_on_text_length():
    (short_low, short_high), (long_low, long_high) = QualityRules().band(
        300
    ), QualityRules().band(10**7)
    assert long_low < 0.25 < short_low and long_high < 0.75 < short_high


def test_rules_handle_edge_case_rows_and_empty_input_without_shuffle(spark):
    docs = create_edge_case_documents(spark)
    assert collect_rows(apply_rules(docs).filter("n_words = 0"), "doc_id", "kept") == [
        (doc_id, False) for doc_id in (None, 1, 2, 3)
    ]
    assert collect_rows(filter_by_rules(docs)) == collect_rows(
        docs.filter("n_chars > 100")
    )
    assert collect_rows(apply_rules(documents(spark, []))) == []
    assert "Exchange" not in get_physical_plan(
        apply_rules(spark.range(9).selectExpr("id doc_id", "id text"))
    )
