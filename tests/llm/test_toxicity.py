"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import deobfuscation
from playledger.llm.char_model import NUM_CONTEXTS, NUM_SYMBOLS, fit_ngram_costs
from playledger.llm.deobfuscation import LatticeDecoder, build_lattice
from playledger.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["idiot", "loser", "worthless", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!D!OT!!": "idiot",
    "id*ot": "idiot",
    "i d i o t": "idiot",
    "i.d.i.o.t.": "idiot",
    "id\u200biot": "idiot",
    "ｉｄｉｏｔ": "idiot",
    "idiooooooot": "idiot",
    "stuupid": "stupid",
    "wort hless": "worthless",
    "w0rth|e$$": "worthless",
    "worthlesssss": "worthless",
    "1 0 s 3 r": "loser",
    "$ - t - u - p - 1 - d": "stupid",
    "l000000ser": "loser",
    "s t u p i d l o s e r": "stupid loser",
}


def generate_toxic_text(seed: int, *words: str) -> str:
    return " ".join(
        f"{generate_text((seed, index), 30)} {word}" for index, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    toxic_rows = [
        (n, generate_toxic_text(n, INSULTS[n % 4], INSULTS[n // 4 % 4]))
        for n in range(200)
    ]
    docs_df = documents(
        spark, toxic_rows + [(n, generate_text(n, 60)) for n in range(200, 1_000)]
    )
    return docs_df, create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 200)) for n in range(1_000)]
    )


@pytest.fixture(scope="module")
def costs(corpus) -> np.ndarray:
    return fit_ngram_costs(corpus[0])


@pytest.fixture(scope="module")
def restorer(costs) -> LatticeDecoder:
    return LatticeDecoder(costs)


def test_ngram_probabilities_sum_to_one_per_context(costs):
    assert np.exp(-costs).reshape(NUM_CONTEXTS, NUM_SYMBOLS)[1:].sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_restores_obfuscated_word(restorer, disguise):
    assert restorer.restore([f"The {disguise} was"]) == [
        f"the {OBFUSCATED_INSULTS[disguise]} was"
    ]


def test_plain_text_loses_only_case_punctuation_and_numbers(restorer):
    text = generate_text("unseen", 2_000)
    assert restorer.restore([f"{text} 2024 | (17)"]) == [text.lower().replace(".", "")]


def test_restore_is_independent_of_chunk_size(restorer, monkeypatch):
    text = generate_toxic_text(1, *OBFUSCATED_INSULTS)
    expected = restorer.restore([text, "", text])
    monkeypatch.setattr(deobfuscation, "_CHARS_AT_HAND", 20)
    assert restorer.restore([text, "", text]) == expected


@pytest.mark.parametrize("token", ["1d.10t", "l00_ser", "b*.b11", "$$.7"])
def test_viterbi_finds_minimum_cost_path(restorer, costs, token):
    def compute_path_cost(path) -> float:
        context, total = 0, 0.0
        for char, symbol, cost, repeat_cost in path:
            if repeat_cost:
                total += cost + (
                    repeat_cost if 0 < symbol == context % NUM_SYMBOLS else np.inf
                )
            elif char:
                total += cost + float(costs[context * NUM_SYMBOLS + symbol])
                context = (
                    (context * NUM_SYMBOLS + symbol) % NUM_CONTEXTS if symbol else 0
                )
            else:
                total += cost
        return total

    steps = [
        [
            (*candidate, repeat)
            for candidate in candidates
            for repeat in (0, repeat_cost)
        ]
        for candidates, repeat_cost in build_lattice(token)
    ]
    assert restorer.decode(token)[0] == pytest.approx(
        min(map(compute_path_cost, product(*steps)))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("iod10 .!*$_\n\té😀", max_size=12), min_size=1, max_size=5))
def test_restore_is_independent_of_other_texts_in_batch(restorer, texts):
    restored = restorer.restore(texts)
    assert restored == [restorer.restore([text])[0] for text in texts]
    assert all(word.isalpha() for text in restored if text for word in text.split(" "))


@pytest.mark.parametrize("max_examples", [400, 10_000])
def test_model_trained_on_plain_text_detects_obfuscated_insults(
    spark, corpus, max_examples
):
    toxic_texts = [
        generate_toxic_text(-n, insult, insult)
        for n, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic_texts.append(
        f"{generate_text('long', 20_000)} {' '.join(OBFUSCATED_INSULTS)}"
    )
    docs_df = documents(
        spark, enumerate(toxic_texts + [generate_text(-n, 10 * n) for n in range(60)])
    )
    scores = collect_rows(score_toxicity(docs_df, ToxicityModel(*corpus, max_examples)))
    assert [n for n, score in scores if score >= 0.3] == list(range(len(toxic_texts)))


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (4, 1), (4, 1), (5, 0), (6, None), (None, 1)]
    )
    scores = collect_rows(score_toxicity(docs_df, ToxicityModel(docs_df, labels_df)))
    assert [score for _, score in scores] == pytest.approx(
        [1 / 3] * len(EDGE_CASE_TEXTS)
    )


def test_empty_training_set_warns_and_yields_constant_model(spark):
    with pytest.warns(UserWarning, match="examples"):
        model = ToxicityModel(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
    assert collect_rows(score_toxicity(documents(spark, [(1, "1d10t")]), model)) == [
        (1, 0.5)
    ]
