"""Tests for the conditional random field (CRF) and the toxicity model, using synthetic insults."""

import itertools
import random

import numpy as np
import pytest

from quarterhouse.llm.crf import FEATURE_BITS, TokenSequences, Crf
from quarterhouse.llm.toxicity import ToxicityModel
from quarterhouse.sources.local import create_local_df
from tests.llm.made_up import prose, words

INSULTS = ["grumblefuzz", "dökkwit", "zazzvex"]


def enumerate_tagging_probabilities(
    model: Crf, feature_ids: list[int]
) -> dict[tuple, float]:
    """Compute the probability of every tagging of a sequence by brute force."""
    scores = {
        tags: model.weights[feature_ids] @ tags
        + model.transitions[(0, *tags[:-1]), tags].sum()
        for tags in itertools.product((0, 1), repeat=len(feature_ids))
    }
    log_partition = np.logaddexp.reduce(list(scores.values()))
    return {tags: np.exp(score - log_partition) for tags, score in scores.items()}


@pytest.fixture
def field() -> Crf:
    rng = np.random.default_rng(1)
    return Crf(rng.normal(0, 2, 16), rng.normal(0, 1, (2, 2)))


def test_marginals_match_brute_force_enumeration(field):
    sequences = [[3], [0, 5, 9, 2, 2, 7, 1], [4, 4], [8, 15, 6]]
    is_start = [i == 0 for feature_ids in sequences for i in range(len(feature_ids))]
    expected = [
        sum(
            prob * np.array(tags)
            for tags, prob in enumerate_tagging_probabilities(
                field, feature_ids
            ).items()
        )
        for feature_ids in sequences
    ]
    batch = TokenSequences(np.concatenate(sequences)[None], np.array(is_start))
    assert field.marginals(batch) == pytest.approx(np.concatenate(expected))


def test_gradient_matches_finite_differences(field):
    feature_ids, tags = [0, 1, 2, 3], (0, 1, 1, 0)
    gradients = field.gradient(
        TokenSequences(np.array([feature_ids]), np.arange(4) == 0), np.array(tags, bool)
    )
    for parameters, gradient in zip((field.weights, field.transitions), gradients):
        for index in np.ndindex(gradient.shape):
            log_likelihood = np.log(
                enumerate_tagging_probabilities(field, feature_ids)[tags]
            )
            parameters[index] += 1e-6
            loss_delta = log_likelihood - np.log(
                enumerate_tagging_probabilities(field, feature_ids)[tags]
            )
            assert loss_delta / 1e-6 == pytest.approx(gradient[index], abs=1e-4)


def test_document_score_aggregates_token_marginals(corpus, field):
    """With uniform weights, each token's nine features sum to the same emission score."""
    coefficients = np.array([-2.0, 0.7, 0.4, 1.5])
    model = ToxicityModel(
        Crf(np.full(1 << FEATURE_BITS, 0.1), field.transitions), coefficients
    )
    for row in model.score(
        corpus(["one", "Two, or three?", "a b c d e f g"])
    ).collect():
        n_tokens = len(row.text.split())
        tagging_probs = enumerate_tagging_probabilities(
            Crf(np.array([0.9]), field.transitions), [0] * n_tokens
        )
        marginals = sum(prob * np.array(tags) for tags, prob in tagging_probs.items())
        marginal_sum = marginals.sum()
        marginal_max = marginals.max()
        features = [
            1,
            np.log1p(marginal_sum),
            np.log1p(200 * marginal_sum / (n_tokens + 50)),
            marginal_max,
        ]
        assert row.score == pytest.approx(1 / (1 + np.exp(-coefficients @ features)))


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, 100)
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(100), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    """Fit a model on a corpus where every fifth document is toxic and one label in 30 is flipped."""
    docs = corpus(
        prose(seed, 100) if seed % 5 else insulting(seed) for seed in range(300)
    )
    labels = [(seed, int((seed % 5 == 0) != (seed % 31 == 1))) for seed in range(300)]
    labels += [(None, 1), (7, None), (10_000, 1)]
    return ToxicityModel.fit(
        docs, create_local_df(spark, labels, "doc_id long, toxic int")
    )


def test_classifies_unseen_documents(model, corpus):
    texts = [
        *map(insulting, range(400, 420)),
        *map(prose, range(500, 520)),
        prose(0, 20_000),
        "",
    ]
    scored = model.score(corpus(texts)).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scored] == [True] * 20 + [False] * 22
    assert all(0 <= row.score <= 1 for row in scored)


def test_spans_use_code_point_offsets_through_end_of_text(model, corpus):
    text = f"😀 “Dökkwit!” {prose(1, 5_000)} ZAZZVEX grumblefuzz"
    [row] = model.score(corpus([text])).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "Dökkwit",
        "ZAZZVEX grumblefuzz",
    ]
