"""Tests for the bidirectional GRU and language identification."""

import numpy as np
import pytest

from quarterhouse.llm.gru import MARGIN, Gru
from quarterhouse.llm.language import LanguageModel
from quarterhouse.llm.sampling import sample_by_label
from quarterhouse.sources.local import create_local_df
from tests.llm.made_up import LANGUAGES, prose


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Gru(*(weights.astype(np.float64) for weights in Gru.random(3, 2, rng)))
    batch = (
        rng.integers(2, size=(2 * MARGIN + 4, 3)),
        np.array([0, 1, 1]),
        rng.random((4, 3)),
    )
    loss, grads = network.gradient(*batch)
    for weights, grad in zip(network, grads):
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        assert network.gradient(*batch)[0] - loss == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )
        weights -= step


def test_prediction_depends_on_left_and_right_context():
    network = Gru.random(4, 2, np.random.default_rng(0))
    windows = np.zeros((2 * MARGIN + 1, 3), np.uint8)
    windows[MARGIN - 1, 1] = windows[MARGIN + 1, 2] = 9
    assert len(set(network.probabilities(windows)[0, 0])) == 3


def reference_pooled_probabilities(network: Gru, text: str) -> np.ndarray:
    """Average class probabilities over the letters of lowercase ASCII text, in 128-byte windows."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + abs(values))

    def compute_states(window: bytes, direction: int) -> list[np.ndarray]:
        hidden_states = [np.zeros(network.inputs.shape[-1])]
        for byte in window:
            input_proj = network.inputs[:, 256 * direction + byte]
            hidden_proj = hidden_states[-1] @ network.recurrent[:, direction]
            reset, update = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            candidate = softsign(input_proj[2] + reset * hidden_proj[2])
            hidden_states.append(update * hidden_states[-1] + (1 - update) * candidate)
        return hidden_states[1:]

    padded = f"{' ' * MARGIN}{text}{' ' * (128 + MARGIN)}".encode()
    letter_probs = []
    for start in range(0, len(text), 128):
        window = padded[start : start + 128 + 2 * MARGIN]
        forward = compute_states(window, 0)
        backward = compute_states(window[::-1], 1)[::-1]
        for pos in range(MARGIN, MARGIN + 128):
            scores = (
                network.outputs[0] @ forward[pos] + network.outputs[1] @ backward[pos]
            )
            exp_logits = np.exp(scores + network.bias[:, 0])
            letter_probs += [exp_logits / exp_logits.sum()] * chr(window[pos]).isalpha()
    return np.mean(letter_probs, axis=0)


def test_probabilities_match_reference_and_ties_resolve_to_first_language(corpus):
    network = Gru.random(5, 3, np.random.default_rng(1))
    texts = ["a", prose(1, 70).lower()]
    for row in LanguageModel(tuple("abc"), network).identify(corpus(texts)).collect():
        expected = dict(zip("abc", reference_pooled_probabilities(network, row.text)))
        assert row.probabilities == pytest.approx(expected, abs=1e-5)

    uniform_model = LanguageModel(
        tuple("abc"), network._replace(outputs=0 * network.outputs)
    )
    assert uniform_model.identify(corpus(texts)).first().lang_pred == "a"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(prose(seed, 60, "north"), "north") for seed in range(90)]
    rows += [(prose(seed, 60, "south"), "south") for seed in range(10)]
    rows += [(prose(0, 60, "south"), None), ("123", "digits"), (None, "nothing")]
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(examples) -> LanguageModel:
    return LanguageModel.fit(examples, steps=80)


def test_identifies_unseen_texts_regardless_of_length_and_case(model, corpus):
    cases = [
        (lang, prose("new", size, lang))
        for lang in LANGUAGES
        for size in (6, 200, 30_000)
    ]
    cases += [(lang, text.upper()) for lang, text in cases]
    cases += [("und", text) for text in (None, "", "12 + 3", "€ 😀")]
    rows = model.identify(corpus(text for _, text in cases)).orderBy("doc_id").collect()
    assert model.languages == tuple(LANGUAGES)
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(row.score == max(row.probabilities.values()) <= 1 for row in rows)


def test_prediction_uses_full_text_and_segments_cover_every_position(model, corpus):
    prefix = prose(1, 300, "south")
    rest = prose(2, 900)
    [row] = model.segment(model.identify(corpus([f"{prefix} {rest}"]))).collect()
    assert row.lang_pred == "north"
    assert row.probabilities["south"] == pytest.approx(
        len(prefix) / len(row.text), abs=0.06
    )
    labels = [
        segment.lang
        for segment in row.segments
        for _ in range(segment.start, segment.end)
    ]
    assert len(labels) == len(row.text)
    assert labels[: len(prefix)].count("south") > 0.95 * len(prefix)
    assert labels[len(prefix) :].count("north") > 0.95 * len(rest)


def test_sample_is_bounded_balanced_and_invariant_to_partitioning_and_duplicates(
    examples,
):
    labelled_df = examples.where("length(lang) = 5").withColumnRenamed("lang", "label")
    sample = sample_by_label(labelled_df, 4_000)
    for lang in LANGUAGES:
        size = sum(
            len(row["text"].encode())
            for row in sample.to_pylist()
            if row["label"] == lang
        )
        assert 2_000 <= size < 2_600
    duplicates_df = labelled_df.limit(1).selectExpr(
        "explode(array_repeat(text, 5000))", "label"
    )
    assert sample == sample_by_label(
        labelled_df.repartition(2, "text").union(duplicates_df), 4_000
    )


def test_fit_includes_language_with_only_long_texts(spark):
    rows = [(prose(1), "north"), (prose(2, 20_000, "south"), "south")]
    docs = create_local_df(spark, rows, "text string, lang string")
    assert LanguageModel.fit(docs, steps=1, sample_bytes=8_000).languages == (
        "north",
        "south",
    )
