"""Tests for the context-mixing model and its unigram baseline."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from quarterhouse.llm.byte_model import ByteModel
from quarterhouse.llm.contexts import unpack_states
from quarterhouse.llm.mixing import HISTORY_BYTES, CONTEXT_ORDERS, Mixer, encode_states
from quarterhouse.llm.unigram import UnigramModel
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import prose

TRAINING = [prose(seed, 300) for seed in range(60)]


@pytest.fixture(scope="module")
def model(corpus) -> ByteModel:
    return ByteModel.fit(corpus(TRAINING), shard_events=4_000)


def bits_per_byte(model: ByteModel, docs) -> list[float]:
    return [row.bits_per_byte for row in model.score(docs).orderBy("doc_id").collect()]


def extract_events(text: str | None) -> np.ndarray:
    padded = b"\xff" * HISTORY_BYTES + (text or "").encode().lower() + b"\xff"
    return np.array(
        [
            int.from_bytes(ngram, "little")
            for ngram in plain.sliding_windows(padded, HISTORY_BYTES + 1)
        ]
    )


def look_up_states(model: ByteModel, events: np.ndarray) -> np.ndarray:
    unique_events, inverse = np.unique(events, return_inverse=True)
    rows = [(event, 1) for event in unique_events.tolist()]
    events_df = create_local_df(model.seen.sparkSession, rows, "event long, times long")
    return unpack_states(
        model.counts.look_up(events_df).toArrow().sort_by("event")["states"]
    )[..., inverse]


def test_fit_counts_every_bit_for_each_context_order(model):
    def context_bit_pairs(event: int, order: int) -> list[tuple]:
        *history, byte = event.to_bytes(HISTORY_BYTES + 1, "little")
        bits = f"{byte:08b}"
        return [((bytes(history[-order:]), bits[:i]), bits[i]) for i in range(8)]

    events = np.concatenate([extract_events(text) for text in TRAINING]).tolist()
    event_table = model.seen.toArrow()
    assert dict(
        zip(event_table["event"].to_pylist(), event_table["times"].to_pylist())
    ) == Counter(events)
    stored_states = unpack_states(event_table["states"]), unpack_states(
        event_table["others"]
    )
    for order, states, leave_one_out_states in zip(
        CONTEXT_ORDERS, *stored_states, strict=True
    ):
        pair_counts = Counter(
            pair for event in events for pair in context_bit_pairs(event, order)
        )
        assert pair_counts.total() == 8 * len(events)
        pairs = [
            pair
            for event in event_table["event"].to_pylist()
            for pair in context_bit_pairs(event, order)
        ]
        counts = np.float32(
            [[pair_counts[context, bit] for bit in "01"] for context, _ in pairs]
        )
        one_hot = np.float32(
            [[observed == bit for bit in "01"] for _, observed in pairs]
        )
        assert (states.T.ravel() == encode_states(counts)).all()
        assert (leave_one_out_states.T.ravel() == encode_states(counts - one_hot)).all()


def test_unseen_contexts_do_not_collide_with_training_contexts(corpus):
    # These synthetic random letters produce over a million highest-order contexts.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    model = ByteModel.fit(corpus([noise]))
    # No training context contains a digit, so permuting digits after the first must not change the score.
    texts = [
        "0" + "".join(random.Random(seed).sample("123456789", 9)) for seed in range(5)
    ]
    assert len(set(bits_per_byte(model, corpus(texts)))) == 1


def test_scores_do_not_depend_on_which_events_are_broadcast(model, corpus):
    docs = corpus([*TRAINING[:3], prose("new", 300), prose(1, 30, "south"), "", None])
    no_broadcast, partial_broadcast, full_broadcast = (
        model.score(docs.union(docs), broadcast_limit).orderBy("doc_id").collect()
        for broadcast_limit in (0, 20_000, 1 << 20)
    )
    assert no_broadcast == partial_broadcast == full_broadcast
    assert [row.bits_per_byte for row in full_broadcast[::2]] == bits_per_byte(
        model, docs
    )


@pytest.mark.parametrize("history", [b" the ", b"\xff" * 5, b"q#7zz"])
def test_next_byte_probabilities_sum_to_one(model, history):
    events = int.from_bytes(history, "little") | np.arange(256) << 8 * HISTORY_BYTES
    bits = model.mixer.cost(look_up_states(model, events), events)
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_bits_per_byte_is_lower_for_in_domain_text_and_trained_mixer(model, corpus):
    unseen = prose("new", 2_000)
    shuffled = "".join(random.Random(0).sample(unseen, len(unseen)))
    docs = corpus([unseen, unseen.upper(), shuffled, prose("new", 300, "south")])
    in_domain, uppercase, *out_of_domain = bits_per_byte(model, docs)
    assert in_domain == uppercase < 2 and min(out_of_domain) > 5
    assert in_domain < bits_per_byte(replace(model, mixer=Mixer.untrained()), docs)[0]


def test_score_aggregates_event_costs_per_document(model, corpus):
    texts = [
        None,
        "é",
        prose(1, 50),
        prose(2, 90_000),
        prose(3, 2_000),
        prose(4, 500, "south"),
    ]
    for row in model.score(corpus(texts).coalesce(1)).collect():
        events = extract_events(row.text)
        bits = model.mixer.cost(look_up_states(model, events), events).astype(float)
        assert row.score == pytest.approx(-bits.sum() * math.log10(2))
        assert row.bits_per_byte == pytest.approx(bits.mean())


def test_score_matches_reference_context_mixing(model, corpus):
    def context_bit_pairs(text: str):
        padded = b"\xff" * 5 + text.encode().lower() + b"\xff"
        for pos in range(5, len(padded)):
            for i, bit in enumerate(bits := f"{padded[pos]:08b}"):
                yield [
                    (padded[pos - order : pos], bits[:i]) for order in range(1, 6)
                ], bit

    counts = Counter(
        (ctx, bit)
        for text in TRAINING
        for contexts, bit in context_bit_pairs(text)
        for ctx in contexts
    )
    weights, calibration = np.split(model.mixer.parameters, [5 * 12 * 12])
    weights = weights.reshape(5, 12, 12)
    calibration = calibration.reshape(256, 25)
    text, expected = f"{prose('new', 20)} é42", 0
    for contexts, bit in context_bit_pairs(text):
        bit_counts = [(counts[ctx, "0"], counts[ctx, "1"]) for ctx in contexts]
        logits = [math.log((ones + 0.1) / (zeros + 0.1)) for zeros, ones in bit_counts]
        count_bins = [min(sum(pair).bit_length(), 11) for pair in bit_counts]
        mixed = np.clip(
            weights[range(5), count_bins[-1], count_bins] @ np.clip(logits, -12, 12),
            -12,
            12,
        )
        calibrated = mixed + np.interp(
            mixed, range(-12, 13), calibration[int(f"1{contexts[0][1]}", 2)]
        )
        expected -= math.log10(1 + math.exp(-calibrated if bit == "1" else calibrated))
    assert model.score(corpus([text])).first().score == pytest.approx(
        expected, rel=1e-3
    )


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(corpus):
    model = ByteModel.fit(corpus([]))
    assert bits_per_byte(model, corpus(["text", None])) == pytest.approx([8, 8])


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3_000, 1 << 20], ids=["none", "some", "all"]
)
def test_unigram_scores_do_not_depend_on_which_words_are_broadcast(
    corpus, broadcast_bytes
):
    training = [*TRAINING[:20], "É é İ K", None]
    texts = [*training, prose("new", 300), prose(1, 30, "south"), "THE\x0bthe\xa0É", ""]
    model = UnigramModel.fit(corpus(training), broadcast_bytes)
    rows = model.score(corpus(texts)).orderBy("doc_id").collect()
    for row, expected in zip(rows, plain.unigram_scores(training, texts), strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-12
        )
