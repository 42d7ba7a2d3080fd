"""Tests for tokenization, document chunking and sequence packing."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarterhouse.llm import packing
from quarterhouse.llm.tokens import chunk_documents, tokenizer_file
from quarterhouse.sources.local import create_local_df
from tests.llm.made_up import prose


def validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that sequences fit the capacity without gaps or overlaps, and return their lengths."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def test_best_fit_selects_fullest_bin_that_fits():
    assert packing.pack_best_fit([5, 7, 3, 5, 1], 10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 5, 0],
    )
    with pytest.raises(ValueError, match="11"):
        packing.pack_best_fit([11], 10)


def test_hierarchical_packing_is_near_optimal(spark):
    rng = random.Random(0)
    lengths = [min(math.ceil(rng.expovariate(1 / 25)), 100) for _ in range(3_000)]
    pieces_df = create_local_df(spark, enumerate(lengths), "doc_id long, length long")
    packed = packing.pack(pieces_df, 100, group_size=200, fan_in=4).collect()
    assert sorted((piece.doc_id, piece.length) for piece in packed) == list(
        enumerate(lengths)
    )
    assert (
        len(validated_sequence_lengths(packed, 100)) <= 1.005 * sum(lengths) / 100 + 1
    )


def test_single_group_matches_reference_best_fit_decreasing(spark):
    lengths, bins = random.Random(2).choices(range(1, 100), k=600), []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bins if load + length <= 100), default=0)
        bins = [*bins, best_load + length]
        if best_load:
            bins.remove(best_load)
    packed_df = packing.pack(create_local_df(spark, zip(lengths), "length long"), 100)
    assert sorted(validated_sequence_lengths(packed_df.collect(), 100)) == sorted(bins)


def test_no_sequences_are_mergeable_despite_finalizing_fuller_bins_early(spark):
    lengths = random.Random(3).choices(range(20, 70), k=1_200)
    packed_df = packing.pack(
        create_local_df(spark, zip(lengths), "length long"), 100, group_size=150
    )
    shortest, next_shortest, *_ = sorted(
        validated_sequence_lengths(packed_df.collect(), 100)
    )
    assert shortest + next_shortest > 100


def test_merges_underfull_bins_across_groups(spark):
    pieces_df = create_local_df(spark, [(1,)] * 90, "length long")
    assert validated_sequence_lengths(
        packing.pack(pieces_df, 100, group_size=10, fan_in=3).collect(), 100
    ) == [90]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_round_trip_through_packed_sequences(corpus, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"ab'sdt 1.!",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "é",
        "語",
        "😀",
        "'ll",
        "٣",
    ]
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        " " * 900,
        prose(1, 700),
        prose(2, 40, "south"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    path = tokenizer_file(vocabulary)
    packed_df = packing.pack(chunk_documents(corpus(texts), path, 32, end_id=2), 32)
    pieces = packed_df.orderBy("piece").collect()
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }

    validated_sequence_lengths(pieces, 32)
    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 32 or piece.piece == 0
        ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        restored[piece.doc_id] += ids.tolist()
    encode = Tokenizer.from_file(str(path)).encode
    assert restored == [
        [*encode(text or "", add_special_tokens=False).ids, 2] for text in texts
    ]
