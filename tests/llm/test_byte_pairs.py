"""Test the transducers against `tiktoken` and Python's UTF-8 decoder. All texts are synthetic."""

import itertools
import random
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quarterhouse.llm.byte_pairs import BytePairCodec
from quarterhouse.llm.queries import MULTILINGUAL_RANKS
from quarterhouse.llm.splitting import GPT2_PATTERN, RegexSplitter
from quarterhouse.llm.tokens import tokenizer_file
from quarterhouse.llm.transducers import BpeMerger, Utf8Sanitizer
from quarterhouse.sources.local import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, random_unicode_text, prose

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(tokenizer_file(MULTILINGUAL_RANKS))


def build_tiktoken_encoding(ranks: dict, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


@pytest.mark.parametrize("max_edges", [50, 1 << 18])
def test_token_ids_match_tiktoken_and_round_trip(codec, corpus, max_edges):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 2_000, "south"),
        *(random_unicode_text(seed) for seed in range(900)),
    ]
    bounded_codec = replace(codec, max_edges=max_edges)
    rows = bounded_codec.decode(bounded_codec.encode(corpus(texts))).collect()
    encode = build_tiktoken_encoding(codec.ranks, GPT2_PATTERN).encode_ordinary
    assert len(rows) == len(texts)
    for row in rows:
        ids = encode(row.text or "")
        assert (row.n_tokens, row.ids, row.decoded) == (
            len(ids),
            pack_token_ids(ids),
            row.text or "",
        )


def test_splitting_matches_tiktoken_for_all_character_classes(codec, corpus):
    code_points = (
        code for code in range(sys.maxunicode // 5) if not 0xD800 <= code < 0xE000
    )
    text = "".join(f"{chr(code)}'s 1{chr(code)}." for code in code_points)
    expected = build_tiktoken_encoding(codec.ranks, GPT2_PATTERN).encode_ordinary(text)
    assert codec.encode(corpus([text])).first().ids == pack_token_ids(expected)


def test_supports_custom_split_pattern(codec, corpus):
    pattern = r"(\p{L})+|(\P{L})"
    texts = ["it's 42 naïve", "", "é😀x"]
    rows = (
        replace(codec, split=RegexSplitter(pattern))
        .encode(corpus(texts).coalesce(1))
        .collect()
    )
    encode = build_tiktoken_encoding(codec.ranks, pattern).encode_ordinary
    assert [row.ids for row in rows] == [pack_token_ids(encode(text)) for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_merges_match_tiktoken_for_random_ranks(seed):
    """Random ranks cover tokens unreachable by merging and merges that outrank their parts."""
    rng = random.Random(seed)
    words = [
        bytes(chars)
        for size in range(2, 10)
        for chars in itertools.product(b"ab", repeat=size)
    ]
    tokens = rng.sample(words[:60], rng.randint(3, 40))
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    merger = BpeMerger(ranks, max_edges=500)
    encode = build_tiktoken_encoding(ranks, ".+").encode_ordinary
    words += [b"", bytes(rng.choices(b"ab", k=3_000))]
    assert merger.run(pa.array(words)).to_pylist() == [
        pack_token_ids(encode(w.decode())) for w in words
    ]


@pytest.mark.parametrize("unit", ["x", " ", "ab", "the", "é", "0123456789"])
def test_emits_tokens_with_bounded_lookahead(codec, unit):
    merger = BpeMerger(codec.ranks, codec.max_edges)
    state = BpeMerger.START
    for _ in range(2_000):
        state, _ = merger.feed(state, unit.encode())
        _, buffered, *_ = state
        assert len(buffered) <= 100


def test_invalid_utf8_replacement_matches_python():
    boundary_bytes = b"a\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc1\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    sequences = list(map(bytes, itertools.product(boundary_bytes, repeat=4)))
    sanitized = (
        Utf8Sanitizer(max_edges=50_000).run(pa.array(sequences)).cast(pa.string())
    )
    assert sanitized.to_pylist() == [
        sequence.decode(errors="replace") for sequence in sequences
    ]


def test_decodes_null_unknown_and_truncated_ids(spark):
    ids = [
        None,
        b"",
        pack_token_ids(b"a\xc3") + pack_token_ids([70_000]) + pack_token_ids(b"b"),
        pack_token_ids(b"a") + b"\x62",
    ]
    encoded_df = create_local_df(
        spark, ((packed, "old") for packed in ids), "ids binary, Decoded string"
    )
    decoded_df = BytePairCodec(BYTE_RANKS).decode(encoded_df)
    assert decoded_df.columns == ["ids", "decoded"]
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "a\ufffd\ufffdb",
        "a\ufffd",
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_stream_buffers_partial_character_across_restarts(spark, tmp_path):
    schema = "doc_id long, piece int, ids binary, is_last boolean"
    input_dir = str(tmp_path / "incoming")
    output_dir = str(tmp_path / "output")
    emoji = "😀".encode()

    def run_batch(*pieces) -> list[tuple]:
        rows = [
            (doc_id, piece, ids and pack_token_ids(ids), is_last)
            for doc_id, piece, ids, is_last in pieces
        ]
        create_local_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        decoded_df = BytePairCodec(BYTE_RANKS).decode_stream(stream_df)
        writer = decoded_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start(output_dir).awaitTermination()
        return sorted(map(tuple, spark.read.parquet(output_dir).collect()))

    first_batch = [
        (1, 0, b"a" + emoji[:1], False),
        (1, 2, emoji[3:], True),
        (2, 0, None, None),
    ]
    assert run_batch(*first_batch, (2, None, b"x", True)) == [(1, 0, "a"), (2, 0, "")]
    after_restart = run_batch(
        first_batch[0], (1, 1, emoji[1:3], False), (2, 1, b"b" + emoji[:2], True)
    )
    assert after_restart == [
        (1, 0, "a"),
        (1, 1, ""),
        (1, 2, "😀"),
        (2, 0, ""),
        (2, 1, "b\ufffd"),
    ]
