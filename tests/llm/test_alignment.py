"""Test span-based token alignment against a full-text reference. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quarterhouse.llm import queries
from quarterhouse.llm.alignment import (
    LINK_DTYPE,
    WEIGHT_COLUMNS,
    align,
    count_links,
    compute_link_weights,
)
from quarterhouse.llm.frames import checkpoint_to_scratch
from quarterhouse.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from quarterhouse.llm.tokens import tokenizer_file
from quarterhouse.llm.word_memo import WordCache
from tests.compare import sorted_rows
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, random_unicode_text, prose

TEXTS = [*EDGE_CASE_TEXTS, "ends in ▁", "word", *[prose(1)] * 2, prose(2, 900, "south")]
TEXTS += [random_unicode_text(seed) for seed in range(400)]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [
        str(tokenizer_file(name)) for name in (queries.VOCABULARY, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def spans(files) -> list:
    return [plain.token_spans(text, *files) for text in TEXTS]


@pytest.fixture(scope="module")
def aligner(files):
    def align_docs(docs_df, by_word: bool = True):
        byte_tokenizer = ByteLevelTokenizer(files[0])
        piece_tokenizer = PieceTokenizer(files[1])
        if not by_word:
            piece_tokenizer.keeps_words_apart = False
        return align(docs_df, byte_tokenizer, piece_tokenizer)

    return align_docs


@pytest.fixture(scope="module")
def aligned(corpus, aligner):
    return checkpoint_to_scratch(aligner(corpus(TEXTS)))


@pytest.mark.parametrize("by_word", [True, False])
def test_spans_groups_and_links_match_reference(corpus, aligner, spans, by_word):
    rows = aligner(corpus(TEXTS), by_word).orderBy("doc_id").collect()
    for row, doc_spans in zip(rows, spans, strict=True):
        actual = [list(zip(row.ids_a, row.ends_a)), list(zip(row.ids_b, row.ends_b))]
        assert actual == [
            [(token_id, end) for token_id, _, end in tokens] for tokens in doc_spans
        ]
        groups = plain.token_groups(*doc_spans)
        assert (row.n_groups, row.groups) == (len(groups), ";".join(groups))
        links = np.frombuffer(row.links, LINK_DTYPE).tolist()
        assert {
            divmod(pair, 1 << 32): count for pair, count in links
        } == plain.token_links(*doc_spans)


def test_byte_fallback_splits_multibyte_character(corpus, aligner):
    row = aligner(corpus(["𠜎"])).first()
    assert row.ends_b == [1, 2, 3, 4, 5]
    assert row.ends_a[-1] == 5 and row.n_groups == len(row.ends_a) > 1


def test_texts_that_fail_to_round_trip_have_no_tokens(corpus, aligner):
    rows = aligner(corpus(["a▁b", "▁", None, ""])).collect()
    assert {(*row.ids_a, *row.ids_b, row.n_groups, row.groups) for row in rows} == {
        (0, "")
    }


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(aligned, spans):
    counts = Counter(
        pair for doc_spans in spans for pair in plain.token_links(*doc_spans)
    )
    rows = sorted_rows(count_links(aligned))
    assert {(id_a, id_b): count for id_a, id_b, count, _ in rows} == counts
    max_counts = {id_a: count for (id_a, _), count in reversed(counts.most_common())}
    assert all(
        is_best == (count == max_counts[id_a]) for id_a, _, count, is_best in rows
    )
    assert sum(is_best for *_, is_best in rows) > len(max_counts)


@pytest.mark.parametrize("shipped_pairs", [0, 60, 1 << 20])
def test_weights_match_for_broadcast_and_joined_counts(aligned, spans, shipped_pairs):
    weights_df = compute_link_weights(aligned.select("doc_id", "links"), shipped_pairs)
    assert weights_df.columns == ["doc_id", *WEIGHT_COLUMNS]
    expected = plain.link_weights(
        [plain.token_links(*doc_spans) for doc_spans in spans]
    )
    assert [row[1:] for row in sorted_rows(weights_df)] == expected


@pytest.mark.parametrize(("max_bytes", "computed"), [(1 << 20, 3), (0, 5)])
def test_tokenizes_each_word_once_while_cache_has_capacity(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.RecordBatch:
        cache_misses.extend(words)
        return pa.record_batch({"length": pc.binary_length(words)})

    cache = WordCache(compute_lengths, max_bytes)
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"bb"]):
        assert cache(pa.array(words))["length"].to_pylist() == list(map(len, words))
    assert len(cache_misses) == computed
