"""Operator and stage edge cases: nulls, duplicates, long texts, column conflicts, empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from quarterhouse.llm import contamination, credentials, personal_data, quality, queries
from quarterhouse.llm.alignment import align, compute_link_weights
from quarterhouse.llm.byte_model import ByteModel
from quarterhouse.llm.byte_pairs import BytePairCodec
from quarterhouse.llm.language import LanguageModel
from quarterhouse.llm.near_duplicates import group_similar
from quarterhouse.llm.repeats import remove_repeats
from quarterhouse.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from quarterhouse.llm.tokens import tokenizer_file
from quarterhouse.llm.toxicity import ToxicityModel
from quarterhouse.llm.unigram import UnigramModel
from quarterhouse.sources.local import create_local_df
from tests.llm.made_up import prose

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "Score spans kept items secrets n_words component_id row node key count start length"
CONFLICTING_COLUMNS += " IDs groups n_best rare documents column_0"
EXTRA = [
    *CONFLICTING_COLUMNS.split(),
    "_key",
    "_text",
    "_words",
    "_covered",
    "_items",
    "a.b c",
]

ROWS = [
    (1, None, None),
    (2, "", "north"),
    (3, " \n\t", "north"),
    *[(4, prose(4), "north")] * 2,
    (4, prose(5, language="south"), "south"),
    (None, prose(6), None),
    (None, None, None),
    (-7, prose(7, 60_000), "north"),
    (8, "x" * 300_000, "north"),
    (2**62, "😀\x00\uffff é", "south"),
]

# Each operator and its expected output for null or empty text.
OPERATORS = {
    "toxicity": (
        lambda docs: ToxicityModel.fit(docs, make_toxicity_labels(docs)).score(docs),
        {"spans": []},
    ),
    "language": (
        lambda docs: LanguageModel.fit(docs, steps=5).identify(docs),
        {"lang_pred": "und", "score": 0},
    ),
    "quality": (
        lambda docs: quality.assess(docs, quality.fit_profiles(docs)),
        {"n_words": 0, "base_failed": True, "word_distance": None, "kept": False},
    ),
    "repeats": (remove_repeats, {"n_bytes": 0, "removed": [], "kept": b""}),
    "personal data": (
        personal_data.find_personal_data,
        {"rule_spans": [], "spans": []},
    ),
    "near duplicates": (group_similar, {"n_shingles": 0}),
    "byte model": (lambda docs: ByteModel.fit(docs).score(docs), {}),
    "unigrams": (
        lambda docs: UnigramModel.fit(docs).score(docs),
        {"n_tokens": 1, "n_known": 1},
    ),
    "secrets": (credentials.find_secrets, {"secrets": []}),
    "contamination": (
        lambda docs: contamination.find_items(
            docs, docs.selectExpr("doc_id item_id", "text")
        ),
        {"items": []},
    ),
    "byte pairs": (
        lambda docs: round_trip(docs),
        {"n_tokens": 0, "ids": b"", "decoded": ""},
    ),
    "alignment": (
        lambda docs: compute_link_weights(align(docs, *load_tokenizer_pair())),
        {
            "ids_a": [],
            "ends_b": [],
            "groups": "",
            "n_groups": 0,
            "n_links": 0,
            "count_sum": 0,
        },
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = create_local_df(spark, ROWS, "doc_id long, text string, lang string")
    return df.withColumns(dict.fromkeys(EXTRA, when(col("doc_id") > 2, "extra")))


def make_toxicity_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id = 4) AS toxic")


def round_trip(docs):
    codec = BytePairCodec.from_file(tokenizer_file(queries.MULTILINGUAL_RANKS))
    return codec.decode(codec.encode(docs))


def load_tokenizer_pair():
    vocab_path, piece_model_path = map(
        tokenizer_file, (queries.VOCABULARY, queries.PIECE_MODEL)
    )
    return ByteLevelTokenizer(vocab_path), PieceTokenizer(piece_model_path)


def values(rows, columns) -> Counter:
    return Counter(tuple(repr(row[column]) for column in columns) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_adds_output_columns(docs, name):
    operator, empty_text_output = OPERATORS[name]
    result_df = operator(docs)
    empty_df = operator(docs.select("doc_id", "text", "lang").limit(0))
    rows = result_df.collect()
    added_columns = empty_df.columns[3:]

    passthrough_columns = [
        column for column in docs.columns if column.lower() not in added_columns
    ]
    assert sorted(result_df.columns) == sorted([*passthrough_columns, *added_columns])
    assert values(rows, passthrough_columns) == values(
        docs.collect(), passthrough_columns
    )
    assert len(values(rows, result_df.columns)) == len(set(ROWS))
    for row in rows:
        if not row.text:
            assert {
                column: row[column] for column in empty_text_output
            } == empty_text_output

    assert empty_df.collect() == []
    assert (
        empty_df.select(added_columns).dtypes == result_df.select(added_columns).dtypes
    )


@pytest.mark.parametrize(
    ("stage", "ids_left"),
    [
        (corpus_pipeline.filter_quality, [4, 4, 4, None, -7]),
        (
            corpus_pipeline.drop_near_duplicates,
            [1, 2, 3, 4, 4, None, None, -7, 8, 2**62],
        ),
        (corpus_pipeline.decontaminate, [row[0] for row in ROWS]),
        (corpus_pipeline.mask_secrets, [row[0] for row in ROWS]),
    ],
)
def test_stage_preserves_schema_and_retained_rows(
    spark, small_dir, docs, stage, ids_left
):
    result_df, empty_df = (stage(spark, df, small_dir) for df in (docs, docs.limit(0)))
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids_left)
    assert values(rows, docs.columns) <= values(docs.collect(), docs.columns)
    assert result_df.dtypes == empty_df.dtypes == docs.dtypes
    assert empty_df.collect() == []


def test_pack_sequences_includes_every_row(spark, small_dir, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, small_dir).collect()
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    assert first_piece_counts == Counter(row[0] for row in ROWS)
    assert [piece.length for piece in pieces if piece.doc_id in (1, 2)] == [1, 1]
    assert (
        corpus_pipeline.pack_sequences(spark, docs.limit(0), small_dir).collect() == []
    )
