"""Check production reports and the pipeline on sample data against reference results and labels."""

import base64
import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from quarterhouse.llm import queries
from quarterhouse.llm.frames import checkpoint_to_scratch
from quarterhouse.llm.splitting import GPT2_PATTERN
from quarterhouse.llm.tokens import tokenizer_file
from tests.compare import assert_tables_equal, run_reference_sql
from tests.llm import plain


@pytest.fixture(scope="module")
def column(medium_dir):
    """Return a function that reads a table column into a dict keyed and sorted by ID."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{medium_dir}/{table_name}.parquet")
        return dict(
            sorted(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
        )

    return read_column


@pytest.fixture(scope="module")
def texts(column) -> dict[int, str]:
    return column("documents", "text")


@pytest.fixture(scope="module")
def report(spark, medium_dir, texts):
    def run_query(query) -> list:
        rows = sorted(query(spark, medium_dir).collect(), key=lambda row: row.doc_id)
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    return run_query


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def fraction_true(flags) -> float:
    return np.mean(list(flags))


def test_toxicity_on_held_out_labels(report, column):
    rows = report(queries.toxicity_scores)
    labels = column("labels", "toxic")
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        fraction_true(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.93
    )
    assert (
        fraction_true(row.predicted for row in eval_rows if labels[row.doc_id]) >= 0.6
    )


def test_language_accuracy_on_held_out_documents(report, column):
    rows = report(queries.document_languages)
    languages = column("documents", "lang")
    assert (
        fraction_true(
            row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
        )
        >= 0.97
    )


def test_packing_plan_covers_all_tokens_and_is_near_optimal(spark, medium_dir, texts):
    encode = Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY))).encode
    token_ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    pieces = queries.packing_plan(spark, medium_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * math.ceil(
        total_tokens / 1024
    )


def test_quality_verdicts(report, texts, column):
    rows = report(queries.quality_verdicts)
    labels = column("labels", "quality")
    assert [row[1:7] for row in rows] == list(map(plain.measures, texts.values()))
    assert (
        fraction_true(
            row.kept for row in rows if labels.get(row.doc_id) and not row.base_failed
        )
        >= 0.98
    )
    assert (
        fraction_true(
            row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
        )
        >= 0.9
    )


def test_repeated_bytes(report, texts):
    expected = [
        (
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for text, (spans, retained) in zip(
            texts.values(), plain.without_repeats(texts.values(), 100)
        )
    ]
    assert [row[2:] for row in report(queries.repeated_bytes)] == expected


@pytest.mark.parametrize(
    ("query", "find"),
    [
        (queries.personal_data_spans, plain.personal_data),
        (queries.secret_spans, plain.secrets),
    ],
)
def test_span_reports(report, texts, query, find):
    for row in report(query):
        base_spans = find(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        for name, count in row.asDict().items():
            if name.startswith("n_"):
                assert count == sum(f"n_{kind}" == name for kind, _, _ in base_spans)


def test_near_duplicate_groups(report, texts):
    components = {
        row.doc_id: row.component_id for row in report(queries.near_duplicate_groups)
    }
    assert components == plain.connected_components(texts, 4, 0.85)


def test_language_model_scores(report, texts, column):
    rows = report(queries.language_model_scores)
    labels = column("labels", "quality")
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    for row, expected in zip(rows, plain.unigram_scores(train_texts, texts.values())):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-10
        )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out_scores = [
        row.bits_per_byte for row in rows if row.held_out and labels.get(row.doc_id)
    ]
    assert np.median(held_out_scores) < 3


def test_benchmark_contamination(report, texts, column):
    item_shingles = {
        item_id: plain.normalized_shingles(item, 5)
        for item_id, item in column("benchmark", "text").items()
    }
    rows = report(queries.benchmark_contamination)
    for row in rows:
        doc_shingles = plain.normalized_shingles(texts[row.doc_id], 5)
        containment = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles.items()
        }
        matches = {
            str(item_id): score
            for item_id, score in containment.items()
            if score >= 0.8
        }
        assert row[1:] == (
            bool(matches),
            len(matches),
            max(matches.values(), default=0),
            ",".join(matches),
        )
    assert any(row.contaminated for row in rows)


def test_token_round_trips(report, texts):
    lines = map(
        bytes.split,
        tokenizer_file(queries.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, text in zip(report(queries.token_round_trips), texts.values()):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        assert row[1:] == (len(ids), *digests)


def test_filter_interactions(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "filter_interactions")
    assert_tables_equal(queries.filter_interactions(spark, medium_dir), expected)


def test_tokenizer_alignments(report, texts):
    files = [
        str(tokenizer_file(name)) for name in (queries.VOCABULARY, queries.PIECE_MODEL)
    ]
    spans = [plain.token_spans(text, *files) for text in texts.values()]
    weights = plain.link_weights([plain.token_links(*doc_spans) for doc_spans in spans])
    for row, doc_spans, doc_weights in zip(
        report(queries.tokenizer_alignments), spans, weights
    ):
        groups = plain.token_groups(*doc_spans)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert row[1:] == (*map(len, doc_spans), len(groups), *doc_weights, digest)


def test_pipeline_stages_end_to_end(spark, medium_dir, texts, column):
    docs = queries.read_table(spark, medium_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_scratch(stage(spark, docs, medium_dir))
        stage_outputs.append(
            dict(docs.select("doc_id", "text").orderBy("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, masked = stage_outputs
    items = column("benchmark", "text")

    assert (
        len(texts)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 0.6 * len(texts)
    )
    assert not any(plain.measures(text)[-1] for text in filtered.values())
    assert set(deduplicated) == set(
        plain.connected_components(filtered, 5, 0.8).values()
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in items.values())
    }
    assert contaminated_ids <= deduplicated.keys() - decontaminated.keys()
    for doc_id in deduplicated.keys() - decontaminated.keys():
        assert (
            max(plain.containment_scores(deduplicated[doc_id], items, 5).values())
            >= 0.8
        )
    assert all(
        (masked[doc_id] != text) == bool(plain.secrets(text))
        for doc_id, text in decontaminated.items()
    )
    assert not any(map(plain.secrets, masked.values()))

    pieces = corpus_pipeline.run(spark, medium_dir).orderBy("piece").collect()
    token_ids = {doc_id: [] for doc_id in masked}
    for piece in pieces:
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decode = Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY))).decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in token_ids.items()} == masked
