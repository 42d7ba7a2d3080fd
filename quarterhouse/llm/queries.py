"""Report queries that run the operators with production settings on a directory of Parquet tables.

`data_dir` contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Texts and spans are returned as counts and digests. Documents marked
`held_out` are excluded from training, so the results can be used to evaluate the models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from quarterhouse.llm import contamination, credentials, packing, personal_data, quality
from quarterhouse.llm.alignment import WEIGHT_COLUMNS, align, compute_link_weights
from quarterhouse.llm.byte_model import ByteModel
from quarterhouse.llm.byte_pairs import BytePairCodec
from quarterhouse.llm.expressions import total
from quarterhouse.llm.filter_audit import audit_filters, evaluate_standard_filters
from quarterhouse.llm.language import LanguageModel
from quarterhouse.llm.near_duplicates import group_similar
from quarterhouse.llm.repeats import remove_repeats
from quarterhouse.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from quarterhouse.llm.tokens import chunk_documents, tokenizer_file
from quarterhouse.llm.toxicity import ToxicityModel
from quarterhouse.llm.unigram import UnigramModel

VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 1024
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and toxic `spans`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, of=5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    spans = _format_spans(col("spans"), ("start", "end")).alias("spans")
    return model.score(docs).select("doc_id", held_out, "score", predicted, spans)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, `lang_pred`, and its probability as `score`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, of=5)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.identify(docs).select("doc_id", held_out, "lang_pred", "score")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Chunk documents to the sequence length and add `ids_crc32`, a checksum of the `ids`."""
    chunks = chunk_documents(docs, tokenizer_file(VOCABULARY), SEQUENCE_LENGTH, END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and its `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess(docs, quality.fit_profiles(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "character_distance", "word_distance"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when only the first copy of each 100-byte substring is kept."""
    span_lengths = transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        total(span_lengths).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the personal data that rules find, and all `spans`, learned or not."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _span_report(
        detections, personal_data.PII_KINDS, col("rule_spans"), col("spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.85 on 4-word shingles."""
    grouped = group_similar(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=7)
    train_docs = docs.where(~held_out)
    baseline = UnigramModel.fit(train_docs)
    return baseline.score(docs, onto=ByteModel.fit(train_docs).score(docs)).select(
        *("doc_id", held_out, "n_tokens", "n_known"),
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of plaintext secrets, plus all `spans`, including encoded ones."""
    detections = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["encodings"]) == 0
    )
    return _span_report(
        detections, ("assign", "access", "hex"), plaintext_secrets, col("secrets")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, matching items and maximum containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_items(docs, benchmark).select(
        "doc_id",
        (size("items") > 0).alias("contaminated"),
        size("items").cast("long").alias("n_items"),
        coalesce(array_max("items.containment"), lit(0.0)).alias("containment"),
        _format_spans(col("items"), ("item_id",)).alias("item_ids"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file(MULTILINGUAL_RANKS))
    encoded = codec.encode(read_table(spark, data_dir, "documents"))
    return codec.decode(encoded).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source for every ordering of five filters, with good and toxic counts."""
    label_flags = [bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_flags)
    failures = evaluate_standard_filters(read_table(spark, data_dir, "documents"))
    losses = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(failures.join(labels, "doc_id", "left"), losses=losses)


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical that is."""
    byte_tokenizer = ByteLevelTokenizer(tokenizer_file(VOCABULARY))
    piece_tokenizer = PieceTokenizer(tokenizer_file(PIECE_MODEL))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align(
        read_table(spark, data_dir, "documents"), byte_tokenizer, piece_tokenizer
    ).select(
        *("doc_id", "n_groups", "links"),
        *(size(f"ids_{side}").cast("long").alias(f"n_{side}") for side in "ab"),
        digest.alias("groups_sha256"),
    )
    weighted = compute_link_weights(aligned)
    return weighted.select(
        "doc_id", "n_a", "n_b", "n_groups", *WEIGHT_COLUMNS, "groups_sha256"
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return `held_out`: whether the id string's CRC-32 modulo `of` is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _format_spans(
    spans: Column, fields: Sequence[str] = ("kind", "start", "end")
) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", *(span[name].cast("string") for name in fields))

    return array_join(transform(spans, format_span), ",")


def _span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column, spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )
