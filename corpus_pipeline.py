"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)`, where `data_dir` is the directory of the input tables.
All stages but the last preserve the columns of `docs`, including extra columns of any name. Texts
are never truncated, nulls in other columns pass through, and empty input produces empty output.
Duplicate rows are treated identically, except that the second stage keeps only one of them.

Usage: `spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.llm import (
    contamination,
    credentials,
    near_duplicates,
    packing,
    quality,
)
from quarterhouse.llm.frames import checkpoint_to_scratch
from quarterhouse.llm.queries import SEQUENCE_LENGTH, read_table, training_pieces
from quarterhouse.session import DEFAULT_SETTINGS


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or match none of the corpus languages."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows with no words."""
    return near_duplicates.drop_similar(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table, keeping null and empty texts."""
    return contamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and update `n_chars` where the text changed. No rows are dropped."""
    return credentials.mask_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, sequence and sequence offset.

    A null or empty text produces a single chunk containing only the end token.
    """
    return packing.pack(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    options = parser.parse_args()
    session = SparkSession.builder.config(map=DEFAULT_SETTINGS).getOrCreate()
    packing.build_sequences(run(session, options.input_dir)).write.parquet(
        options.output_dir
    )
