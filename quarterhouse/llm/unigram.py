"""A unigram language model with add-one smoothing, used as a baseline for richer models."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    length,
    lit,
    log10,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from quarterhouse.llm.expressions import words
from quarterhouse.llm.frames import (
    DOCUMENT_KEY,
    attach,
    document_key,
    checkpoint_to_scratch,
    text,
)

# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = ""


@dataclass(frozen=True)
class UnigramModel:
    """Per-token `counts`, their total, the vocabulary size and the `frequent` count threshold."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    frequent: int

    @classmethod
    def fit(cls, docs: DataFrame, broadcast_bytes: int = 24 << 20) -> UnigramModel:
        """Count ASCII-lowercased words across all texts, plus one end token per text.

        The frequency threshold is set so that the frequent words fit in `broadcast_bytes`.
        """
        counts = checkpoint_to_scratch(_explode_tokens(docs).groupBy("token").count())
        log2_count = length(F.bin("count")) - 1
        size_bytes = F.sum(octet_length("token") + 48)
        bins = (
            counts.groupBy(log2_count)
            .agg(F.sum("count"), F.count("*"), size_bytes)
            .collect()
        )
        threshold = 2**63 - 1
        remaining_bytes = broadcast_bytes
        for log2_count, _, _, size_bytes in sorted(bins, reverse=True):
            remaining_bytes -= size_bytes
            if remaining_bytes >= 0:
                threshold = 1 << log2_count
        return cls(
            counts, sum(row[1] for row in bins), sum(row[2] for row in bins), threshold
        )

    def score(self, docs: DataFrame, onto: DataFrame | None = None) -> DataFrame:
        """Add `n_tokens`, `n_known` and `base_score`, the sum of the tokens' log10 probabilities.

        A token seen c times has probability (c + 1) / (tokens + vocabulary + 1). An empty or null
        text has only the end token. Frequent words, which include all hot keys, use a broadcast
        join and are aggregated map-side. Only the remaining words go through a shuffle join.
        To combine scores, set `onto` to the same rows with another model's columns added.
        """
        is_frequent = col("count") >= self.frequent
        count = coalesce("count", lit(0))
        with_counts = _explode_tokens(docs, *document_key()).join(
            broadcast(self.counts.where(is_frequent)), "token", "left"
        )
        unmatched_token = when(col("count").isNull(), col("token"))
        partial_scores = with_counts.groupBy(
            *DOCUMENT_KEY, unmatched_token.alias("token")
        ).agg(
            F.count("*").alias("times"),
            count_if(col("token") == _END_TOKEN).alias("rows"),
            F.sum(log10(count + 1)).alias("logs"),
        )
        # To avoid skew, salt already-scored rows with a per-document key that matches no word.
        join_key = coalesce("token", concat(lit(" "), xxhash64(*DOCUMENT_KEY)))
        rare_counts = self.counts.where(~is_frequent).withColumnRenamed("token", "word")
        joined = partial_scores.join(rare_counts, join_key == col("word"), "left")

        def average_per_row(value: Column) -> Column:
            return F.sum(value) / F.sum("rows")

        occurrences = col("times")
        known_count = when(col("token").isNull() | (count > 0), occurrences).otherwise(
            0
        )
        log_prob = log10(count + 1) - log10(lit(self.tokens + self.vocabulary + 1))
        scores = joined.groupBy(*DOCUMENT_KEY).agg(
            average_per_row(occurrences).cast("long").alias("n_tokens"),
            average_per_row(known_count).cast("long").alias("n_known"),
            average_per_row(col("logs") + occurrences * log_prob).alias("base_score"),
        )
        return attach(docs if onto is None else onto, checkpoint_to_scratch(scores))


def _explode_tokens(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode to one row per `token`. `lower` is much faster than `translate` but only safe on ASCII."""
    token = col("token")
    lowered = when(length(token) == octet_length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    # Codegen would re-evaluate a plain projection below the explode for every token.
    texts = docs.select(inline(array(struct(*extra_columns, text().alias("token")))))
    exploded = texts.withColumn(
        "token", explode(array_append(words(token), _END_TOKEN))
    )
    return exploded.withColumn("token", lowered)
