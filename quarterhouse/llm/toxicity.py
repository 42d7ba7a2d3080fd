"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

Labels are per document, but the CRF needs token labels, so training uses weak supervision. It first
selects cues: words and stems that are much more frequent in toxic documents than in clean ones. A
token is labelled toxic if it matches a cue and occurs in a toxic document. The CRF is trained on
these labels, and a logistic regression maps its marginals to a document score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from quarterhouse.llm.crf import FEATURE_BITS, TokenSequences, Crf
from quarterhouse.llm.frames import map_texts, checkpoint_to_scratch, text, with_fields
from quarterhouse.llm.sampling import sample_by_label
from quarterhouse.llm.texts import (
    RaggedArray,
    TextBatch,
    WordSpans,
    chunks,
    run_starts,
    mix64,
    to_struct_list_array,
)

_RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)

_STEM_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = 4
# The word and its stems come first among a token's features; only they can be cues.
_CUE_FEATURES = 1 + len(_STEM_BYTES)
_BATCH_BYTES = 1 << 18

# Long documents can contain any word by chance, so term frequency is normalized to a passage of
# this many tokens. It is also capped per document to limit the effect of repetition.
_PASSAGE_TOKENS = 200
_MAX_USES = 3
_MIN_CUE_RATIO = 6.0
_MIN_CUE_EVIDENCE = 8.0
_DOC_WEIGHT_DECAY = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Crf
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = 3000,
        sample_bytes: int = 8 << 20,
    ) -> ToxicityModel:
        """Fit the model using `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

        Samples at most `sample_documents` labelled ids per class and about `sample_bytes` of text
        in total. Null labels and ids are ignored, and an id with conflicting labels counts as
        toxic. If there are no toxic examples, every score is near zero.
        """
        label = F.max(col("toxic").cast("int")).alias("label")
        labelled = (
            labels.groupBy("doc_id").agg(label).dropna().where(col("label").isin(0, 1))
        )
        class_sizes = labelled.agg(
            *(count_if(col("label") == c) for c in (0, 1))
        ).first()
        class_dfs = (labelled.where(col("label") == c) for c in (0, 1))
        clean, toxic = (
            df.sort(xxhash64("doc_id")).limit(sample_documents) for df in class_dfs
        )
        texts = docs.select("doc_id", text().alias("text"))
        examples = checkpoint_to_scratch(
            texts.join(broadcast(clean.union(toxic)), "doc_id")
        )
        sample = sample_by_label(examples, sample_bytes)
        sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
        is_toxic = sample["label"].to_numpy() == 1
        return cls._fit_sample(
            sample["text"].combine_chunks(), is_toxic, np.array(class_sizes)
        )

    @classmethod
    def _fit_sample(
        cls, texts: pa.Array, is_toxic: np.ndarray, class_sizes: np.ndarray
    ) -> ToxicityModel:
        batches = []
        for rows in chunks(texts, _BATCH_BYTES):
            _, words, seqs = _tokenize(texts[rows])
            token_rows = np.repeat(
                np.arange(rows.start, rows.stop), np.diff(words.bounds)
            )
            batches.append((seqs, token_rows, words.bounds))
        is_cue = _find_cues(
            [(seqs, token_rows) for seqs, token_rows, _ in batches], is_toxic
        )
        tagger = Crf.fit(
            [
                (
                    seqs,
                    is_cue[seqs.features[:_CUE_FEATURES]].any(axis=0)
                    & is_toxic[token_rows],
                )
                for seqs, token_rows, _ in batches
            ]
        )
        if not is_toxic.any():
            return cls(tagger, np.array([-10.0, 0.0, 0.0, 0.0]))
        marginals = (
            RaggedArray(tagger.marginals(seqs), bounds) for seqs, _, bounds in batches
        )
        features = np.vstack([_document_features(batch) for batch in marginals])
        labels = is_toxic.astype(int)
        weights = class_sizes[labels] / np.bincount(labels)[labels]
        return cls(
            tagger,
            _fit_logistic_regression(features, is_toxic, weights / weights.mean()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` between 0 and 1 and the toxic `spans`.

        A span is a run of words with a toxic probability of at least 0.5. It has a `start` and an
        exclusive `end` in code points, and its words' maximum `probability`. A null text or one
        without words gets no spans and the intercept-only score.

        Each row is scored in full and independently, with no shuffle, so duplicates get the same
        score and empty input gives empty output. Other columns are preserved unless an output
        column has the same name.
        """
        return with_fields(
            docs, map_texts(_Scorer(self.tagger, self.curve), _RESULT_SCHEMA, text())
        )


@dataclass(frozen=True)
class _Scorer:
    tagger: Crf
    curve: np.ndarray

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        texts, words, seqs = _tokenize(column)
        marginals = RaggedArray(self.tagger.marginals(seqs), words.bounds)
        toxic_idx = np.flatnonzero(marginals.values >= 0.5)
        rows = np.searchsorted(words.bounds, toxic_idx, "right") - 1
        runs = np.append(
            run_starts(toxic_idx - np.arange(len(toxic_idx)), rows), len(toxic_idx)
        )
        first_word = toxic_idx[runs[:-1]]
        last_word = toxic_idx[runs[1:] - 1]
        rows = rows[runs[:-1]]
        spans = to_struct_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            start=texts.code_points(rows, words.starts[first_word]),
            end=texts.code_points(
                rows, words.starts[last_word] + words.lengths[last_word]
            ),
            probability=RaggedArray(marginals.values[toxic_idx], runs).reduce(
                np.maximum
            ),
        )
        return _sigmoid(_document_features(marginals) @ self.curve), spans


def _tokenize(column: pa.Array) -> tuple[TextBatch, WordSpans, TokenSequences]:
    """Split into lowercase words and hash their features: word, stems, suffix and previous word."""
    texts = TextBatch(pc.utf8_lower(column))
    words = texts.bare_words()
    starts, lengths, bounds = words
    is_text_start = np.zeros(len(starts) + 1, bool)
    is_text_start[bounds] = True
    is_text_start = is_text_start[:-1]
    word_hashes = texts.hashes(starts, lengths)
    prefixes = texts.load(starts, lengths)
    suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
    values = [
        word_hashes,
        *(prefixes & np.uint64((1 << 8 * size) - 1) for size in _STEM_BYTES),
        texts.load(starts + lengths - suffix_lengths, suffix_lengths),
        np.roll(word_hashes, 1) * ~is_text_start,
    ]
    salts = mix64(np.arange(len(values)))
    buckets = [
        mix64(value ^ salt) >> (64 - FEATURE_BITS) for value, salt in zip(values, salts)
    ]
    return texts, words, TokenSequences(np.array(buckets, np.int32), is_text_start)


def _find_cues(
    batches: list[tuple[TokenSequences, np.ndarray]], is_toxic: np.ndarray
) -> np.ndarray:
    """Greedily select cues by log-likelihood ratio and return a mask over the feature buckets.

    Each selected cue down-weights the documents that contain it. This prevents all the other words
    of a heavily duplicated toxic document from becoming cues.
    """
    is_cue = np.zeros(1 << FEATURE_BITS, bool)
    if is_toxic.all() or not is_toxic.any():
        return is_cue
    clean_freqs = np.zeros(len(is_cue))
    toxic_entries = []
    for seqs, token_rows in batches:
        pairs = (token_rows << FEATURE_BITS) | seqs.features[:_CUE_FEATURES]
        pairs, counts = np.unique(pairs, return_counts=True)
        rows, buckets = (
            part.astype(np.int32) for part in np.divmod(pairs, len(is_cue))
        )
        num_passages = np.maximum(np.bincount(token_rows)[rows] / _PASSAGE_TOKENS, 1)
        freqs = np.minimum(counts / num_passages, _MAX_USES, dtype=np.float32)
        toxic_mask = is_toxic[rows]
        clean_freqs += np.bincount(
            buckets[~toxic_mask], freqs[~toxic_mask], len(is_cue)
        )
        toxic_entries.append((rows[toxic_mask], buckets[toxic_mask], freqs[toxic_mask]))
    rows, buckets, freqs = map(np.concatenate, zip(*toxic_entries))

    prior = is_toxic.mean()
    toxic_freqs = np.bincount(buckets, freqs, len(is_cue))
    is_candidate = (
        toxic_freqs * (1 - prior) >= _MIN_CUE_RATIO * (clean_freqs + 0.5) * prior
    )
    rows, buckets, freqs = (
        column[is_candidate[buckets]] for column in (rows, buckets, freqs)
    )
    candidates, buckets = np.unique(buckets, return_inverse=True)
    clean_support = clean_freqs[candidates] + 1e-9
    doc_weights = np.ones(len(is_toxic))
    for _ in candidates:
        toxic_support = np.bincount(buckets, freqs * doc_weights[rows]) + 1e-9
        total_support = toxic_support + clean_support
        llr = toxic_support * np.log(toxic_support / (total_support * prior))
        llr += clean_support * np.log(clean_support / (total_support * (1 - prior)))
        llr[is_cue[candidates] | (toxic_support < total_support * prior)] = 0
        best = llr.argmax()
        if llr[best] < _MIN_CUE_EVIDENCE:
            break
        is_cue[candidates[best]] = True
        doc_weights[rows[buckets == best]] *= (
            _DOC_WEIGHT_DECAY ** freqs[buckets == best]
        )
    return is_cue


def _document_features(marginals: RaggedArray) -> np.ndarray:
    """Build document features: intercept, log1p of expected toxic count and rate, max marginal."""
    expected_counts = marginals.reduce(np.add)
    rate = _PASSAGE_TOKENS * expected_counts / (marginals.sizes + _PASSAGE_TOKENS / 4)
    columns = [np.log1p(expected_counts), np.log1p(rate), marginals.reduce(np.maximum)]
    return np.column_stack([np.ones(len(expected_counts)), *columns])


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, constraining all coefficients but the intercept to be non-negative."""
    penalty = np.full(features.shape[1], 0.1)
    while True:
        coefs = np.zeros(len(penalty))
        for _ in range(25):
            probs = _sigmoid(features @ coefs)
            gradient = features.T @ (weights * (probs - is_toxic)) + penalty * coefs
            hessian = (
                features.T * (weights * probs * (1 - probs))
            ) @ features + np.diag(penalty)
            coefs -= np.linalg.solve(hessian, gradient)
        min_idx = 1 + coefs[1:].argmin()
        if coefs[min_idx] > -1e-6:
            return coefs
        penalty[min_idx] = 1e12


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
