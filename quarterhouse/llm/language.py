"""Language identification with a byte-level bidirectional GRU.

Texts are split into windows that overlap by the network's margins, so every byte is labelled once
with context on both sides, and a long text is processed as a batch of windows. Document-level
probabilities are mean-pooled over the bytes that belong to letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterhouse.llm.frames import map_texts, text, with_fields
from quarterhouse.llm.gru import MARGIN, Batch, Gru
from quarterhouse.llm.sampling import sample_by_label
from quarterhouse.llm.texts import (
    TextBatch,
    concat_ranges,
    run_starts,
    to_struct_list_array,
)

UNDETERMINED = "und"

_WINDOW = 128
_INFERENCE_BATCH_SIZE = 512
_TRAINING_WINDOW = 32
_TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Gru

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        hidden_size: int = 8,
        steps: int = 300,
        sample_bytes: int = 8 << 20,
    ) -> LanguageModel:
        """Train on the rows that have a non-null `lang` and at least one letter.

        Samples about `sample_bytes` of text, balanced across languages. Increase `hidden_size` and
        `steps` for more than a few languages. With no training examples, the model only predicts
        `und`.
        """
        examples = docs.select(
            col("lang").cast("string").alias("label"), text().alias("text")
        )
        is_valid = col("label").isNotNull() & col("text").rlike(r"\p{L}")
        sample = sample_by_label(examples.where(is_valid), sample_bytes, divisible=True)
        rng = np.random.default_rng(0)
        if not len(sample):
            return cls((UNDETERMINED,), Gru.random(hidden_size, 1, rng))
        languages, first_rows = np.unique(sample["label"].to_numpy(), return_index=True)
        texts = TextBatch(pc.utf8_lower(sample["text"]))
        is_letter = texts.letters()
        language_bounds = texts.bounds[np.append(first_rows, len(texts))]

        def sample_batch() -> Batch:
            labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
            centres = rng.integers(language_bounds[labels], language_bounds[labels + 1])
            rows = np.searchsorted(texts.bounds, centres, "right") - 1
            starts = np.maximum(centres - _TRAINING_WINDOW // 2, texts.bounds[rows])
            windows, positions, in_bounds = _extract_windows(
                texts, rows, starts, _TRAINING_WINDOW
            )
            loss_mask = in_bounds & is_letter[positions]
            return windows, labels, loss_mask / np.float32(max(loss_mask.sum(), 1))

        network = Gru.random(hidden_size, len(languages), rng)
        network.train(sample_batch, steps)
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability as `score`, and per-language `probabilities`.

        Null texts and texts without letters are labelled `und`, with zero score and probabilities.
        Ties resolve to the language that sorts first.

        Each row is scored independently on its full text, with no shuffle, so duplicate rows get
        identical results and empty input gives empty output. Existing columns are preserved unless
        an output column has the same name.
        """
        schema = "lang_pred string, score double, probabilities map<string, double>"
        predict = partial(_pool_predictions, self.network, self.languages)
        return with_fields(docs, map_texts(predict, schema, text()))

    def segment(self, docs: DataFrame) -> DataFrame:
        """Add `segments`: spans with the same predicted `lang`, as code point offsets."""
        schema = "segments array<struct<start: long, end: long, lang: string>>"
        segment = partial(_segment_by_language, self.network, self.languages)
        return with_fields(docs, map_texts(segment, schema, text()))


def _extract_windows(
    texts: TextBatch, rows: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows, their non-margin positions, and an in-bounds mask for those."""
    positions = np.arange(-MARGIN, length + MARGIN)[:, None] + starts
    in_bounds = (positions >= texts.bounds[rows]) & (positions < texts.bounds[rows + 1])
    positions *= in_bounds
    windows = np.where(in_bounds, texts.data[positions], ord(" "))
    return windows, positions[MARGIN:-MARGIN], in_bounds[MARGIN:-MARGIN]


def _predict_windows(
    network: Gru, texts: TextBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, byte positions, an in-bounds mask and probabilities per window batch."""
    window_counts = -(-texts.sizes // _WINDOW)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    starts = concat_ranges(texts.bounds[:-1], window_counts, _WINDOW)
    for offset in range(0, len(rows), _INFERENCE_BATCH_SIZE):
        batch = slice(offset, offset + _INFERENCE_BATCH_SIZE)
        windows, positions, in_bounds = _extract_windows(
            texts, rows[batch], starts[batch], _WINDOW
        )
        yield rows[batch], positions, in_bounds, network.probabilities(windows)


def _pool_predictions(
    network: Gru, languages: tuple[str, ...], column: pa.Array
) -> tuple:
    texts = TextBatch(pc.utf8_lower(column))
    is_letter = texts.letters()
    pooled = np.full((len(texts), len(languages)), 1e-12)
    for rows, positions, in_bounds, probabilities in _predict_windows(network, texts):
        mask = in_bounds & is_letter[positions]
        np.add.at(pooled, rows, (probabilities * mask).sum(axis=1, dtype=np.float64).T)
    has_letter = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
    pooled *= (has_letter / pooled.sum(axis=1))[:, None]
    language_codes = pa.array([*languages, UNDETERMINED])
    probability_maps = pa.MapArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(languages),
        language_codes.take(np.tile(np.arange(len(languages)), len(texts))),
        pooled.ravel(),
    )
    predictions = np.where(has_letter, pooled.argmax(axis=1), len(languages))
    return language_codes.take(predictions), pooled.max(axis=1), probability_maps


def _segment_by_language(
    network: Gru, languages: tuple[str, ...], column: pa.Array
) -> tuple:
    texts = TextBatch(pc.utf8_lower(column))
    labels = np.zeros(len(texts.data), np.int32)
    for _, positions, in_bounds, probabilities in _predict_windows(network, texts):
        labels[positions[in_bounds]] = probabilities.argmax(axis=0)[in_bounds]
    char_offsets = np.flatnonzero((texts.data & 0xC0) != 0x80)
    rows = np.searchsorted(texts.bounds, char_offsets, "right") - 1
    segment_starts = run_starts(labels[char_offsets], rows)
    bounds = np.append(char_offsets[segment_starts], len(labels))
    rows = rows[segment_starts]
    segments = to_struct_list_array(
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        start=texts.code_points(rows, bounds[:-1]),
        end=texts.code_points(rows, bounds[1:]),
        lang=pa.array(languages).take(labels[bounds[:-1]]),
    )
    return (segments,)
