"""Align two tokenizations of the same texts, to transfer labels or logits between them.

Two tokens are linked if their byte spans overlap. A group ends wherever both tokenizations share a
token boundary, making it the smallest unit that both can represent. `align` finds groups and links
without a shuffle, `count_links` aggregates the links into a translation table, and
`compute_link_weights` scores each document against that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, monotonically_increasing_id, when

from quarterhouse.llm.frames import map_texts, checkpoint_to_scratch, text, with_fields
from quarterhouse.llm.texts import (
    RaggedArray,
    TextBatch,
    to_binary_array,
    counts_to_bounds,
    chunks,
    join_strings,
    run_starts,
    to_struct_list_array,
)
from quarterhouse.llm.token_spans import SpanTokenizer, Tokens
from quarterhouse.llm.word_memo import WordCache, word_starts, build_word_index

# A record in `links`: the packed token pair (id_a * 2**32 + id_b) and its occurrence count.
LINK_DTYPE = np.dtype([("pair", "<i8"), ("times", "<i4")])

WEIGHT_COLUMNS = ("n_links", "n_best", "count_sum")

_REPLACED_COLUMNS = ("links", *WEIGHT_COLUMNS)
_ALIGNMENT_SCHEMA = (
    "ids_a array<int>, ends_a array<int>, ids_b array<int>, ends_b array<int>, "
    "n_groups long, groups string, links binary"
)
_CHUNK_BYTES = 2 << 20
_LINK_CHUNK_BYTES = 16 << 20
_PASSAGE_BYTES = 256


def align(
    docs: DataFrame, tokenizer_a: SpanTokenizer, tokenizer_b: SpanTokenizer
) -> DataFrame:
    """Tokenize each space-prefixed text with both tokenizers, without special tokens, and add:

    - `ids_a`, `ends_a`, `ids_b`, `ends_b`: each tokenizer's ids and their exclusive end offsets, in
      bytes, counting the leading space.
    - `n_groups` and `groups`: the group count and the ids by group, as `a1,a2|b1;a3|b2,b3`.
    - `links`: one `LINK_DTYPE` record per distinct pair of ids linked in the text.

    A text has no tokens if it is null or empty, or if either tokenization is lossy. Long texts are
    not truncated. Duplicate rows get identical results, and empty input gives empty output. Other
    columns pass through unless their names collide with an output column.
    """
    return with_fields(
        docs,
        map_texts(
            _Aligner(tokenizer_a, tokenizer_b), _ALIGNMENT_SCHEMA, text(), _CHUNK_BYTES
        ),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` linking each (`id_a`, `id_b`) pair, and flag top pairs as `is_best`.

    `is_best` marks the highest count per `id_a`, including ties. Every row counts as a document,
    including duplicates. Tasks pre-aggregate their rows, and the number of pairs per id is bounded
    by the size of the other vocabulary, so there are no hot keys.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["links"], _LINK_CHUNK_BYTES):
                linked_pairs = _unpack_link_records(batch["links"][rows]).values["pair"]
                pairs, counts = np.unique(linked_pairs, return_counts=True)
                yield pa.record_batch({**_unpack_pair_ids(pairs), "documents": counts})

    schema = "id_a int, id_b int, documents long"
    partial_counts = aligned.select("links").mapInArrow(compute_partial_counts, schema)
    counts = partial_counts.groupBy("id_a", "id_b").agg(
        F.sum("documents").alias("documents")
    )
    max_count = F.max("documents").over(Window.partitionBy("id_a"))
    return counts.withColumn("is_best", col("documents") == max_count)


def compute_link_weights(
    aligned: DataFrame, max_broadcast_pairs: int = 1 << 20
) -> DataFrame:
    """Replace `links` with each row's `WEIGHT_COLUMNS`, based on `count_links` over all rows.

    `n_links` counts overlapping token pairs, `n_best` counts those flagged `is_best`, and
    `count_sum` sums the document counts of all links. All are zero for a row without links. Up to
    `max_broadcast_pairs` of the most frequent pairs are sent to the tasks, at 17 bytes each. Rarer
    pairs are joined, with the same result. Other columns are checkpointed to scratch storage, so
    drop large ones first.
    """
    column_names = {
        f"column_{position}": name for position, name in enumerate(aligned.columns)
    }
    passthrough = {
        alias: name
        for alias, name in column_names.items()
        if name.lower() not in _REPLACED_COLUMNS
    }
    with_row_ids = aligned.select("*", "links", monotonically_increasing_id())
    staged = checkpoint_to_scratch(
        with_row_ids.toDF(*column_names, "links", "row").select(
            *passthrough, "links", "row"
        )
    )

    counts = checkpoint_to_scratch(count_links(staged))
    is_frequent = col("documents") >= _find_count_threshold(counts, max_broadcast_pairs)
    schema = f"{' long, '.join(WEIGHT_COLUMNS)} long, rare array<struct<id_a: int, id_b: int, times: int>>"
    weights = map_texts(
        _LinkScorer.of(counts.where(is_frequent).toArrow()), schema, col("links")
    )
    partial_weights = checkpoint_to_scratch(
        with_fields(staged.select("row", "links"), weights).drop("links")
    )

    rare_links = partial_weights.select("row", inline("rare")).join(
        counts.where(~is_frequent), ["id_a", "id_b"]
    )
    rare_weights = rare_links.select(
        "row",
        when(col("is_best"), col("times")).alias("n_best"),
        (col("documents") * col("times")).alias("count_sum"),
    )
    all_weights = partial_weights.drop("rare").unionByName(
        rare_weights, allowMissingColumns=True
    )
    totals = all_weights.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in WEIGHT_COLUMNS)
    )
    return (
        staged.join(totals, "row")
        .select(*passthrough, *WEIGHT_COLUMNS)
        .toDF(*passthrough.values(), *WEIGHT_COLUMNS)
    )


@dataclass
class _Aligner:
    """Aligns each distinct word in a chunk once, then assembles the results for each text."""

    first: SpanTokenizer
    second: SpanTokenizer

    def __call__(self, column: pa.Array) -> list:
        texts = TextBatch(pc.binary_replace_slice(column, 0, 0, " "))
        distinct_words, words, starts = build_word_index(texts, self._splits)
        tokenized = self._memo(distinct_words)
        bounds = TextBatch(distinct_words).bounds
        is_lossless = tokenized["faithful"].to_numpy(zero_copy_only=False)
        (ids_a, ends_a), (ids_b, ends_b) = (
            _flatten_word_tokens(tokenized[side], bounds) for side in "ab"
        )

        has_tokens = RaggedArray(is_lossless[words.values], words.bounds).reduce(
            np.logical_and
        )
        has_tokens &= texts.sizes > 1
        is_valid = np.repeat(has_tokens, words.sizes)
        shifts = (starts - texts.bounds[words.rows] - bounds[words.values])[
            is_valid
        ].astype(np.int32)
        words = RaggedArray(
            words.values[is_valid], counts_to_bounds(words.sizes * has_tokens)
        )

        def gather_by_text(values: np.ndarray, ends: np.ndarray) -> RaggedArray:
            """Assign 32-bit values to words by their `ends` offsets, and gather them per text."""
            by_word = to_binary_array(
                values.view(np.uint8), 4 * ends.searchsorted(bounds, "right")
            )
            packed = TextBatch(
                join_strings(by_word.take(words.values), words.bounds, b"")
            )
            return RaggedArray(packed.data.view(np.int32), packed.bounds // 4)

        spans = []
        for side, ids, ends in (("a", ids_a, ends_a), ("b", ids_b, ends_b)):
            ids_by_text, ends_by_text = gather_by_text(ids, ends), gather_by_text(
                ends.astype(np.int32), ends
            )
            ends_by_text.values[:] += shifts.repeat(
                tokenized[side].value_lengths().take(words.values)
            )
            spans += [
                pa.ListArray.from_arrays(offsets, values)
                for values, offsets in (ids_by_text, ends_by_text)
            ]

        # Exactly one token pair overlaps between consecutive end offsets from either tokenizer.
        end_counts = np.bincount(np.concatenate([ends_a, ends_b]))
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        pairs = ids_a[ends_a.searchsorted(link_ends)].astype(np.int64) << 32
        pairs = pa.array(
            pairs | ids_b[ends_b.searchsorted(link_ends)]
        ).dictionary_encode()

        group_bounds = np.append(0, group_ends)
        group_strings = [
            join_strings(
                pc.cast(ids, pa.string()), ends.searchsorted(group_bounds, "right"), ","
            )
            for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
        ]
        word_group_bounds = group_ends.searchsorted(bounds, "right")
        by_word = join_strings(
            pc.binary_join_element_wise(*group_strings, "|"), word_group_bounds, ";"
        )
        return [
            *spans,
            RaggedArray(np.diff(word_group_bounds)[words.values], words.bounds).reduce(
                np.add
            ),
            join_strings(by_word.take(words.values), words.bounds, ";"),
            _build_link_records(
                pairs.dictionary.to_numpy(),
                gather_by_text(pairs.indices.to_numpy(), link_ends),
            ),
        ]

    def _tokenize(self, column: pa.Array) -> pa.RecordBatch:
        """Flag the words both tokenizers encode losslessly, and return their ids and end offsets.

        Offsets are relative to the word. Words are batched into one tokenizer call where they
        cannot affect each other's tokens.
        """
        words = TextBatch(column)
        starts = words.bounds[:-1]
        is_passage_start = np.isin(
            starts, word_starts(words.data) if self._splits else [], invert=True
        )
        is_passage_start[run_starts(starts // _PASSAGE_BYTES)] = True
        tokens_a, tokens_b = (
            tokenizer.tokenize(column, starts[is_passage_start])
            for tokenizer in (self.first, self.second)
        )
        is_lossless = tokens_a.is_faithful & tokens_b.is_faithful

        def group_by_word(tokens: Tokens) -> pa.Array:
            word_indices = words.bounds.searchsorted(tokens.ends) - 1
            is_valid = is_lossless[word_indices]
            ends = (tokens.ends - starts[word_indices]).astype(np.int32)
            bounds = tokens.ends[is_valid].searchsorted(words.bounds, "right")
            return to_struct_list_array(
                bounds, id=tokens.ids[is_valid], end=ends[is_valid]
            )

        return pa.record_batch(
            {
                "faithful": is_lossless,
                "a": group_by_word(tokens_a),
                "b": group_by_word(tokens_b),
            }
        )

    @cached_property
    def _splits(self) -> bool:
        return self.first.keeps_words_apart and self.second.keeps_words_apart

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._tokenize)


@dataclass
class _LinkScorer:
    """Scores links against the frequent pairs' counts, sorted by pair and ending in a sentinel."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> _LinkScorer:
        counts = counts.sort_by([("id_a", "ascending"), ("id_b", "ascending")])
        id_a, id_b, doc_counts, is_best = (
            column.to_numpy() for column in counts.columns
        )
        pairs = np.append(id_a.astype(np.int64) << 32 | id_b, np.iinfo(np.int64).max)
        return cls(pairs, np.append(doc_counts, 0), np.append(is_best, False))

    def __call__(self, column: pa.Array) -> list:
        links, bounds = _unpack_link_records(column)
        positions = self.pairs.searchsorted(links["pair"])
        counts = links["times"].astype(np.int64)
        is_frequent = self.pairs[positions] == links["pair"]
        frequent_counts = counts * is_frequent
        rare_indices = np.flatnonzero(~is_frequent)
        weights = (
            counts,
            frequent_counts * self.is_best[positions],
            frequent_counts * self.documents[positions],
        )
        fields = {
            **_unpack_pair_ids(links["pair"][rare_indices]),
            "times": links["times"][rare_indices],
        }
        return [
            *(RaggedArray(weight, bounds).reduce(np.add) for weight in weights),
            to_struct_list_array(rare_indices.searchsorted(bounds), **fields),
        ]


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_pairs` pairs."""
    bit_length = length(F.bin("documents"))
    buckets = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(n_pairs for _, n_pairs in buckets)
    return next(
        (
            1 << bucket
            for (bucket, _), n_pairs in zip(buckets, running_totals)
            if n_pairs > max_pairs
        ),
        1,
    )


def _build_link_records(pairs: np.ndarray, pair_indices: RaggedArray) -> pa.Array:
    """Build each text's packed `LINK_DTYPE` records from its indices into `pairs`."""
    keys, counts = np.unique(
        pair_indices.rows << 32 | pair_indices.values, return_counts=True
    )
    records = np.empty(len(keys), LINK_DTYPE)
    records["pair"], records["times"] = pairs[keys & 0xFFFFFFFF], counts
    bounds = keys.searchsorted(np.arange(len(pair_indices.bounds)) << 32)
    return to_binary_array(records.view(np.uint8), bounds * LINK_DTYPE.itemsize)


def _unpack_link_records(column: pa.Array) -> RaggedArray:
    packed = TextBatch(column)
    return RaggedArray(
        packed.data.view(LINK_DTYPE), packed.bounds // LINK_DTYPE.itemsize
    )


def _unpack_pair_ids(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return {"id_a": (pairs >> 32).astype(np.int32), "id_b": pairs.astype(np.int32)}


def _flatten_word_tokens(
    word_tokens: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and end offsets, adding each word's start offset from `bounds`."""
    ids, ends = (field.to_numpy() for field in word_tokens.flatten().flatten())
    return ids, ends + bounds[word_tokens.value_parent_indices().to_numpy()]
