"""Size-partitioned MinHash keys for finding short items inside long texts.

Based on Zhu et al., "LSH Ensemble" (2016). A short item and a long text that contains it have
near-zero Jaccard similarity, so plain MinHash would miss the match. Items are therefore partitioned
by distinct shingle count, and each partition splits texts into overlapping windows of twice that
size. If a text contains an item's minimum-hash shingle, those two sizes give the probability that
it is also the minimum of its window, which determines how many hash functions the partition needs.
An item shorter than one shingle has a single key, a hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterhouse.llm.texts import (
    RaggedArray,
    TextBatch,
    counts_to_bounds,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_list_array,
)

_LOCAL_FILTER_BYTES = 1 << 22
_HASH_BASE = 0x9E3779B97F4A7C15
# Matches a character from a script written without spaces, or full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
    r"|[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


class ContainmentRule(NamedTuple):
    """Criteria for whether a text contains an item; see `contamination.find_items`."""

    width: int
    threshold: float
    miss_rate: float
    short_cover: float

    def shingles(self, column: pa.Array) -> RaggedArray:
        texts = _normalize_text(column)
        return texts.shingles(texts.bare_words(), self.width)

    def shapes(self, items: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's partition, distinct shingle count and, if that is zero, word count."""
        sizes = self.shingles(items).as_sets().sizes
        return (
            _assign_size_partitions(sizes),
            sizes,
            np.diff(_normalize_text(items).bare_words().bounds) * (sizes == 0),
        )


class KeyFilter:
    """A single-hash Bloom filter of item keys, used to drop most non-matching keys map-side."""

    def __init__(self, size_bytes: int):
        self.cells = np.zeros(1 << size_bytes.bit_length() - 1, np.uint8)

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.cells, *self._places(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of all keys that were added, plus a few false positives."""
        byte_indices, bit_masks = self._places(keys)
        return np.flatnonzero(self.cells.take(byte_indices) & bit_masks != 0)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> 3 & len(self.cells) - 1, np.uint8(1) << (
            keys.astype(np.uint8) & 7
        )


class Sketcher:
    """Generates LSH keys such that a text is likely to share one with each item it contains.

    Takes the items' `ContainmentRule.shapes`. Only the minimum size in each partition matters, so
    the shapes can be pre-aggregated to those minimums.
    """

    def __init__(
        self,
        rule: ContainmentRule,
        partitions: np.ndarray,
        sizes: np.ndarray,
        words: np.ndarray,
    ):
        self.rule = rule
        collision_probs = rule.threshold * sizes / (sizes + (2 << partitions))
        partitions, collision_probs = partitions[sizes > 0], collision_probs[sizes > 0]
        self._hash_counts = {
            int(partition): ceil(
                log(rule.miss_rate)
                / log(1 - collision_probs[partitions == partition].min())
            )
            for partition in np.unique(partitions)
        }
        self._short_widths = np.unique(words[words > 0])

    def item_keys(self, items: pa.Array, shingle_sets: RaggedArray) -> RaggedArray:
        """Return each item's MinHash keys for its partition, or one n-gram key for a short item."""
        long_rows = np.flatnonzero(shingle_sets.sizes)
        hasher = _NgramHasher(items)
        short_rows = np.flatnonzero(
            (shingle_sets.sizes == 0) & (hasher.words.sizes > 0)
        )
        key_batches = [
            (
                short_rows,
                hasher.hashes(
                    hasher.words.bounds[short_rows], hasher.words.bounds[short_rows + 1]
                ),
            )
        ]
        partitions = _assign_size_partitions(shingle_sets.sizes[long_rows])
        hash_counts = np.array(
            [self._hash_counts[partition] for partition in partitions]
        )
        for hash_index, hashes in self._permutations(shingle_sets):
            keys = _key(
                partitions,
                hash_index,
                np.minimum.reduceat(hashes, shingle_sets.bounds[long_rows]),
            )
            key_batches.append(
                (long_rows[hash_index < hash_counts], keys[hash_index < hash_counts])
            )
        return _distinct_per_row(key_batches, len(items))

    def text_keys(
        self, column: pa.Array, shingles: RaggedArray, key_filter: KeyFilter
    ) -> RaggedArray:
        """Return each text's window keys and short n-gram keys that pass `key_filter`."""
        key_batches = [(np.zeros(0, np.int64),) * 2]
        for key_source in (self._window_keys(shingles), self._short_keys(column)):
            for rows, keys in key_source:
                hits = key_filter.may_hold(keys)
                key_batches.append((rows[hits], keys[hits]))
        return _distinct_per_row(key_batches, len(column))

    def _window_keys(
        self, shingles: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        layouts = {}
        for partition in self._hash_counts:
            block_counts = -(-shingles.sizes >> partition)
            starts = concat_ranges(shingles.bounds[:-1], block_counts, 1 << partition)
            rows = np.repeat(np.arange(len(block_counts)), block_counts)
            # A window spans one block of shingles and the next block in the same text.
            next_blocks = np.arange(len(rows)) + (np.diff(rows, append=-1) == 0)
            layouts[partition] = starts, rows, next_blocks

        for hash_index, hashes in self._permutations(shingles):
            for partition, (starts, rows, next_blocks) in layouts.items():
                if hash_index < self._hash_counts[partition]:
                    min_hashes = np.minimum.reduceat(hashes, starts)
                    yield rows, _key(
                        partition,
                        hash_index,
                        np.minimum(min_hashes, min_hashes.take(next_blocks)),
                    )

    def _short_keys(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(self._short_widths):
            hasher = _NgramHasher(column)
            rows = hasher.words.rows
            remaining_words = hasher.words.bounds[rows + 1] - np.arange(len(rows))
            min_width = self.rule.short_cover * hasher.words.sizes[rows]
            for width in self._short_widths:
                starts = np.flatnonzero(
                    (remaining_words >= width) & (width >= min_width)
                )
                yield rows[starts], hasher.hashes(starts, starts + width)

    def _permutations(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        low = shingles.values.astype(np.uint32)
        high = (shingles.values >> 32).astype(np.uint32)
        factors = mix64(np.arange(max(self._hash_counts.values(), default=0))).astype(
            np.uint32
        )
        return (
            (hash_index, low * (factor | 1) + high)
            for hash_index, factor in enumerate(factors)
        )


class ContainmentIndex:
    """An in-memory index of keys and shingles, for an item set small enough to broadcast."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._ids = items["item_id"].combine_chunks()
        self._sketcher = Sketcher(rule, *rule.shapes(items["text"]))
        self._sets = rule.shingles(items["text"]).as_sets()
        keys = self._sketcher.item_keys(items["text"], self._sets)
        order = np.argsort(keys.values)
        self._keys = keys.values[order]
        self._owners = keys.rows[order].astype(np.int32)
        self._filter = KeyFilter(_LOCAL_FILTER_BYTES)
        self._filter.add(self._keys)

    def search(self, column: pa.Array) -> tuple[pa.Array]:
        """Return, for each text, the `item_id` and `containment` of the items it contains."""
        rule = self._sketcher.rule
        shingles = rule.shingles(column)
        rows, items = self._candidates(
            self._sketcher.text_keys(column, shingles, self._filter)
        )
        scores = np.ones(len(rows))
        has_shingles = self._sets.sizes[items] > 0
        scores[has_shingles] = self._containments(
            shingles, rows[has_shingles], items[has_shingles]
        )
        matches = np.flatnonzero(scores >= rule.threshold)
        bounds = np.searchsorted(rows[matches], np.arange(len(column) + 1))
        ids = self._ids.take(items[matches])
        return (to_struct_list_array(bounds, item_id=ids, containment=scores[matches]),)

    def _candidates(self, keys: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that share a key, sorted by text index."""
        starts = self._keys.searchsorted(keys.values)
        counts = self._keys.searchsorted(keys.values, "right") - starts
        pairs = (
            np.repeat(keys.rows, counts) << 32
            | self._owners[concat_ranges(starts, counts)]
        )
        return np.divmod(np.unique(pairs), 1 << 32)

    def _containments(
        self, shingles: RaggedArray, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(rows))
        group_starts = run_starts(rows)
        sizes = self._sets.sizes[items]
        for group in map(slice, group_starts, [*group_starts[1:], len(rows)]):
            text_shingles = np.sort(shingles.of(rows[group.start]))
            item_shingles = self._sets.values[
                concat_ranges(self._sets.bounds[items[group]], sizes[group])
            ]
            is_present = (
                text_shingles.take(
                    text_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            )
            scores[group] = (
                np.add.reduceat(is_present, counts_to_bounds(sizes[group])[:-1])
                / sizes[group]
            )
        return scores


class _NgramHasher:
    """Computes a rolling hash for any n-gram of `words`."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        texts = _normalize_text(column)
        starts, lengths, bounds = texts.bare_words()
        self.words = RaggedArray(texts.hashes(starts, lengths), bounds)
        powers, self._inverses = (
            np.cumprod(np.full(len(starts), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._sums = np.pad(np.cumsum(self.words.values * powers), (1, 0))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums).view(np.int64)


def _normalize_text(column: pa.Array | pa.ChunkedArray) -> TextBatch:
    """Lowercase the texts, and split scripts written without spaces into one word per character."""
    return TextBatch(
        pc.replace_substring_regex(
            pc.utf8_lower(column), _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    )


def _assign_size_partitions(sizes: np.ndarray) -> np.ndarray:
    """Assign each item to the smallest partition p where its distinct shingle count is <= 2**p."""
    return np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)


def _key(
    partition: np.ndarray | int, hash_index: int, min_hashes: np.ndarray
) -> np.ndarray:
    """Build LSH keys. MinHash values are small, so a per-hash offset spreads them over a filter."""
    return min_hashes.astype(np.int64) + (partition << 16 | hash_index) * 0x1_9E37_79B1


def _distinct_per_row(
    key_batches: list[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> RaggedArray:
    rows, keys = map(np.concatenate, zip(*key_batches))
    order = np.lexsort((keys, rows))
    order = order[run_starts(rows[order], keys[order])]
    return RaggedArray(keys[order], np.searchsorted(rows[order], np.arange(n_rows + 1)))
