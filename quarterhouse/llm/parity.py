"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference, which is small
for similar sets. If the sketches are split into more blocks than that, the pigeonhole principle
guarantees that similar sets have matching blocks.

The join uses a wide sketch stored sparsely: each block is keyed by the XOR of the hashes that set
its bits. Pairwise comparison uses the same sketch folded to a few bits per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterhouse.llm.texts import (
    RaggedArray,
    TextBatch,
    counts_to_bounds,
    concat_ranges,
    mix64,
)

_FOLDED_BITS_PER_SHINGLE = 16


class SketchBlocks(NamedTuple):
    """Sketch blocks used as join keys. Similar sets match on more than `spare` blocks of a sketch."""

    rows: np.ndarray
    keys: np.ndarray
    spare: np.ndarray


class SimilarPairs(NamedTuple):
    """The index of a set (`one`) and the indices of the sets similar to it (`others`)."""

    one: int
    others: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of `width`-word shingles whose Jaccard similarity is at least `threshold`."""

    width: int
    threshold: Fraction

    def sets(self, column: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        texts = TextBatch(pc.ascii_lower(column))
        return texts.shingles(
            texts.spaced_words(), self.width, whole_if_short=True
        ).as_sets()

    def blocks(self, sets: RaggedArray, use_lower_band: bool) -> SketchBlocks:
        """Compute each set's sketch blocks in its size band, or the one below if `use_lower_band`.

        Two sets are joined in the smaller set's band. Bands are wide enough that a set has matches
        in at most one band besides its own.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        growth = max(1.5, float(self.threshold) ** -2)
        band_limits = np.unique(
            np.ceil(growth ** np.arange(np.log(2**32) / np.log(growth) + 1))
        )
        band_limits = band_limits.astype(np.int64)
        sizes = sets.sizes
        bands = np.searchsorted(band_limits, sizes) - use_lower_band
        is_eligible = (
            (sizes > 0)
            & (bands >= 0)
            & (band_limits[bands] * denominator >= sizes * numerator)
        )
        max_match_size = (
            band_limits[bands] if use_lower_band else sizes * denominator // numerator
        )
        max_diffs = self._max_difference(sizes + max_match_size)

        # Allocate more blocks than can differ so that the join can drop the most frequent ones.
        band_max_diffs = band_limits[bands] * (denominator - numerator) // numerator
        n_blocks = (
            np.ceil(1.15 * band_max_diffs + 2 * np.sqrt(band_max_diffs) + 9).astype(
                np.int64
            )
            * is_eligible
        )
        offsets = counts_to_bounds(n_blocks)
        hashes, set_indices = sets.values, sets.rows
        hashes = hashes[is_eligible[set_indices]]
        set_indices = set_indices[is_eligible[set_indices]]
        keys = mix64(concat_ranges(bands << 40, n_blocks))
        block_indices = (hashes >> 33).astype(np.int64) * n_blocks[set_indices] >> 31
        np.bitwise_xor.at(keys, offsets[set_indices] + block_indices, hashes)
        rows = np.repeat(np.arange(len(sizes)), n_blocks)
        return SketchBlocks(rows, keys.view(np.int64), (n_blocks - max_diffs - 1)[rows])

    def merge(self, sets: RaggedArray, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label reachable from each set through similar sets or equal labels.

        Sets that already share a label are skipped, so a cluster of duplicates costs one comparison
        per set. Other pairs are intersected only if their sketches are close in Hamming distance.
        """
        labels, sizes = labels.copy(), sets.sizes
        n_words = _FOLDED_BITS_PER_SHINGLE * len(sets.values) // (64 * len(sizes)) + 1
        word, bit = np.divmod(sets.values % np.uint64(64 * n_words), np.uint64(64))
        sketches = np.zeros((len(sizes), n_words), np.uint64)
        np.bitwise_xor.at(
            sketches.ravel(), sets.rows * n_words + word.astype(np.int64), 1 << bit
        )
        for i in range(len(sizes) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            max_diffs = self._max_difference(sizes[i] + sizes[candidates])
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= max_diffs
            )
            for j, max_diff in zip(candidates[is_close], max_diffs[is_close]):
                low, high = sorted((labels[i], labels[j]))
                if (
                    low != high
                    and _symmetric_difference_size(sets.of(i), sets.of(j)) <= max_diff
                ):
                    labels[labels == high] = low
        return labels

    def links(
        self, sets: RaggedArray, left_mask: np.ndarray | None = None
    ) -> Iterator[SimilarPairs]:
        """Yield each pair of similar sets once; with `left_mask`, only pairs across its two sides.

        Each set is delta-encoded against the shingles found in a majority of sets. This preserves
        pairwise symmetric differences and leaves little to intersect for near duplicates.
        """
        sizes = sets.sizes
        indices = np.arange(len(sets.sizes))
        _, shingles, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        majority = indices[:, None] << 32 | np.flatnonzero(2 * counts > len(sizes))
        packed_deltas = np.setxor1d(
            sets.rows << 32 | shingles, majority.ravel(), assume_unique=True
        )
        rows, shingles = np.divmod(packed_deltas, 1 << 32)
        delta_sizes = np.bincount(rows, minlength=len(sizes))
        counts = np.bincount(shingles)
        deltas = RaggedArray(shingles, counts_to_bounds(delta_sizes))
        inverted_index = RaggedArray(
            rows[np.argsort(shingles)], counts_to_bounds(counts)
        )
        for i in indices[:-1] if left_mask is None else indices[left_mask]:
            delta = deltas.of(i)
            postings = inverted_index.values[
                concat_ranges(inverted_index.bounds[delta], counts[delta])
            ]
            diff_sizes = (
                delta_sizes[i]
                + delta_sizes
                - 2 * np.bincount(postings, minlength=len(sizes))
            )
            total_sizes = sizes[i] + sizes
            is_candidate = indices > i if left_mask is None else ~left_mask
            matches = np.flatnonzero(
                is_candidate & (diff_sizes <= self._max_difference(total_sizes))
            )
            total_sizes = total_sizes[matches]
            diff_sizes = diff_sizes[matches]
            yield SimilarPairs(
                i, matches, (total_sizes - diff_sizes) / (total_sizes + diff_sizes)
            )

    def _max_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of similar sets whose sizes sum to `total_size`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return len(left) + len(right) - 2 * intersection_size
