"""A batch of texts as numpy arrays, so that tasks find and hash words without a loop over them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map under which 64-bit integers look random."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """For each start, `count` integers from there on, all in one array."""
    bounds = counts_to_bounds(counts) * step
    return np.arange(0, bounds[-1], step) + np.repeat(starts - bounds[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


class RaggedArray(NamedTuple):
    """One list per text: those of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """One value per list; zero for an empty one."""
        filled = self.sizes > 0
        result = np.zeros(len(filled), self.values.dtype)
        result[filled] = operation.reduceat(self.values, self.bounds[:-1][filled])
        return result

    def as_sets(self) -> RaggedArray:
        """Each list sorted and without repeats."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        kept = run_starts(values, self.rows)
        return RaggedArray(values[kept], np.searchsorted(kept, self.bounds))


class WordSpans(NamedTuple):
    """Byte ranges within a batch; those of text i are numbered `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """The bytes of a string or binary column laid end to end, with nulls as empty texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        padded = np.pad(
            np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]], (0, 8)
        )
        self.bounds = offsets - offsets[0]
        self.sizes = np.diff(self.bounds)
        self.data = padded[:-8]
        self.octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.sizes)

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The first eight bytes or fewer of each range, as an integer."""
        return self.octets[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each whole range."""
        total = mix64(self.load(starts, lengths)) + lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > 8)
        counts = (lengths[long] - 1) // 8
        owners = np.repeat(long, counts)
        skipped = concat_ranges(8, counts, step=8)
        rest = mix64(self.load(starts[owners] + skipped, lengths[owners] - skipped))
        rest = mix64(rest + skipped.astype(np.uint64))
        total[long] += RaggedArray(rest, counts_to_bounds(counts)).reduce(np.add)
        return total

    def spaced_words(self) -> WordSpans:
        """The runs of anything but ASCII white space."""
        return self._runs((self.data != ord(" ")) & ~self._between("\t", "\r"))

    def bare_words(self) -> WordSpans:
        """The runs of letters and digits."""
        return self._runs(self.letters() | self._between("0", "9"))

    def letters(self) -> np.ndarray:
        """Which bytes belong to letters: beyond ASCII, all but the main punctuation blocks."""
        data = self.data
        found = self._between("a", "z") | self._between("A", "Z") | (data >= 0x80)
        found = np.pad(found, (0, 2))
        latin = np.flatnonzero(data == 0xC2)
        general = np.flatnonzero(((data[:-1] & 0xFE) == 0xE2) & (data[1:] == 0x80))
        found[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
            False
        )
        return found[:-2]

    def shingles(
        self, words: WordSpans, width: int, whole_if_short: bool = False
    ) -> RaggedArray:
        """The hash of every `width` consecutive words of each text, in order.

        A text with fewer words has no shingle, or with `whole_if_short` one of all its words.
        """
        counts = np.diff(words.bounds)
        firsts = counts_to_bounds(counts + width - 1)
        spaced = np.zeros(firsts[-1] + width - 1, np.uint64)
        spaced[concat_ranges(firsts[:-1], counts)] = self.hashes(
            words.starts, words.lengths
        )
        rolled = np.zeros(firsts[-1], np.uint64)
        for skipped in range(width):
            rolled *= _HASH_MULTIPLIER
            rolled += spaced[skipped : skipped + len(rolled)]
        sizes = np.maximum(counts - width + 1, (counts > 0) & whole_if_short)
        return RaggedArray(
            mix64(rolled[concat_ranges(firsts[:-1], sizes)]), counts_to_bounds(sizes)
        )

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Byte positions in the batch as numbers of code points from the start of their texts."""
        trailing = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.bounds[rows]
        return (
            positions
            - starts
            - trailing.searchsorted(positions)
            + trailing.searchsorted(starts)
        )

    def _between(self, low: str, high: str) -> np.ndarray:
        return (self.data >= ord(low)) & (self.data <= ord(high))

    def _runs(self, inside: np.ndarray) -> WordSpans:
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return WordSpans(starts, ends - starts, np.searchsorted(starts, self.bounds))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with about `size` bytes of text, to bound the memory of one step."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    cuts = run_starts(counts_to_bounds(lengths)[:-1] // size).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(column)]))


def to_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """An Arrow column with a list of structs per text."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the stretches of `data` between two `bounds`, without a copy."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def join_strings(
    parts: pa.Array, bounds: np.ndarray, separator: str | bytes
) -> pa.Array:
    """One string for each stretch of `parts` between two `bounds`."""
    return pc.binary_join(pa.ListArray.from_arrays(bounds, parts), separator)
