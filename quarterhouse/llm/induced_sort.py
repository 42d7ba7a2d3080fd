"""Suffix array and longest common prefix (LCP) array construction by external induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A leftmost S-type (LMS) position is the start of a local minimum in the text. Once the LMS suffixes
are sorted, two sweeps over a priority queue induce the order and LCP values of all other suffixes.
LMS suffixes are sorted by naming each LMS substring with its rank and recursively sorting the
reduced text, which is at most half as long, until no LMS positions remain.

A reduced text has nearly as many distinct symbols as positions, so a sweep cannot process them one
at a time. The alphabet is therefore partitioned. Each partition holds either one frequent symbol,
whose suffixes stream through the queue, or many rare symbols with about one block of suffixes in
total, which are induced in a single step.

Only the newest queue entries and the current block are held in memory. Older entries spill to disk
as sorted runs, and text-sized arrays are memory-mapped.
"""

from __future__ import annotations

import heapq
import io
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

from quarterhouse.llm.texts import run_starts

# A suffix tuple is one integer: position in the high bits, LCP with its predecessor in the low bits.
_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1


@dataclass(frozen=True)
class Workspace:
    """Scratch storage that holds about `capacity` tuples in memory and spills the rest to `folder`.

    Without a folder, everything stays in memory. Spill files are anonymous, so they are removed
    when their arrays are released, even if the process is killed.
    """

    folder: str | None
    capacity: int = 1 << 21

    @property
    def block(self) -> int:
        return max(self.capacity // 16, 2)

    def array(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds a few blocks."""
        if self.folder is None or length <= 4 * self.block:
            return np.zeros(length, dtype)
        with self._open() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(length,)))

    def gather(self, chunks: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
        """Concatenate a stream of array tuples into one read-only array per tuple element."""
        with ExitStack() as stack:
            files = []
            for chunk in chunks:
                files = files or [stack.enter_context(self._open()) for _ in chunk]
                for file, values in zip(files, chunk):
                    file.write(values.tobytes())
            return [
                (
                    np.asarray(np.memmap(file, values.dtype, "r"))
                    if self.folder
                    else np.frombuffer(file.getvalue(), values.dtype)
                )
                for file, values in zip(files, chunk)
            ]

    def blocks(self, length: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(i, min(i + self.block, length))
            for i in range(start, length, self.block)
        )

    def _open(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()


class _SortedRun(NamedTuple):
    least: int
    age: int
    spilled: bool
    keys: np.ndarray
    tuples: np.ndarray


class SpillingQueue:
    """A priority queue with batched push and pop. Equal keys are popped in FIFO order."""

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._runs: list[_SortedRun] = []
        self._ages = count()
        self._held = 0

    def __bool__(self) -> bool:
        return bool(self._runs)

    @property
    def least(self) -> int:
        return self._runs[0].least

    def push(self, keys: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples that are already sorted by key."""
        self._add(next(self._ages), False, keys, tuples)
        self._held += len(keys)
        if self._held > self._space.capacity // 2:
            self._spill()

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the minimum key with up to one block of its oldest tuples."""
        key = self.least
        remaining = self._space.block
        chunks = []
        while remaining and self and self.least == key:
            _, age, spilled, keys, tuples = heapq.heappop(self._runs)
            num_popped = keys[:remaining].searchsorted(keys[0], "right")
            chunks.append(tuples[:num_popped])
            remaining -= num_popped
            self._add(age, spilled, keys[num_popped:], tuples[num_popped:])
        return key, np.concatenate(chunks)

    def _add(
        self, age: int, spilled: bool, keys: np.ndarray, tuples: np.ndarray
    ) -> None:
        if len(keys):
            heapq.heappush(
                self._runs, _SortedRun(int(keys[0]), age, spilled, keys, tuples)
            )

    def _spill(self) -> None:
        """Merge the in-memory runs into a single sorted run on disk."""
        in_memory = sorted(
            (run for run in self._runs if not run.spilled), key=lambda run: run.age
        )
        self._runs = sorted(run for run in self._runs if run.spilled)
        keys = np.concatenate([run.keys for run in in_memory])
        tuples = np.concatenate([run.tuples for run in in_memory])
        order = np.argsort(keys, kind="stable")
        buffers = [
            self._space.array(len(order), column.dtype) for column in (keys, tuples)
        ]
        buffers[0][:], buffers[1][:] = keys[order], tuples[order]
        self._add(next(self._ages), True, *buffers)
        self._held = 0


def sort_suffixes(
    text: np.ndarray, depth: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in blocks, along with each suffix's LCP with its predecessor.

    `text` must contain positive symbols followed by a zero sentinel, whose suffix is omitted.
    Suffixes are sorted by their first `depth` symbols, and LCP values are capped at `depth`.
    """
    if not 0 < depth < _UNKNOWN_LCP:
        raise ValueError(f"The depth must be between 1 and {_UNKNOWN_LCP - 1}")
    if len(text) > 1:
        lms = _find_lms_positions(text, workspace)
        partitions = _AlphabetPartitions(text, workspace)
        names = _name_lms_substrings(text, lms, partitions, workspace)
        seeds = _sort_lms_suffixes(text, lms, names, depth, workspace)
        sorted_tuples = _induce(text, partitions, seeds, depth, workspace)
        yield from (
            _unpack(sorted_tuples[block])
            for block in workspace.blocks(len(sorted_tuples))
        )


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Return the LMS positions in text order, ending with the sentinel."""
    lms = workspace.array(len(text) // 2 + 1, np.int64)
    num_lms = 0
    boundaries = np.zeros(0, np.int64)
    for block in workspace.blocks(len(text), start=1):
        changes = np.flatnonzero(text[block] != text[block.start - 1 : block.stop - 1])
        boundaries = np.concatenate([boundaries[-1:], block.start + changes])
        is_descent = text[boundaries] < text[boundaries - 1]
        block_lms = boundaries[:-1][is_descent[:-1] & ~is_descent[1:]]
        lms[num_lms : num_lms + len(block_lms)] = block_lms
        num_lms += len(block_lms)
    lms[num_lms] = len(text) - 1
    return lms[: num_lms + 1]


def _sort_lms_suffixes(
    text: np.ndarray,
    lms: np.ndarray,
    names: np.ndarray,
    depth: int,
    workspace: Workspace,
) -> Iterator[np.ndarray]:
    """Yield sorted LMS suffix tuples, mapping LCPs in the reduced text back to the original."""
    last_position = lms[-1:]
    yield _pack(last_position, 0)
    # LMS positions are at least two symbols apart, so the reduced text needs only half the depth.
    for lms_indices, reduced_lcp in sort_suffixes(names, (depth + 1) // 2, workspace):
        positions = lms[lms_indices]
        lcp = np.minimum(lms[lms_indices + reduced_lcp] - positions, depth)
        prev_positions = np.concatenate([last_position, positions[:-1]])
        extension = _common_prefix_lengths(
            text, positions + lcp, prev_positions + lcp, depth - lcp
        )
        yield _pack(positions, lcp + extension)
        last_position = positions[-1:]


def _name_lms_substrings(
    text: np.ndarray,
    lms: np.ndarray,
    partitions: _AlphabetPartitions,
    workspace: Workspace,
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    # LMS positions are never adjacent, so position // 2 is a unique lookup key.
    lms_lookup = workspace.array(len(text) // 2 + 1, np.uint32)
    for block in workspace.blocks(len(lms)):
        lms_lookup[lms[block] >> 1] = np.arange(block.start, block.stop)
    # Induce leftmost L-type (LML) positions from LMS, then LMS from LML, discarding intermediates.
    lml = _find_chain_ends(text, partitions, lms, workspace, upwards=True)
    sorted_lms = _find_chain_ends(
        text, partitions, lml[::-1], workspace, upwards=False
    )[::-1]

    names = workspace.array(len(lms), np.uint32)
    num_names = 0
    last_index = [len(lms) - 1]
    for block in workspace.blocks(len(sorted_lms)):
        indices = np.concatenate([last_index, lms_lookup.take(sorted_lms[block] >> 1)])
        starts = lms.take(indices)
        sizes = lms.take(indices + 1, mode="clip") - starts + 1
        limits = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
        is_distinct = (
            _common_prefix_lengths(text, starts[1:], starts[:-1], limits) < sizes[1:]
        )
        names[indices[1:]] = num_names + np.cumsum(is_distinct)
        num_names = num_names + is_distinct.sum()
        last_index = indices[-1:]
    return names


def _find_chain_ends(
    text: np.ndarray,
    partitions: _AlphabetPartitions,
    starts: np.ndarray,
    workspace: Workspace,
    upwards: bool,
) -> np.ndarray:
    """Return the end positions of the induction chains seeded at `starts`, in sweep order."""
    ends = workspace.array(len(starts), np.int64)
    num_ends = 0
    seeds = (_pack(starts[block], 0) for block in workspace.blocks(len(starts)))
    for step in _InductionSweep(text, partitions, 0, workspace, upwards).run(seeds):
        end_tuples = step.tuples.compress(
            (step.keys & 1 == 0) & (step.keys_before < step.keys)
        )
        ends[num_ends : num_ends + len(end_tuples)] = end_tuples >> _LCP_BITS
        num_ends += len(end_tuples)
    return ends[:num_ends]


def _induce(
    text: np.ndarray,
    partitions: _AlphabetPartitions,
    seeds: Iterable[np.ndarray],
    depth: int,
    workspace: Workspace,
) -> np.ndarray:
    """Induce all suffix tuples in ascending order from the sorted LMS tuples."""
    l_type, num_l_type = workspace.array(len(text), np.int64), 0
    for tuples, keys, _ in _InductionSweep(
        text, partitions, depth, workspace, upwards=True
    ).run(seeds):
        induced = tuples.compress(keys & 1 == 0)
        l_type[num_l_type : num_l_type + len(induced)] = induced
        num_l_type += len(induced)
    seeds = _realign_reversed_lcp(
        l_type[:num_l_type][::-1][block] for block in workspace.blocks(num_l_type)
    )

    sorted_tuples = workspace.array(len(text), np.int64)
    end = len(text) - 1
    for tuples, _, _ in _InductionSweep(
        text, partitions, depth, workspace, upwards=False
    ).run(seeds):
        positions, lcp = _unpack(tuples[::-1])
        sorted_tuples[end - len(tuples) : end] = _pack(positions, 0)
        sorted_tuples[end - len(tuples) + 1 : end + 1] |= lcp
        end -= len(tuples)
    return sorted_tuples[:-1]


def _realign_reversed_lcp(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Shift the LCP values of reversed tuples so that each refers to its new predecessor."""
    carry = np.zeros(1, np.int64)
    for tuples in blocks:
        positions, lcp = _unpack(tuples)
        yield _pack(positions, np.concatenate([carry, lcp[:-1]]))
        carry = lcp[-1:]


class _AlphabetPartitions:
    """Range partitions of an alphabet, each with one symbol or less than a block of occurrences."""

    def __init__(self, text: np.ndarray, workspace: Workspace):
        self.top = int(text.max())
        counts = workspace.array(self.top + 1, np.int64)
        for block in workspace.blocks(len(text)):
            np.add.at(counts, text[block], 1)
        bounds, offset = [[0, self.top + 1]], 0
        for block in workspace.blocks(len(counts)):
            ends = offset + np.cumsum(counts[block])
            fills_block = (
                ends // workspace.block > (ends - counts[block]) // workspace.block
            )
            symbols = block.start + np.flatnonzero(fills_block)
            bounds = [*bounds, symbols, symbols + 1]
            offset = ends[-1]
        bounds = np.unique(np.concatenate(bounds))
        self.is_single = np.diff(bounds) == 1
        self.of_symbol = workspace.array(
            len(counts), np.min_scalar_type(2 * len(bounds))
        )
        for partition, (start, end) in enumerate(pairwise(bounds)):
            self.of_symbol[start:end] = partition


class _SweepStep(NamedTuple):
    """Suffix tuples in sweep order, with their keys and those of the preceding text positions."""

    tuples: np.ndarray
    keys: np.ndarray
    keys_before: np.ndarray


class _InductionSweep:
    """One induced sorting pass over a priority queue.

    Popping a suffix enqueues its child, the suffix one position earlier, if that comes later in
    the sweep. A suffix's key is twice its first symbol's rank in sweep order, plus one for a seed.
    Queue priorities encode the partition in the same way. At depth zero, LCPs are not computed.
    """

    def __init__(
        self,
        text: np.ndarray,
        partitions: _AlphabetPartitions,
        depth: int,
        workspace: Workspace,
        upwards: bool,
    ):
        self._text = text
        self._bands = partitions
        self._depth = depth
        self._upwards = upwards
        self._is_single = (
            partitions.is_single if upwards else partitions.is_single[::-1]
        )
        self._queue = SpillingQueue(workspace)

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[_SweepStep]:
        for tuples in seeds:
            priorities = self._slots(self._text.take(tuples >> _LCP_BITS)) + 1
            order = np.argsort(priorities, kind="stable")
            self._queue.push(priorities.take(order), tuples.take(order))

        last_position = len(self._text) - 1
        while self._queue:
            tuples, keys = self._take()
            positions = tuples >> _LCP_BITS
            if self._depth:
                needs_lcp = tuples.astype(np.uint16) == _UNKNOWN_LCP
                needs_lcp[run_starts(keys)] = True
                indices = np.flatnonzero(needs_lcp)
                curr = positions.take(indices)
                prev = positions.take(indices - 1)
                prev[0], last_position = last_position, positions[-1]
                tuples[indices] = _pack(
                    curr, _common_prefix_lengths(self._text, curr, prev, self._depth)
                )
            preceding_symbols = self._text.take(positions - 1)
            yield (step := _SweepStep(tuples, keys, self._keys(preceding_symbols)))
            self._push_children(step, self._slots(preceding_symbols))

    def _take(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next sorted tuples and keys: a block for one symbol, or a whole partition."""
        partition, chunks = self._queue.least >> 1, []
        if self._is_single[partition]:
            priority, tuples = self._queue.pop()
            key = self._keys(self._text.take(tuples[:1] >> _LCP_BITS)) + (priority & 1)
            return tuples, np.full(len(tuples), key[0])
        while self._queue and self._queue.least >> 1 == partition:
            priority, tuples = self._queue.pop()
            chunks.append(
                (
                    tuples,
                    self._keys(self._text.take(tuples >> _LCP_BITS)) + (priority & 1),
                )
            )
        return self._complete(partition, *map(np.concatenate, zip(*chunks)))

    def _complete(
        self, partition: int, tuples: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the suffixes induced within a partition by its queued tuples, and sort the result."""
        generations = [(tuples, keys, np.arange(len(keys)))]
        offset = 0
        positions = tuples >> _LCP_BITS
        while len(positions):
            symbols = self._text.take(positions - 1)
            child_keys = self._keys(symbols)
            in_partition = self._slots(symbols) == 2 * partition
            parents = np.flatnonzero(
                in_partition & (child_keys >= keys) & (positions > 0)
            )
            children = positions.take(parents) - 1
            keys = child_keys.take(parents)
            generations.append((_pack(children, _UNKNOWN_LCP), keys, offset + parents))
            positions, offset = children, offset + len(positions)
        all_tuples, keys, parents = map(np.concatenate, zip(*generations))
        order = _queue_order(keys, parents, queued=len(tuples))
        return all_tuples.take(order), keys.take(order)

    def _push_children(self, step: _SweepStep, priorities: np.ndarray) -> None:
        base = int(self._slots(self._text.take(step.tuples[:1] >> _LCP_BITS))[0])
        # A multi-symbol partition has already induced the children that fall within it.
        min_priority = (
            base + int(step.keys[0] & 1) if self._is_single[base >> 1] else base + 1
        )
        parents = np.flatnonzero(
            (priorities >= min_priority) & (step.tuples > _UNKNOWN_LCP)
        )
        keys = (step.keys_before if self._depth else priorities).take(parents)
        order = _stable_argsort(keys)
        parents = parents.take(order)
        lcp = np.full(len(order), _UNKNOWN_LCP, np.uint16)
        if self._depth:
            # For adjacent children with the same first symbol, the LCP is their parents' LCP + 1.
            ties = np.flatnonzero(np.diff(keys.take(order)) == 0)
            starts = parents.take(ties) + 1
            ends = parents[1:].take(ties) + 1
            parent_lcp = _range_minima(step.tuples.astype(np.uint16), starts, ends)
            lcp[1:][ties] = np.minimum(parent_lcp + 1, self._depth)
        children = (step.tuples.take(parents) >> _LCP_BITS) - 1
        self._queue.push(priorities.take(parents), _pack(children, lcp))

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        max_symbol = self._bands.top
        symbols = symbols.astype(np.min_scalar_type(2 * max_symbol + 1), copy=False)
        return 2 * (symbols if self._upwards else max_symbol - symbols)

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the queue priorities of non-seed suffixes that start with `symbols`."""
        partition_ids = self._bands.of_symbol.take(symbols)
        return 2 * (
            partition_ids if self._upwards else len(self._is_single) - 1 - partition_ids
        )


def _queue_order(keys: np.ndarray, parents: np.ndarray, queued: int) -> np.ndarray:
    """Compute the pop order of a priority queue that starts with the first `queued` suffixes.

    The rest are enqueued when their `parents` are popped. Ties are broken by ancestor rank, using
    pointer jumping to double the distance on each pass. An initial suffix is its own parent.
    """
    order = _stable_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    output_indices = np.flatnonzero(order >= queued)
    pending = order.take(output_indices)
    group_starts = run_starts(keys.take(pending))
    while len(group_starts) < len(pending):
        group_sizes = np.diff(group_starts, append=len(pending))
        ranks[pending] = output_indices.take(group_starts).repeat(group_sizes)
        ties = np.flatnonzero((group_sizes > 1).repeat(group_sizes))
        pending = pending.take(ties)
        output_indices = output_indices.take(ties)
        ancestors = parents.take(pending)
        rank_pairs = ranks.take(pending) << 32 | ranks.take(ancestors)
        parents[pending] = parents.take(ancestors)
        pair_order = np.argsort(rank_pairs)
        pending = pending.take(pair_order)
        group_starts = run_starts(rank_pairs.take(pair_order))
        order[output_indices] = pending
    return order


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`. NumPy's version is fast only for keys of up to two bytes."""
    if keys.itemsize != 4:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    return np.sort(packed).view(np.int64) & 0xFFFFFFFF


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Ranges must be non-empty."""
    levels = np.frexp((ends - starts).astype(np.float64))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for level, (prev_row, row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -(1 << level)], prev_row[1 << level :], out=row[: -(1 << level)]
        )
    offsets = levels * np.int64(len(values))
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Compute the LCP of each suffix pair by direct comparison, capped at `limits`."""
    limits = np.broadcast_to(limits, len(left))
    lcp, pending = np.zeros(len(left), np.int64), np.flatnonzero(limits)
    left, right, caps = (column.take(pending) for column in (left, right, limits))
    num_compared = 0
    while len(pending):
        width = min(max(4096 // len(pending), 1), 64)
        offsets = num_compared + np.arange(width)[:, None]
        equal = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        num_matched = (
            equal[0] if width == 1 else np.logical_and.accumulate(equal).sum(axis=0)
        )
        is_active = (num_matched == width) & (num_compared + width < caps)
        if len(done := np.flatnonzero(~is_active)):
            lcp[pending.take(done)] = num_compared + num_matched.take(done)
            active = np.flatnonzero(is_active)
            pending, left, right, caps = (
                arr.take(active) for arr in (pending, left, right, caps)
            )
        num_compared += width
    return np.minimum(lcp, limits)


def _pack(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << _LCP_BITS | lcp


def _unpack(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuples >> _LCP_BITS, tuples & _UNKNOWN_LCP
