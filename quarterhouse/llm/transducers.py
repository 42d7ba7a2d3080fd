"""Lazily constructed finite-state transducers for BPE merging and UTF-8 decoding.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). A token
sequence is the BPE tokenization of its bytes if and only if the same holds for every adjacent pair.
A nondeterministic transducer can therefore guess token boundaries and validate one pair at a time.
Its subset construction is far too large to precompute, but a text visits very few of its states.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Hashable, Iterable, Mapping
from functools import lru_cache, reduce
from math import inf
from mmap import ACCESS_COPY, mmap
from operator import and_

import numpy as np
import pyarrow as pa

from quarterhouse.llm.texts import TextBatch, counts_to_bounds, join_strings

# Sentinel symbol that ends an input and makes the transducer flush its buffered bytes.
END_OF_INPUT = 256

REPLACEMENT = "\ufffd".encode()

# Well-formed UTF-8, from table 3-7 of the Unicode standard: the lowest lead bytes of two-, three-
# and four-byte sequences, and the lead bytes that restrict the range of the second byte.
_LEAD_BYTE_STARTS = (0xC2, 0xE0, 0xF0)
_MAX_LEAD_BYTE = 0xF4
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}


class LazyTransducer:
    """A deterministic byte transducer that computes edges with `step` on demand and caches them.

    The cache is cleared when it reaches `max_edges`, so memory usage is bounded for any input.
    """

    START: Hashable

    def __init__(self, max_edges: int):
        self._max_edges = max_edges
        self._forget()

    def step(self, label: Hashable, symbol: int) -> tuple[Hashable, bytes]:
        """Consume `symbol` and return the next state's label and the emitted output."""
        raise NotImplementedError

    def feed(self, label: Hashable, symbols: Iterable[int]) -> tuple[Hashable, bytes]:
        """Apply `step` to each symbol of a partial input, without flushing."""
        output = bytearray()
        for symbol in symbols:
            label, emitted = self.step(label, symbol)
            output += emitted
        return label, bytes(output)

    def run(self, inputs: pa.Array) -> pa.Array:
        """Return the output for each complete binary input. Duplicates are processed only once."""
        encoded = inputs.dictionary_encode()
        batch_size = -(-self._max_edges // 8)
        starts = range(0, len(encoded.dictionary) + 1, batch_size)
        outputs = [
            self._run_abreast(TextBatch(encoded.dictionary[i : i + batch_size]))
            for i in starts
        ]
        return pa.concat_arrays(outputs).take(encoded.indices)

    def _run_abreast(self, inputs: TextBatch) -> pa.Array:
        """Process all inputs in lockstep, one symbol at a time, until the longest is consumed."""
        symbols = np.insert(
            inputs.data.astype(np.int16), inputs.bounds[1:], END_OF_INPUT
        )
        bounds = counts_to_bounds(inputs.sizes + 1)
        longest_first = np.argsort(-inputs.sizes)
        starts = bounds[longest_first]
        emitted = np.empty(len(symbols), object)
        states = np.full(len(inputs), self._state(self.START))
        for offset, num_active in enumerate(
            np.bincount(inputs.sizes)[::-1].cumsum()[::-1]
        ):
            positions = starts[:num_active] + offset
            edges = self._edges(states[:num_active], symbols[positions])
            states, emitted[positions] = self._targets[edges], self._outputs[edges]
        return join_strings(pa.array(emitted, pa.binary()), bounds, b"")

    def _edges(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Look up 1-based edge ids, adding any missing edges to the transition table."""
        if (edges := self._table[symbols, states]).all():
            return edges
        if self._size + len(states) > self._max_edges:
            labels = [self._labels[state] for state in states.tolist()]
            self._forget()
            states, edges[:] = np.array(list(map(self._state, labels))), 0
        cells = np.unique(
            np.ravel_multi_index((symbols, states), self._table.shape)[edges == 0]
        )
        self._table.flat[cells] = self._size + 1 + np.arange(len(cells))
        for cell in cells.tolist():
            symbol, state = divmod(cell, self._table.shape[1])
            target, emitted = self.step(self._labels[state], symbol)
            self._size += 1
            self._targets[self._size], self._outputs[self._size] = (
                self._state(target),
                emitted,
            )
        return self._table[symbols, states]

    def _state(self, label: Hashable) -> int:
        state = self._states.setdefault(label, len(self._labels))
        if state == len(self._labels):
            self._labels.append(label)
        return state

    def _forget(self) -> None:
        self._size, self._labels, self._states = 0, [], {}
        self._targets = np.zeros(self._max_edges + 1, np.int32)
        self._outputs = np.empty(self._max_edges + 1, object)
        # mmap pages are allocated only when written, so unused symbols consume no memory.
        buffer = mmap(
            -1, (END_OF_INPUT + 1) * (2 * self._max_edges + 1) * 4, access=ACCESS_COPY
        )
        self._table = np.frombuffer(buffer, np.int32).reshape(END_OF_INPUT + 1, -1)


class BpeMerger(LazyTransducer):
    """Encode the bytes of one word as little-endian uint32 token ids.

    A state holds a flag that is true until the word's first token is emitted, the pending bytes,
    and their candidate segmentations. Each candidate is a bitmask of token start offsets, and its
    last token may be incomplete. Tokens before a boundary shared by all candidates are emitted, so
    only a few tokens of lookahead are ever buffered.
    """

    START = (True, b"")

    def __init__(self, ranks: Mapping[bytes, int], max_edges: int):
        super().__init__(max_edges)
        self._ranks = ranks
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._beginnings = {
            token[: i + 1] for token in ranks for i in range(len(token))
        }
        self._survives = lru_cache(max_edges // 3)(self._merges_into)

    def step(self, label: tuple, symbol: int) -> tuple[tuple, bytes]:
        is_whole_word, pending, *candidates = label
        if symbol == END_OF_INPUT and is_whole_word and pending in self._ids:
            # An in-vocabulary word is a single token, even if no merge sequence produces it.
            return self.START, self._ids[pending]
        end_mask = self._ending(pending, candidates) | 1 << len(pending)
        if symbol == END_OF_INPUT:
            return self.START, self._emit(pending, end_mask)

        pending += bytes([symbol])
        candidates = [
            mask
            for mask in candidates
            if pending[mask.bit_length() - 1 :] in self._beginnings
        ]
        shared = reduce(and_, candidates, end_mask)
        offset = shared.bit_length() - 1
        remaining = [mask >> offset for mask in (*candidates, end_mask)]
        return (is_whole_word and not offset, pending[offset:], *remaining), self._emit(
            pending, shared
        )

    def _ending(self, pending: bytes, candidates: list[int]) -> int:
        """Return the only valid candidate, assuming a token boundary follows `pending`."""
        complete = [
            mask for mask in candidates if pending[mask.bit_length() - 1 :] in self._ids
        ]
        for mask in complete[:-1]:
            start = mask.bit_length() - 1
            prev_start = max((mask ^ 1 << start).bit_length() - 1, 0)
            if self._survives(pending[prev_start:], start - prev_start):
                return mask
        return complete[-1] if complete else 0

    def _merges_into(self, content: bytes, boundary: int) -> bool:
        """Return whether merging by rank, leftmost first, splits only at `boundary` (0: no split)."""
        get_rank = self._ranks.get
        bounds = list(range(len(content) + 1))
        ranks = [
            inf,
            *(get_rank(content[i - 1 : i + 1], inf) for i in bounds[1:-1]),
            inf,
        ]
        while (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            if bounds[i] == boundary:
                return False
            del bounds[i], ranks[i]
            for j in range(max(i - 1, 1), min(i + 1, len(bounds) - 1)):
                ranks[j] = get_rank(content[bounds[j - 1] : bounds[j + 1]], inf)
        return len(bounds) == (3 if boundary else 2)

    def _emit(self, pending: bytes, mask: int) -> bytes:
        ids, end = b"", mask.bit_length() - 1
        while end:
            mask ^= 1 << end
            start = mask.bit_length() - 1
            ids = self._ids[pending[start:end]] + ids
            end = start
        return ids


class Utf8Sanitizer(LazyTransducer):
    """Convert arbitrary bytes to valid UTF-8. A state holds the bytes of an incomplete character.

    Each invalid byte or truncated sequence is replaced with a single U+FFFD.
    """

    START = b""

    def step(self, label: bytes, symbol: int) -> tuple[bytes, bytes]:
        if label and symbol not in _SECOND_BYTE_RANGES.get(label, _CONTINUATION_BYTES):
            label, emitted = self.step(self.START, symbol)
            return label, REPLACEMENT + emitted
        if symbol == END_OF_INPUT:
            return self.START, b""
        pending = label + bytes([symbol])
        if 0x80 <= pending[0] < _LEAD_BYTE_STARTS[0] or pending[0] > _MAX_LEAD_BYTE:
            return self.START, REPLACEMENT
        return (
            (self.START, pending)
            if len(pending) > bisect(_LEAD_BYTE_STARTS, pending[0])
            else (pending, b"")
        )
