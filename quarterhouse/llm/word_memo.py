"""Word-level cache that tokenizes each distinct word once per task.

A word is a single space plus everything up to the next one. Common tokenizers never merge across
such a space, so a text's tokens are the concatenation of its words' tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarterhouse.llm.texts import RaggedArray, TextBatch, to_binary_array

# Approximate size of a dict entry that maps a short word to its row index.
_ENTRY_BYTES = 120

# Byte lookup tables: bytes that cannot start a whitespace character, and the final bytes of a
# space and of U+2581 (the tokenizer space marker).
_BEGINS_WORD = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)
_MAY_END_SPACE = np.isin(np.arange(256), [0x20, 0x81])


class WordIndex(NamedTuple):
    """A batch's vocabulary (`distinct`), word IDs per text (`uses`) and word offsets (`starts`)."""

    distinct: pa.Array
    uses: RaggedArray
    starts: np.ndarray


class WordCache:
    """Cache of the row `compute` returns for each word, cleared at roughly `max_bytes`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.RecordBatch], max_bytes: int = 128 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row per word. `words` must be a binary array of distinct values."""
        if self._rows.nbytes + _ENTRY_BYTES * len(self._numbers) > self._max_bytes:
            self._forget()
        row_indices = np.fromiter(
            map(self._numbers.__getitem__, np.asarray(words)), np.int64
        )
        new_rows = self._compute(words.filter(row_indices >= len(self._rows)))
        self._rows = pa.concat_batches([self._rows, new_rows])
        return self._rows.take(row_indices)

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._rows = self._compute(pa.array([], pa.binary()))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of single spaces before non-whitespace. A few are harmlessly missed."""
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    return spaces[_BEGINS_WORD[data[spaces + 1]] & ~_MAY_END_SPACE[data[spaces - 1]]]


def build_word_index(texts: TextBatch, split: bool) -> WordIndex:
    """Dictionary-encode the words in `texts`.

    If `split` is false, each text is treated as one word. Empty texts have no words.
    """
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[word_starts(texts.data)] = split
    is_start[texts.bounds] = True
    starts = np.flatnonzero(is_start)
    encoded = to_binary_array(texts.data, starts).dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(), starts.searchsorted(texts.bounds)
    )
    return WordIndex(encoded.dictionary, word_ids, starts[:-1])
