"""Pre-tokenization: split texts into words, whose boundaries BPE merges never cross.

A splitter is a callable that maps a batch of texts to the sorted byte offsets of its word starts.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quarterhouse.llm.texts import TextBatch

# English contraction suffixes that form separate words, and the GPT-2 pre-tokenization regex.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)
# Separator characters that Arrow classifies as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


class Gpt2Splitter:
    """Vectorized equivalent of `GPT2_PATTERN` that splits a whole batch by character class."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        code_points[_SURROGATES] = 0
        characters = pa.array(code_points.view("<U1"))
        checks = {
            _LETTER: pc.utf8_is_alpha,
            _NUMBER: pc.utf8_is_numeric,
            _SPACE: pc.utf8_is_space,
        }
        self._kinds = np.full(len(code_points), _SYMBOL, np.uint8)
        for kind, check in checks.items():
            self._kinds[check(characters).to_numpy(zero_copy_only=False)] = kind
        self._kinds[_SEPARATORS] = _SYMBOL

    def __call__(self, texts: TextBatch) -> np.ndarray:
        char_offsets = _character_starts(texts)
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds = self._kinds[code_points]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[char_offsets.searchsorted(texts.bounds)] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= kinds[1:] != kinds[:-1]

        # Split off the last whitespace character before a word. If it is a space, it joins the word.
        last_ws = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        is_word_start[last_ws] = True
        is_word_start[last_ws[code_points[last_ws] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return char_offsets[is_word_start[:-1]]


class RegexSplitter:
    """Split by any regex that covers every character. Several times slower than `Gpt2Splitter`."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: TextBatch) -> np.ndarray:
        char_offsets = _character_starts(texts)
        content = texts.data.tobytes().decode()
        word_starts = [
            text_start + match.start()
            for text_start, text_end in pairwise(
                char_offsets.searchsorted(texts.bounds).tolist()
            )
            for match in self._pattern.finditer(content[text_start:text_end])
            if match[0]
        ]
        return char_offsets[word_starts]


def _character_starts(texts: TextBatch) -> np.ndarray:
    return np.flatnonzero((texts.data & 0xC0) != 0x80)
