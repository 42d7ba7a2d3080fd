"""Recover the exact byte span of each token from the offsets that tokenizers report.

Reported spans are aligned to characters. `tokenizers` assigns a character to every token containing
one of its bytes, while SentencePiece assigns it to its last byte piece. Reported end offsets serve
as coarse boundaries. For a token that ends mid-character, the exact end is found by subtracting
decoded byte lengths from the next character-aligned boundary.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from quarterhouse.llm.texts import TextBatch, counts_to_bounds

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"


class Tokens(NamedTuple):
    """Token ids, their exclusive end byte offsets in the batch, and which texts round-trip."""

    ids: np.ndarray
    ends: np.ndarray
    is_faithful: np.ndarray


class SpanTokenizer:
    """A tokenizer that is serialized as its file contents and loaded lazily on first use."""

    def __init__(self, path: Path | str):
        self.definition = Path(path).read_bytes()

    @property
    def vocabulary(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        raise NotImplementedError

    @property
    def keeps_words_apart(self) -> bool:
        """Whether text after a single space is tokenized independently of the preceding text."""
        raise NotImplementedError

    def coarse_cuts(
        self, passages: list[str], starts: np.ndarray, data: np.ndarray
    ) -> tuple:
        """Return token ids and reported end offsets in `data`, where passages begin at `starts`."""
        raise NotImplementedError

    def tokenize(self, column: pa.Array, passage_starts: np.ndarray) -> Tokens:
        """Tokenize space-prefixed binary texts, split into passages at the given byte offsets."""
        texts = TextBatch(column)
        content = texts.data.tobytes()
        bounds = [*passage_starts.tolist(), len(texts.data)]
        passages = [content[start:end].decode() for start, end in pairwise(bounds)]
        ids, ends = self.coarse_cuts(passages, passage_starts, texts.data)

        token_bytes = self.vocabulary.take(ids)
        by_text = pa.ListArray.from_arrays(
            ends.searchsorted(texts.bounds, "right"), token_bytes
        )
        round_trips = pc.equal(pc.binary_join(by_text, b""), column)

        decoded = TextBatch(token_bytes)
        ends_mid_char = np.append(
            _is_continuation_byte(decoded.data[decoded.bounds[1:-1]]), False
        )
        unaligned = np.flatnonzero(ends_mid_char)
        aligned = np.flatnonzero(~ends_mid_char)
        anchors = aligned[aligned.searchsorted(unaligned)]
        ends[unaligned] = ends[anchors] - (
            decoded.bounds[anchors + 1] - decoded.bounds[unaligned + 1]
        )
        return Tokens(ids, ends, round_trips.to_numpy(zero_copy_only=False))


class ByteLevelTokenizer(SpanTokenizer):
    """A byte-level `tokenizers` JSON model. Special token strings are encoded as plain text."""

    @cached_property
    def vocabulary(self) -> pa.Array:
        # Printable bytes map to themselves, and the rest to consecutive code points from U+0100.
        printable = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        vocab = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        vocab |= {
            token["id"]: token["content"].encode()
            for token in self._parts["added_tokens"]
        }
        return pa.array(map(vocab.get, range(max(vocab) + 1)), pa.binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        config = self._parts["pre_tokenizer"] or {}
        only_special = all(token["special"] for token in self._parts["added_tokens"])
        return (
            config.get("type") == "ByteLevel"
            and config.get("use_regex", True)
            and only_special
        )

    def coarse_cuts(
        self, passages: list[str], starts: np.ndarray, data: np.ndarray
    ) -> tuple:
        ids, ends = [], []
        for passage in passages:
            encoding = self._tokenizer.encode(passage, add_special_tokens=False)
            ids.append(encoding.ids)
            ends.append([end for _, end in encoding.offsets])
        char_offsets = np.append(
            np.flatnonzero(~_is_continuation_byte(data)), len(data)
        )
        passage_char_starts = counts_to_bounds(np.array(list(map(len, passages))))[:-1]
        return (
            _flatten(ids),
            char_offsets[_flatten_with_offsets(ends, passage_char_starts)],
        )

    @cached_property
    def _parts(self) -> dict:
        return {**json.loads(self.definition), "model": None}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        overrides = dict.fromkeys(("truncation", "padding", "post_processor"))
        tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(self.definition) | overrides)
        )
        tokenizer.encode_special_tokens = True
        return tokenizer


class PieceTokenizer(SpanTokenizer):
    """A SentencePiece model. It adds its own prefix space, so the input's is stripped first."""

    @cached_property
    def vocabulary(self) -> pa.Array:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(id_to_bytes, range(len(self._processor))), pa.binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        return not any(
            b" " in piece.lstrip(b" ") for piece in self.vocabulary.to_pylist()
        )

    def coarse_cuts(
        self, passages: list[str], starts: np.ndarray, data: np.ndarray
    ) -> tuple:
        ids, ends = [], []
        for passage in passages:
            pieces = list(
                self._processor.encode(passage[1:], return_type="proto").pieces
            )
            ids.append([piece.id for piece in pieces])
            ends.append([piece.end for piece in pieces])
        return _flatten(ids), _flatten_with_offsets(ends, starts + 1)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _flatten(lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int32)


def _flatten_with_offsets(lists: list[list[int]], offsets: np.ndarray) -> np.ndarray:
    return _flatten(lists) + np.repeat(offsets, np.fromiter(map(len, lists), np.int64))
