"""Tokenize documents with a `tokenizers` file and chunk them to fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from quarterhouse.llm.frames import map_texts, text

# Pre-tokenization regex for byte-level BPE. The group isolates the common cases from the
# lookahead, which requires a slower regex engine.
_BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# A whitespace run much longer than this overflows the stack of the slower regex engine.
_LONG_TEXT_THRESHOLD = 250_000


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def chunk_documents(
    docs: DataFrame, tokenizer_path: Path | str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per token chunk, with `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to every document, so an empty or null text yields a single one-token
    chunk. Only documents longer than `max_length` are split: the first chunk may be shorter and the
    rest are full. `ids` holds little-endian uint32 values. Every row is processed, including
    duplicates and rows with a null id. Other columns are dropped.
    """
    chunker = _DocumentChunker(
        Path(tokenizer_path).read_text(encoding="utf-8"), max_length, end_id
    )
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return docs.select("doc_id", inline(map_texts(chunker, schema, text())["pieces"]))


@dataclass
class _DocumentChunker:
    definition: str
    capacity: int
    end_id: int

    def __call__(self, column: pa.Array) -> tuple[list]:
        return ([self._pieces(content) for content in column.to_pylist()],)

    def _pieces(self, content: str) -> list[tuple]:
        ids = np.append(self._encode(content), np.uint32(self.end_id)).astype(
            "<u4", copy=False
        )
        first_chunk_length = (len(ids) - 1) % self.capacity + 1
        bounds = [0, *range(first_chunk_length, len(ids) + 1, self.capacity)]
        return [
            (chunk_index, start, end - start, ids[start:end].tobytes())
            for chunk_index, (start, end) in enumerate(pairwise(bounds))
        ]

    @cached_property
    def _encode(self) -> Callable[[str], np.ndarray]:
        return build_encoder(self.definition)


def build_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build a text encoder from a `tokenizers` JSON definition. It adds no special tokens.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_fallback(content: str) -> np.ndarray:
        return np.array(
            tokenizer.encode(content, add_special_tokens=False).ids, np.uint32
        )

    if not _is_plain_byte_level(config):
        return encode_fallback
    added_tokens = [token["content"] for token in config["added_tokens"]]
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode_fast(content: str) -> np.ndarray:
        window_starts = range(
            0, len(content) - _LONG_TEXT_THRESHOLD, _LONG_TEXT_THRESHOLD
        )
        if any(token in content for token in added_tokens) or any(
            content[start : start + _LONG_TEXT_THRESHOLD].isspace()
            for start in window_starts
        ):
            return encode_fallback(content)
        return encoding.encode_to_numpy(content, disallowed_special=())

    return encode_fast


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with token ids in merge order."""
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        return False
    settings = (
        pre_tok.get("type"),
        pre_tok.get("add_prefix_space"),
        pre_tok.get("use_regex", True),
    )
    if settings != ("ByteLevel", False, True):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
