"""Byte-level BPE: encode texts to token ids, and decode them in batch or streaming mode.

Each task lazily compiles the vocabulary into a transducer, building only what its texts need (see
`transducers`). Batch encoding and decoding need no shuffle and run in time linear in text length,
regardless of word length. Ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarterhouse.llm.frames import map_texts, text, with_fields
from quarterhouse.llm.splitting import Gpt2Splitter
from quarterhouse.llm.texts import (
    TextBatch,
    to_binary_array,
    counts_to_bounds,
    join_strings,
)
from quarterhouse.llm.transducers import END_OF_INPUT, BpeMerger, Utf8Sanitizer

# This byte never occurs in UTF-8, and four of them form an id outside any vocabulary.
_INVALID = b"\xff"


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec in which each token's id is also its merge rank.

    `split` pre-tokenizes texts into words, which merges never cross (see `splitting`). A task
    caches at most `max_edges` transducer edges, at under a kilobyte each. The cache size does not
    affect results.
    """

    ranks: Mapping[bytes, int]
    split: Callable[[TextBatch], np.ndarray] = field(default_factory=Gpt2Splitter)
    max_edges: int = 400_000

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: Path | str, **options: object) -> BytePairCodec:
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries},
            **options,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens` and `ids`, matching the output of `tiktoken` without special tokens.

        A null or empty text has no ids, and long texts are not truncated. Merges of equal rank are
        applied left to right. Duplicate rows get identical results, and empty input gives empty
        output. Other columns pass through unless their names collide with an output column.
        """
        return with_fields(
            docs, map_texts(_Encoder(self), "n_tokens long, ids binary", text())
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` column. This is the inverse of `encode`.

        Null ids decode to an empty string. Invalid UTF-8, out-of-vocabulary ids and truncated ids
        become U+FFFD. Rows and other columns are handled as in `encode`.
        """
        return with_fields(df, map_texts(_Decoder(self), "decoded string", col("ids")))

    def decode_stream(self, pieces: DataFrame) -> DataFrame:
        """Decode a stream of `doc_id`, `piece`, `ids` and `is_last`, such as a model's output.

        Pieces are numbered from zero and may arrive out of order. Each emits one row of `doc_id`,
        `piece` and `decoded` once all preceding pieces have arrived. A character split across
        pieces is emitted with the piece that completes it. Until a document's last piece is
        decoded, its state holds at most three pending bytes and any out-of-order pieces. Duplicates
        that arrive in that time are ignored, as are rows with a null `piece`.
        """
        normalized = pieces.select(
            "doc_id", "piece", "ids", col("is_last").eqNullSafe(True)
        )
        id_type = pieces.schema["doc_id"].dataType.simpleString()
        return (
            normalized.where(isnotnull("piece"))
            .groupBy("doc_id")
            .applyInPandasWithState(
                _Decoder(self).resume,
                f"doc_id {id_type}, piece long, decoded string",
                "next_piece long, held binary, early_pieces array<long>, early_ids array<binary>",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )


@dataclass
class _Encoder:
    codec: BytePairCodec

    def __call__(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        texts = TextBatch(column)
        word_bounds = np.append(self.codec.split(texts), len(texts.data))
        ids_by_word = self._merger.run(to_binary_array(texts.data, word_bounds))
        ids = join_strings(ids_by_word, word_bounds.searchsorted(texts.bounds), b"")
        return pc.divide(pc.binary_length(ids), 4), ids

    @cached_property
    def _merger(self) -> BpeMerger:
        return BpeMerger(self.codec.ranks, self.codec.max_edges)


@dataclass
class _Decoder:
    codec: BytePairCodec

    def __call__(self, column: pa.Array) -> tuple[pa.Array]:
        """Decode ids, splitting before tokens that start a character, which reset the transducer."""
        tokens, row_bounds = self._spelled(column)
        is_boundary = np.append((tokens.data[tokens.bounds[:-1]] & 0xC0) != 0x80, True)
        is_boundary[row_bounds] = True
        segment_bounds = tokens.bounds[is_boundary]
        segments = self._machine.run(to_binary_array(tokens.data, segment_bounds))
        return (
            join_strings(
                segments, segment_bounds.searchsorted(tokens.bounds[row_bounds]), b""
            ),
        )

    def resume(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Resume decoding one document. A trailing sentinel piece with null ids marks its end."""
        next_piece, pending_bytes, *buffer_state = (
            state.get if state.exists else (0, Utf8Sanitizer.START, [], [])
        )
        buffered = dict(zip(*buffer_state))
        pending_bytes = bytes(pending_bytes)
        decoded_rows = []
        for batch in batches:
            for _, piece, ids, is_last in batch[
                batch["piece"] >= next_piece
            ].itertuples(index=False):
                buffered.setdefault(piece, ids or b"")
                if is_last:
                    buffered[piece + 1] = None
        while buffered.get(next_piece) is not None:
            end_marker = (
                [END_OF_INPUT] if buffered.get(next_piece + 1, b"") is None else []
            )
            tokens, _ = self._spelled(pa.array([buffered.pop(next_piece)], pa.binary()))
            pending_bytes, content = self._machine.feed(
                pending_bytes, tokens.data.tolist() + end_marker
            )
            decoded_rows.append((*key, next_piece, content.decode()))
            next_piece += 1
        if next_piece in buffered:
            state.remove()
        else:
            state.update(
                (next_piece, pending_bytes, list(buffered), list(buffered.values()))
            )
        yield pd.DataFrame(decoded_rows, columns=["doc_id", "piece", "decoded"])

    def _spelled(self, column: pa.Array) -> tuple[TextBatch, np.ndarray]:
        """Return the bytes of every token, and the row boundaries as token indices."""
        rows = TextBatch(column)
        padding = -rows.sizes % 4
        ids = np.insert(rows.data, rows.bounds[1:].repeat(padding), _INVALID[0]).view(
            "<u4"
        )
        tokens = self._vocabulary.take(np.minimum(ids, len(self._vocabulary) - 1))
        return TextBatch(tokens), counts_to_bounds(rows.sizes + padding) // 4

    @cached_property
    def _vocabulary(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.codec.ranks.items() if token}
        return pa.array([tokens.get(rank, _INVALID) for rank in range(max(tokens) + 2)])

    @cached_property
    def _machine(self) -> Utf8Sanitizer:
        return Utf8Sanitizer(self.codec.max_edges)
