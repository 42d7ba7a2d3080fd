"""Exact substring deduplication on bytes, using one suffix array per shard.

A window is a substring of the minimum repeat length. A suffix array only finds duplicates within
its own shard, so the corpus must be partitioned such that equal windows are always co-located:

1. Every window has an anchor: a substring selected using only the window's bytes. Adjacent windows
   usually select the same one. A window whose anchor is unique cannot be a duplicate, and is not
   sent to any shard.
2. All windows with the same anchor go to the same bucket (the `home` column). The anchors of a
   duplicated passage share a bucket, so the passage is shuffled as a unit.
3. A very frequent anchor gets a dedicated bucket (the `alone` flag). Identical passages are
   deduplicated before sharding, and a bucket that is still too large is split by progressively
   longer anchors, up to whole windows.
4. Buckets are hash-partitioned into shards. In a shard's suffix array, equal windows are adjacent
   and have a long common prefix, and all but the earliest are duplicates.

Hashes are only used for partitioning; window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quarterhouse.llm.frames import (
    DOCUMENT_KEY,
    attach,
    document_key,
    ignoring_extras,
    checkpoint_to_scratch,
    with_fields,
)
from quarterhouse.llm.induced_sort import Workspace, sort_suffixes
from quarterhouse.llm.texts import (
    TextBatch,
    counts_to_bounds,
    chunks,
    concat_ranges,
    run_starts,
    to_struct_list_array,
)
from quarterhouse.operators.joins import join_totals
from quarterhouse.operators.unions import union_strict
from quarterhouse.session import scratch_folder

SPILL_DIR_CONFIG_KEY = "spark.quarterhouse.spillDir"

# Number of candidate anchor positions per window: initially, then for each bucket split.
_ANCHOR_POSITION_COUNTS = (64, 8, 1)
# An anchor with more occurrences than this gets a dedicated bucket. A shared bucket holds a region
# of one document and its copies, so these two constants bound its size.
_FREQUENT_ANCHOR_THRESHOLD = 64
_REGION_BYTES = 8192

# With more shards than this, a task sorts several shards sequentially.
_MAX_TASKS = 100_000

_SEPARATOR = 1
_POSITION_KEY = (*DOCUMENT_KEY, "start")
_INDEX_COLUMNS = (*DOCUMENT_KEY, "rank", "shift", "end")
_PASSAGES_SCHEMA = "_doc_order long, _text_hash long, start long, home long, alone boolean, bytes binary"
_SPANS_SCHEMA = "_doc_order long, _text_hash long, start long, end long"


@ignoring_extras
def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 3 << 20,
    memory_tuples: int = 1 << 21,
    spill_dir: str | None = None,
) -> DataFrame:
    """Deduplicate UTF-8 substrings, adding `n_bytes`, maximal `removed` spans and `kept` bytes.

    A byte is removed if it lies in a substring of `length` bytes that also starts earlier, either
    in a document with a smaller id or in the same document. Matches never cross documents, and are
    evaluated on the original input. Null ids sort last, and texts that share an id are ordered by
    hash. Rows with the same id and text count as one document, and are not deduplicated against
    each other. A null text has zero bytes, texts are never truncated, and empty input gives empty
    output. Other columns pass through, unless an output column has the same name.

    A shard may be far larger than memory: about `memory_tuples` of its suffixes stay in memory. The
    rest, along with its text, spill to `spill_dir`, which must be mounted on every executor. It
    defaults to the `spark.quarterhouse.spillDir` setting, or else a directory under
    `spark.checkpoint.dir`. If the directory is on HDFS or an object store, a `ValueError` is raised
    before any work is done.
    """
    workspace = Workspace(
        _resolve_spill_dir(docs.sparkSession, spill_dir), memory_tuples
    )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(*document_key(), text_bytes.alias("bytes"))
    max_positions = 1 << (length.bit_length() - 1)
    initial_positions, *split_positions = (
        min(n_positions, max_positions) for n_positions in _ANCHOR_POSITION_COUNTS
    )
    passages = _find_candidate_passages(texts, length, initial_positions)

    passage_dfs, span_dfs = [], []
    for n_positions in [*split_positions, None]:
        deduped, duplicate_spans = _dedupe_passages(passages)
        span_dfs.append(duplicate_spans)
        size = F.sum(F.length("bytes"))
        oversized = (
            deduped.where("alone")
            .groupBy("home")
            .agg((size > shard_bytes).alias("crowded"))
        )
        oversized = checkpoint_to_scratch(oversized.where("crowded"))
        if n_positions is None or oversized.isEmpty():
            passage_dfs.append(deduped)
            break
        flagged = join_totals(deduped, oversized, ["home"], "left")
        passage_dfs.append(flagged.where(col("crowded").isNull()).drop("crowded"))
        passages = _split_buckets(flagged.where("crowded"), length, n_positions)

    repeat_spans = checkpoint_to_scratch(
        _find_repeats_by_suffix_array(
            union_strict(passage_dfs), length, shard_bytes, workspace
        )
    )
    doc_spans = sort_array(collect_set(struct("start", "end"))).alias("_covered")
    doc_spans = checkpoint_to_scratch(
        union_strict([repeat_spans, *span_dfs]).groupBy(*DOCUMENT_KEY).agg(doc_spans)
    )
    schema = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    result = arrow_udf(_remove_spans, schema)(text_bytes, "_covered")
    return with_fields(attach(docs, doc_spans), result).drop("_covered")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with one anchor: text row, start, window count, anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def _find_anchor_runs(
    texts: TextBatch, length: int, n_positions: int
) -> tuple[_AnchorRuns, np.ndarray]:
    """Return the window runs and each run's anchor count, which can exceed one in periodic text.

    The anchor is a minimizer: among a window's first `n_positions` offsets, it starts at the one
    whose leading bytes have the smallest hash, taking the first on ties.
    """
    anchor_length = length - n_positions + 1
    size = len(texts.data)
    prefixes = texts.octets << np.uint64(8 * max(8 - anchor_length, 0))
    minimizers = prefixes * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
        size, dtype=np.uint64
    )
    for level in range(n_positions.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])
    counts = np.maximum(texts.sizes - length + 1, 0)
    anchor_starts = minimizers.astype(np.uint32)[
        concat_ranges(texts.bounds[:-1], counts)
    ]

    run_offsets = run_starts(anchor_starts)
    bounds = counts_to_bounds(counts)
    rows = np.searchsorted(bounds, run_offsets, "right") - 1
    anchors = texts.hashes(
        anchor_starts[run_offsets].astype(np.int64),
        np.full(len(run_offsets), anchor_length),
    )
    merged = run_starts(anchors, rows)
    rows, run_offsets, occurrences = (
        rows[merged],
        run_offsets[merged],
        np.diff(merged, append=len(run_offsets)),
    )
    counts = np.diff(run_offsets, append=len(anchor_starts))
    return (
        _AnchorRuns(
            rows, run_offsets - bounds[rows], counts, anchors[merged].view(np.int64)
        ),
        occurrences,
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, n_positions: int
) -> DataFrame:
    """Return the passages that may contain duplicate windows, each with its bucket in `home`."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            runs, occurrences = _find_anchor_runs(
                TextBatch(batch["bytes"]), length, n_positions
            )
            columns = {
                "owner": batch["owner"].take(runs.rows),
                "windows": runs.starts << 32 | runs.counts,
                "anchor": runs.anchors,
                "times": np.minimum(occurrences, 2),
            }
            yield pa.record_batch(columns)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            rows = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths())
            fields = batch["marks"].flatten().flatten()
            windows, buckets, is_dedicated = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            starts = windows >> 32
            counts = windows & 0xFFFFFFFF
            run_offsets = run_starts(
                rows, buckets, starts - counts_to_bounds(counts)[:-1]
            )
            counts = np.add.reduceat(counts, run_offsets)
            runs = _AnchorRuns(
                rows[run_offsets], starts[run_offsets], counts, buckets[run_offsets]
            )
            yield _build_passage_batch(batch, runs, is_dedicated[run_offsets], length)

    texts = texts.withColumns({"owner": xxhash64(*DOCUMENT_KEY), "start": lit(0)})
    schema = "owner long, windows long, anchor long, times long"
    runs = texts.select("owner", "bytes").mapInArrow(extract_runs, schema)
    region = F.hash("owner", floor(shiftright("windows", 32) / _REGION_BYTES))
    anchors = runs.groupBy("anchor").agg(
        F.sum("times").alias("n"), F.min(region).alias("region")
    )
    is_dedicated = (col("n") > _FREQUENT_ANCHOR_THRESHOLD).alias("alone")
    bucket = when(is_dedicated, col("anchor")).otherwise(col("region")).alias("home")
    anchor_buckets = checkpoint_to_scratch(
        anchors.where("n > 1").select("anchor", bucket, is_dedicated)
    )
    doc_runs = sort_array(collect_set(struct("windows", "home", "alone"))).alias(
        "marks"
    )
    doc_runs = checkpoint_to_scratch(
        runs.join(anchor_buckets, "anchor").groupBy("owner").agg(doc_runs)
    )
    return texts.join(doc_runs, "owner").mapInArrow(extract_passages, _PASSAGES_SCHEMA)


def _split_buckets(passages: DataFrame, length: int, n_positions: int) -> DataFrame:
    """Split passages by longer anchors, giving each anchor a sub-bucket of the original bucket."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches, 1 << 18):
            runs, _ = _find_anchor_runs(TextBatch(batch["bytes"]), length, n_positions)
            buckets = runs.anchors ^ batch["home"].to_numpy()[runs.rows] * 3
            yield _build_passage_batch(
                batch,
                runs._replace(anchors=buckets),
                np.ones(len(buckets), bool),
                length,
            )

    return passages.mapInArrow(split, _PASSAGES_SCHEMA)


def _build_passage_batch(
    batch: pa.RecordBatch, runs: _AnchorRuns, alone: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split runs into passages of up to `_REGION_BYTES` windows. `runs.anchors` holds bucket ids."""
    texts = TextBatch(batch["bytes"])
    n_chunks = -(-runs.counts // _REGION_BYTES)
    run_ids = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks, _REGION_BYTES)
    rows = runs.rows[run_ids]
    starts = runs.starts[run_ids] + chunk_offsets
    sizes = np.minimum(runs.counts[run_ids] - chunk_offsets, _REGION_BYTES) + length - 1
    content = texts.data[concat_ranges(texts.bounds[rows] + starts, sizes)]
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": batch["start"].to_numpy()[rows] + starts,
            "home": runs.anchors[run_ids],
            "alone": alone[run_ids],
            "bytes": _to_binary_array(content, counts_to_bounds(sizes)),
        }
    )


def _dedupe_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct passage, and the spans of its duplicates."""
    passages = checkpoint_to_scratch(passages)
    earliest = F.min(struct(*_POSITION_KEY)).alias("earliest")
    n_copies = count("*").alias("n")
    deduped = checkpoint_to_scratch(
        passages.groupBy("home", "alone", "bytes").agg(earliest, n_copies)
    )
    repeated = deduped.where("n > 1").select("home", "bytes", "earliest")
    duplicates = passages.join(repeated, ["home", "bytes"]).where(
        struct(*_POSITION_KEY) > col("earliest")
    )
    return (
        deduped.select("earliest.*", "home", "alone", "bytes"),
        duplicates.select(
            *_POSITION_KEY, (col("start") + F.length("bytes")).alias("end")
        ),
    )


def _find_repeats_by_suffix_array(
    passages: DataFrame, length: int, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[start:end]
            for batch in _iter_chunks(batches, workspace.block)
            for start, end in pairwise(
                [*run_starts(batch["shard"].to_numpy()), len(batch)]
            )
        )
        for _, shard in groupby(parts, lambda part: part["shard"][0]):
            yield from _search_shard(shard, length, workspace)

    total_bytes = passages.agg(F.sum(F.length("bytes"))).first()[0] or 1
    n_shards = ceil(total_bytes / shard_bytes)
    sharded = passages.withColumn(
        "shard", pmod(xxhash64("home"), lit(n_shards)).cast("int")
    )
    sharded = sharded.repartitionById(min(n_shards, _MAX_TASKS), "shard")
    return sharded.sortWithinPartitions("shard", *DOCUMENT_KEY).mapInArrow(
        search_partition, _SPANS_SCHEMA
    )


def _iter_shard_parts(
    shard: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the concatenated text, passage start offsets and passage index for each shard batch.

    Passages must be sorted by document. The index holds each passage's document key, the document's
    `rank`, the `shift` from shard position to document offset, and its `end` in the shard.
    """
    offset, n_docs, last_key = 0, 0, None
    for batch in shard:
        passages = TextBatch(batch["bytes"])
        *keys, starts = (batch[name].to_numpy() for name in _POSITION_KEY)
        is_new_doc = np.zeros(len(batch), np.int64)
        is_new_doc[run_starts(*keys)] = 1
        is_new_doc[0] = [key[0] for key in keys] != last_key
        ranks = n_docs + np.cumsum(is_new_doc)

        bounds = counts_to_bounds(passages.sizes + 1)
        text = np.full(bounds[-1], _SEPARATOR, np.uint16)
        passage_starts = offset + bounds[:-1]
        text[concat_ranges(bounds[:-1], passages.sizes)] = passages.data + np.uint16(
            _SEPARATOR + 1
        )
        columns = [
            *keys,
            ranks,
            starts - passage_starts,
            passage_starts + passages.sizes,
        ]
        index = np.rec.fromarrays(columns, names=_INDEX_COLUMNS)
        yield text, passage_starts, index
        offset = offset + bounds[-1]
        n_docs = ranks[-1]
        last_key = [key[-1] for key in keys]
    yield np.zeros(1, np.uint16), passage_starts[:0], index[:0]


def _search_shard(
    shard: Iterator[pa.RecordBatch], length: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that duplicate an earlier window."""
    text, passage_starts, index = workspace.gather(_iter_shard_parts(shard))

    def lookup_passages(positions: np.ndarray) -> np.ndarray:
        return index.take(passage_starts.searchsorted(positions, "right") - 1)

    def to_corpus_positions(positions: np.ndarray) -> np.ndarray:
        """Map shard positions to corpus positions, or to zero where no full window starts."""
        entries = lookup_passages(positions)
        packed_positions = entries["rank"] << 32 | positions + entries["shift"]
        return packed_positions * (positions + length <= entries["end"])

    is_repeat = workspace.array(len(text), bool)
    earliest = np.zeros(1, np.int64)
    for positions, lcp in sort_suffixes(text, length, workspace):
        # Carry over the previous block's last group, represented by its earliest window.
        positions, is_new_group = np.append(earliest, positions), np.append(
            True, lcp < length
        )
        corpus_positions = np.zeros_like(positions)
        group_starts = np.flatnonzero(is_new_group)
        has_duplicate = ~(is_new_group & np.roll(is_new_group, -1))
        corpus_positions[has_duplicate] = to_corpus_positions(positions[has_duplicate])
        is_repeat[
            positions[
                corpus_positions
                > np.minimum.reduceat(corpus_positions, group_starts)[
                    np.cumsum(is_new_group) - 1
                ]
            ]
        ] = True
        earliest = positions[
            group_starts[-1] + corpus_positions[group_starts[-1] :].argmin()
        ]

    for block in workspace.blocks(len(is_repeat)):
        edges = block.start + np.flatnonzero(
            np.diff(is_repeat[block], prepend=False, append=False)
        )
        entries = lookup_passages(edges[::2])
        spans = {"start": edges[::2], "end": edges[1::2] + length - 1}
        keys = {name: entries[name] for name in DOCUMENT_KEY}
        yield pa.record_batch(
            keys
            | {field: offsets + entries["shift"] for field, offsets in spans.items()}
        )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge adjacent or overlapping spans, which must be sorted, and remove them from each text."""
    for all_texts, all_spans in batches:
        for chunk in chunks(all_texts):
            texts, spans = TextBatch(all_texts[chunk]), all_spans[chunk]
            rows = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
            # Leave a one-position gap between texts so spans from different texts never merge.
            shift = texts.bounds[rows] + rows
            starts, ends = (
                field.to_numpy() + shift for field in spans.flatten().flatten()
            )
            max_ends = np.maximum.accumulate(ends)
            group_starts = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
            ends = (
                max_ends[np.append(group_starts, len(starts))[1:] - 1]
                - shift[group_starts]
            )
            starts = (starts - shift)[group_starts]
            rows = rows[group_starts]

            kept_bytes = np.delete(
                texts.data, concat_ranges(texts.bounds[rows] + starts, ends - starts)
            )
            span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            columns = [
                texts.sizes,
                to_struct_list_array(span_bounds, start=starts, end=ends),
                _to_binary_array(
                    kept_bytes,
                    texts.bounds - counts_to_bounds(ends - starts)[span_bounds],
                ),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_bytes", "removed", "kept"])


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in chunks(batch["bytes"], size))


def _to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _resolve_spill_dir(spark: SparkSession, spill_dir: str | None) -> str:
    directory = (
        spill_dir
        or spark.conf.get(SPILL_DIR_CONFIG_KEY, None)
        or scratch_folder(spark, "spill")
    )
    uri = urlparse(directory)
    if uri.scheme not in ("", "file"):
        raise ValueError(
            f"Queues cannot spill to {directory}. Pass spill_dir or set {SPILL_DIR_CONFIG_KEY} to a folder "
            "that is mounted on every executor"
        )
    return uri.path
