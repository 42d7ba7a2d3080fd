"""Tests for induced suffix sorting and exact substring deduplication."""

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from quarterhouse.llm import induced_sort, repeats
from quarterhouse.llm.induced_sort import SpillingQueue, Workspace, sort_suffixes
from quarterhouse.llm.repeats import _search_shard, remove_repeats
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import replace_words, prose

SAMPLES = {
    "one symbol": b"a",
    "one run": b"a" * 70,
    "periodic": b"abaab" * 60,
    "two symbols": bytes(random.Random(0).choices(b"ab", k=900)),
    "prose twice": prose(0, 60).encode() * 2,
}


@pytest.mark.parametrize("capacity", [16, 1 << 20], ids=["on disk", "in memory"])
@pytest.mark.parametrize("depth", [7, 1_000])
@pytest.mark.parametrize("sample", SAMPLES)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, sample, depth, capacity):
    text = SAMPLES[sample]
    workspace = Workspace(str(tmp_path), capacity)
    blocks = sort_suffixes(np.array([*text, 0], np.uint16), depth, workspace)
    positions, lcp = (np.concatenate(parts).tolist() for parts in zip(*blocks))
    prefixes = [text[pos : pos + depth] for pos in positions]
    assert sorted(positions) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp[1:] == [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("capacity", [64, 1_024, 1 << 16])
def test_grouping_rare_symbols_preserves_suffix_order(tmp_path, capacity):
    rng = random.Random(capacity)
    for alphabet_size in (2, 5, 40, 70_000) * 5:
        phrases = [
            rng.choices(range(1, alphabet_size + 1), k=rng.randint(1, 9))
            for _ in range(30)
        ]
        phrases += [
            sorted(phrases[0] * 4),
            sorted(phrases[1] * 4, reverse=True),
            phrases[2] * 9,
        ]
        text, depth = sum(rng.choices(phrases, k=80), []), rng.choice([1, 4, 25, 2_000])
        workspace = Workspace(
            str(tmp_path), capacity if alphabet_size < 100 else 16 * capacity
        )
        blocks = sort_suffixes(np.array([*text, 0], np.uint32), depth, workspace)
        positions, lcp = (np.concatenate(parts).tolist() for parts in zip(*blocks))
        prefixes = [text[pos : pos + depth] for pos in positions]
        assert prefixes == sorted(text[pos : pos + depth] for pos in range(len(text)))
        assert lcp[1:] == [
            len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)
        ]


@pytest.mark.parametrize(
    "capacity", [20_000, 1 << 21], ids=["a tenth of the text", "default"]
)
def test_induced_sort_recurses_fully_and_batches_queue_pops(
    tmp_path, monkeypatch, capacity
):
    lengths = []
    pop_calls = []
    original_pop = SpillingQueue.pop

    def sort_suffixes_spy(text, *args):
        lengths.append(len(text))
        return sort_suffixes(text, *args)

    monkeypatch.setattr(induced_sort, "sort_suffixes", sort_suffixes_spy)
    monkeypatch.setattr(
        SpillingQueue, "pop", lambda queue: pop_calls.append(1) or original_pop(queue)
    )
    text = np.array([*prose(0, 50_000).encode()[:200_000], 0], np.uint16)
    blocks = sort_suffixes_spy(text, 100, Workspace(str(tmp_path), capacity))
    assert sum(len(positions) for positions, _ in blocks) == 200_000
    assert len(lengths) > 5 and lengths[-1] == 1
    assert len(pop_calls) < len(text) / 20


def test_spilling_queue_pops_in_stable_key_order(tmp_path, monkeypatch):
    spill_shapes, memmap = [], np.memmap
    monkeypatch.setattr(
        np, "memmap", lambda *a, **k: spill_shapes.append(k["shape"]) or memmap(*a, **k)
    )
    queue = SpillingQueue(Workspace(str(tmp_path), 64))
    keys = np.tile(np.arange(20), 100)
    for start in range(0, len(keys), 20):
        queue.push(keys[start : start + 20], np.arange(start, start + 20))
    drained = []
    while queue:
        drained += queue.pop()[1].tolist()
    assert drained == np.argsort(keys, kind="stable").tolist()
    assert sum(size for (size,) in spill_shapes) >= len(keys)


def assert_matches_reference(corpus, texts, min_length, **options) -> None:
    rows = (
        remove_repeats(corpus(texts), min_length, **options).orderBy("doc_id").collect()
    )
    actual = [(list(map(tuple, row.removed)), row.kept) for row in rows]
    assert actual == plain.without_repeats(texts, min_length)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_removes_later_occurrences_of_documents_passages_and_runs(corpus):
    original = prose(1, 3_000, "south")
    passage = prose(2, 30)
    texts = [
        original,
        original,
        replace_words(original, 1, 60),
        None,
        "é" * 400,
        "ab" * 9_000,
        "é" * 50,
    ]
    texts += [f"{prose(seed, 20)} {passage} {prose(-seed, 20)}" for seed in range(3, 9)]
    texts += [
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[:60],
        passage[60:],
        prose(9) * 3,
    ]
    assert_matches_reference(corpus, texts, 100)


def test_deduplicates_common_passage_across_spilling_shards(corpus):
    passage = prose(1, 40)
    texts = [
        f"{prose(seed, 20)} {replace_words(passage, seed, seed % 2)} {seed}"
        for seed in range(150)
    ]
    assert_matches_reference(corpus, texts, 100, shard_bytes=6_000, memory_tuples=2_048)


def test_spilling_reduces_shard_peak_memory(tmp_path):
    def profile_search(workspace: Workspace) -> tuple[int, tuple]:
        passages = (
            {
                "_doc_order": [doc_id],
                "_text_hash": [0],
                "start": [0],
                "bytes": [prose(doc_id % 39, 500)],
            }
            for doc_id in range(40)
        )
        tracemalloc.start()
        spans = pa.Table.from_batches(
            _search_shard(map(pa.record_batch, passages), 100, workspace)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes, (
            set(spans["_doc_order"].to_pylist()),
            max(spans["end"].to_pylist()),
        )

    in_memory_peak, expected = profile_search(Workspace(None))
    spilling_peak, actual = profile_search(Workspace(str(tmp_path), capacity=50_000))
    assert actual == expected == ({39}, len(prose(0, 500)))
    assert spilling_peak < in_memory_peak / 3


@pytest.mark.parametrize("length", [1, 11])
def test_removes_short_repeats_in_random_text(corpus, length):
    rng = random.Random(length)
    assert_matches_reference(
        corpus, ["".join(rng.choices("ab", k=size)) for size in range(60)], length
    )


def test_keeps_text_in_all_identical_rows_with_lowest_doc_id(spark):
    duplicates = [(doc_id, prose(1)) for doc_id in (None, 5, -3, -3)]
    rows = remove_repeats(
        create_local_df(spark, duplicates, "doc_id long, text string")
    ).collect()
    assert [row.doc_id for row in rows if row.kept] == [-3, -3]


def test_remote_checkpoint_dir_requires_spill_dir(
    corpus, setting, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        repeats, "scratch_folder", lambda spark, purpose: "hdfs://host/scratch"
    )
    with pytest.raises(ValueError, match="spill_dir"):
        remove_repeats(corpus([prose(1)]))
    setting(repeats.SPILL_DIR_CONFIG_KEY, tmp_path)
    assert_matches_reference(
        corpus, [prose(1), f"{prose(2)} {prose(1)}"], 100, memory_tuples=256
    )
