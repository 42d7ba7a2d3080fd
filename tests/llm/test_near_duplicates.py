"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from quarterhouse.llm import near_duplicates
from quarterhouse.llm.near_duplicates import (
    count_similar,
    drop_similar,
    group_similar,
    find_similar_pairs,
)
from quarterhouse.llm.parity import JaccardSimilarity
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import replace_words, prose


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate texts of varied length, edited and truncated to straddle any similarity threshold."""
    rng = random.Random(seed)
    footer = prose("footer", 30)
    texts = [None, "", " ", "one", "ONE", "É", "é", "one two", "one  two\n", "two one"]
    for cluster in range(25):
        text = f"{prose((seed, cluster), rng.choice([8, 30, 60, 150, 400]))} {footer}"
        for variant in range(6):
            texts.append(text)
            truncated = text[: int(len(text) * rng.uniform(0.8, 1))]
            text = replace_words(truncated, (cluster, variant), rng.randrange(3))
    rng.shuffle(texts)
    return texts + texts[:20]


def assert_matches_reference(corpus, texts, width, threshold, **options) -> int:
    rows = count_similar(corpus(texts), width, threshold, **options).collect()
    expected = plain.connected_components(dict(enumerate(texts)), width, threshold)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(
        row.n_shingles == len(plain.shingle_set(row.text, width)) for row in rows
    )
    shingle_sets = [plain.shingle_set(text, width) for text in texts]
    min_jaccard = Fraction(str(threshold))
    for row in rows:
        shingles = shingle_sets[row.doc_id]
        n_similar = sum(
            len(shingles & other) >= min_jaccard * len(shingles | other)
            for other in shingle_sets
        )
        assert row.n_links == (n_similar - 1 if shingles else 0)
    return len(set(expected.values()))


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_components_match_all_pairs_reference(corpus, width, threshold):
    assert (
        assert_matches_reference(
            corpus, make_near_duplicate_texts(width), width, threshold
        )
        > 10
    )


def test_finds_all_links_when_groups_exceed_tile_weight(corpus):
    template = prose("template", 100)
    variants = [replace_words(template, seed, 1 + seed % 3) for seed in range(120)]
    assert_matches_reference(
        corpus, variants + make_near_duplicate_texts(0), 4, 0.85, tile_weight=3_000
    )


def test_groups_match_reference_without_link_counts(corpus):
    texts = make_near_duplicate_texts(2)
    grouped_df = group_similar(corpus(texts), tile_weight=3_000).select(
        "doc_id", "component_id"
    )
    assert dict(grouped_df.collect()) == plain.connected_components(
        dict(enumerate(texts)), 5, 0.8
    )


@pytest.mark.parametrize("size", [1_000, 4_000])
def test_large_cluster_replicates_each_text_to_at_most_two_tiles(
    corpus, monkeypatch, size
):
    candidate_counts = []
    verify = near_duplicates._verify

    def verify_spy(candidates_df, similarity):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    monkeypatch.delattr(near_duplicates, "_pairings")
    template = prose("template", 200)
    docs = corpus([replace_words(template, seed, 1) for seed in range(size)])
    grouped_df = group_similar(docs, 4, 0.85, tile_weight=50_000)
    assert grouped_df.groupBy("component_id").count().collect() == [(0, size)]
    assert sum(candidate_counts) <= 2 * size


def test_pair_exactly_at_threshold_is_linked(corpus):
    sizes = [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    texts = [
        " ".join(f"{prefix}{number}" for number in range(size))
        for prefix, size in sizes
    ]
    [pair] = find_similar_pairs(corpus(texts * 2), 1, 0.85).collect()
    assert ({pair.doc_id, pair.other_id}, pair.jaccard) == ({0, 1}, 0.85)


def test_similar_pairs_include_transitively_redundant_links(corpus):
    texts = [f"{prose(1, 200)} {suffix}" for suffix in ("one", "two", "three")]
    pairs = find_similar_pairs(corpus(texts)).collect()
    assert sorted(sorted(pair[:2]) for pair in pairs) == [[0, 1], [0, 2], [1, 2]]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_more_blocks_than_either_can_prune(percent):
    similarity = JaccardSimilarity(1, Fraction(percent, 100))

    def build_sketches(numbers: range) -> list[tuple[set, int]]:
        shingle_sets = similarity.sets(pa.array([" ".join(map(str, numbers))]))
        sketches = (
            similarity.blocks(shingle_sets, is_probe) for is_probe in (False, True)
        )
        return [
            (set(sketch.keys), sketch.spare[0])
            for sketch in sketches
            if len(sketch.keys)
        ]

    for size in [*range(1, 60), *range(60, 3_000, 97)]:
        max_diff = size * (100 - percent) // 100
        for trim in (0, max_diff // 2):
            left, right = build_sketches(range(size - trim)), build_sketches(
                range(max_diff - trim, size)
            )
            assert any(
                len(a & b) > max(m, n) >= min(m, n) >= 0
                for a, m in left
                for b, n in right
            )


def test_deduplication_keeps_lowest_id_per_group(spark):
    text = prose(1, 200)
    rows = [
        (None, text),
        (9, replace_words(text, 1, 1)),
        *[(7, replace_words(text, 2, 1))] * 2,
        (8, text),
    ]
    rows += [(None, prose(2)), (1, ""), (2, "")]
    deduplicated = drop_similar(
        create_local_df(spark, rows, "doc_id long, text string")
    ).collect()
    assert sorted(map(tuple, deduplicated), key=rows.index) == [rows[2], *rows[5:]]
