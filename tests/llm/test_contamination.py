"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest

from quarterhouse.llm import contamination
from quarterhouse.llm.contamination import drop_contaminated, find_items
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import replace_words, prose

BENCHMARK_ITEMS = [
    prose(("item", size), size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 60, 130, 700)
]


@pytest.mark.parametrize("index_bytes", [2_500, 1 << 20], ids=["joined", "sent"])
def test_finds_all_contained_items_with_exact_scores(corpus, benchmark, index_bytes):
    rng = random.Random(0)
    texts = [None, *BENCHMARK_ITEMS, " ".join(BENCHMARK_ITEMS)]
    for seed in range(200):
        item = rng.choice(BENCHMARK_ITEMS)
        passage = replace_words(
            item[: int(len(item) * rng.uniform(0.75, 1.1))], seed, seed % 2
        )
        texts.append(
            f"{prose(seed, rng.randrange(600))} {passage} {prose(-seed, seed)}"
        )
    items = [*BENCHMARK_ITEMS, None, "too short", BENCHMARK_ITEMS[3]]

    rows = find_items(
        corpus(texts), benchmark(items), index_bytes=index_bytes
    ).collect()

    for row in rows:
        scores = plain.containment_scores(row.text, dict(enumerate(items)), 5)
        assert dict(row["items"]) == {
            item: score for item, score in scores.items() if score >= 0.8
        }
    assert 60 < sum(bool(row["items"]) for row in rows) < 180


def test_matches_item_at_end_of_long_text_ignoring_case_and_punctuation(
    corpus, benchmark
):
    reformatted = BENCHMARK_ITEMS[4].upper().replace(" ", ",\n")
    texts = [f"{prose(1, 200_000)} “{reformatted}”", prose(2), ""]
    clean_df = drop_contaminated(corpus(texts), benchmark(BENCHMARK_ITEMS))
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2]


def test_short_items_require_full_match(corpus, benchmark):
    items = [
        "Quokka?",
        "name the blue moon",
        "blue moon",
        "BLUE, moon",
        "?!",
        BENCHMARK_ITEMS[3],
    ]
    texts = [
        *items,
        "name the blue",
        "moon blue",
        "quokkas",
        None,
        f"{BENCHMARK_ITEMS[3]} {items[1] * 2}",
    ]
    rows = (
        find_items(corpus(texts).coalesce(1), benchmark(items))
        .orderBy("doc_id")
        .collect()
    )
    expected = [[0], [1, 2, 3], [2, 3], [2, 3], [], [5], [], [], [], [], [2, 3, 5]]
    assert [row["items"] for row in rows] == [
        [(item, 1) for item in ids] for ids in expected
    ]


def test_finds_item_without_spaces_inside_longer_clause(corpus, benchmark):
    # Synthetic benchmark question.
    item = "小明有三个苹果，吃了一个还剩几个？"
    texts = [
        item,
        "请问小明有三个苹果,吃了一个还剩几个呢",
        "小明有三个苹果，吃了两个还剩几个？",
    ]
    clean_df = drop_contaminated(corpus(texts), benchmark([item]))
    assert [row.doc_id for row in clean_df.collect()] == [2]


def test_finds_multi_clause_item_without_spaces(corpus, benchmark):
    # Synthetic benchmark question.
    item = "小明有三个苹果，吃了一个，又买了五个，送给朋友两个，还剩几个"
    [row] = find_items(corpus([f"请问{item}呢"]), benchmark([item])).collect()
    assert row["items"] == [(0, 1)]


def test_finds_repetitive_and_noncontiguous_items(corpus, benchmark):
    tokens = BENCHMARK_ITEMS[3].split()
    shingles = [" ".join(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    texts = [
        f"{prose(seed, 300)} yes no yes no yes no {prose(-seed, 300)}"
        for seed in range(100)
    ]
    texts += [f" {prose(seed, 100)} ".join(shingles) for seed in range(100)]
    matches_df = find_items(
        corpus(texts), benchmark(["yes no " * 500, BENCHMARK_ITEMS[3]])
    ).orderBy("doc_id")
    assert [row["items"] for row in matches_df.collect()] == [[(0, 1)]] * 100 + [
        [(1, 1)]
    ] * 100


def test_stop_word_item_does_not_drop_long_documents(corpus, benchmark):
    docs_df = corpus([prose(1), prose(2), "Blue moon!", "the blue moon"])
    items = ["The", "blue moon"]
    assert all(row["items"] for row in find_items(docs_df, benchmark(items)).collect())
    clean_df = drop_contaminated(docs_df, benchmark(items))
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1]


def test_empty_benchmark_drops_no_documents(corpus, benchmark):
    assert drop_contaminated(corpus(BENCHMARK_ITEMS), benchmark([])).count() == len(
        BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("cover", [0.0, 0.5])
def test_join_and_broadcast_results_match_on_edge_cases(spark, cover):
    items = [
        *enumerate(
            [*BENCHMARK_ITEMS, None, "", "?!", "blue moon", "The", "yes no " * 500]
        )
    ]
    items += [
        (None, BENCHMARK_ITEMS[2]),
        (3, BENCHMARK_ITEMS[3]),
        (3, BENCHMARK_ITEMS[3].upper()),
    ]
    items = create_local_df(spark, items, "item_id long, text string")
    texts = [
        None,
        "",
        "Blue moon!",
        "the blue moon",
        "yes no " * 4,
        " ".join(BENCHMARK_ITEMS),
        prose(1),
    ]
    rows = [(doc_id, text, "extra") for text in texts for doc_id in (1, 1, None)]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, keys string")
    broadcast_rows, joined_rows = (
        sorted(
            find_items(
                docs_df, items, index_bytes=size, short_item_cover=cover
            ).collect(),
            key=str,
        )
        for size in (1 << 20, 4_096)
    )
    assert joined_rows == broadcast_rows
    assert len(broadcast_rows) == len(rows) and max(
        len(row["items"]) for row in broadcast_rows
    ) > len(BENCHMARK_ITEMS)


def test_scans_texts_once_for_large_benchmark(corpus, benchmark, spark, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)
    original_fit = contamination._fit_sketcher

    def fit_counting_sketcher(*args):
        sketcher = original_fit(*args)
        original_text_keys = original_fit(*args).text_keys
        sketcher.text_keys = lambda batch, *rest: scan_count.add(
            len(batch)
        ) or original_text_keys(batch, *rest)
        return sketcher

    monkeypatch.setattr(contamination, "_fit_sketcher", fit_counting_sketcher)
    items = [prose(("many", seed), 30) for seed in range(3_000)]
    texts = [f"{prose(seed)} {items[30 * seed]}" for seed in range(100)]
    matches_df = find_items(
        corpus(texts), benchmark(items), index_bytes=1 << 14
    ).orderBy("doc_id")
    assert [row["items"] for row in matches_df.collect()] == [
        [(30 * seed, 1)] for seed in range(100)
    ]
    assert scan_count.value == len(texts)
