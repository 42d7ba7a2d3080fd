"""Tests for quality rules and divergence from language profiles."""

import math
import random
from collections import Counter

import pytest

from quarterhouse.llm import quality
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import LANGUAGES, prose, words

CLEAN_DOCS = [
    (prose(seed, 200, lang), lang) for lang in LANGUAGES for seed in range(15)
]
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def profiles(spark) -> list[quality.LanguageProfile]:
    return quality.fit_profiles(
        create_local_df(spark, CLEAN_DOCS, "text string, lang string")
    )


def test_metrics_match_reference(corpus, profiles):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "#é ",
        "\r\n",
        "\x0b",
        "\x0c",
        "\t",
        "\xa0",
        "<😀> ",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + i % 10], k=i)) for i in range(250)]
    texts += [" ".join(map(str, [*range(15), *range(size)])) for size in (84, 85)]
    rows = (
        quality.assess(corpus(texts), profiles)
        .orderBy("doc_id")
        .select(METRIC_COLUMNS)
        .collect()
    )
    assert list(map(tuple, rows)) == list(map(plain.measures, texts))


def test_computes_jensen_shannon_distance_to_nearest_profile(corpus, profiles):
    def js_distance(counts: list[int], probs: list[float]) -> float:
        pairs = [
            (count / sum(counts), prob)
            for count, prob in zip(counts, probs, strict=True)
        ]
        terms = [
            a * math.log2(2 * a / (a + b))
            for p, q in pairs
            for a, b in [(p, q), (q, p)]
            if a
        ]
        return math.sqrt(sum(terms) / 2)

    text = prose("new", 90, "south") + " 42 €"
    [south] = [profile for profile in profiles if profile.lang == "south"]
    word_counts = Counter(text.split())
    common_counts = [word_counts[word] for word in south.common_words]
    predicates = [
        str.isupper,
        str.isdigit,
        ".".__eq__,
        "€".__eq__,
        str.isspace,
        str.islower,
    ]
    class_counts = [sum(map(predicate, text)) for predicate in predicates]

    [row] = quality.assess(corpus([text]), profiles).collect()

    assert row.profile_lang == "south"
    assert row.character_distance == pytest.approx(
        js_distance(class_counts, south.character_shares)
    )
    histogram = [*common_counts, word_counts.total() - sum(common_counts)]
    assert row.word_distance == pytest.approx(js_distance(histogram, south.word_shares))


def test_profiles_aggregate_word_counts_across_documents(profiles):
    for profile in profiles:
        word_counts = Counter(
            " ".join(text for text, lang in CLEAN_DOCS if lang == profile.lang).split()
        )
        assert set(profile.common_words[:8]) == set(LANGUAGES[profile.lang][0])
        frequencies = [
            word_counts[word] / word_counts.total() for word in profile.common_words
        ]
        assert profile.word_shares == pytest.approx(
            [*frequencies, 1 - sum(frequencies)]
        )


def test_keeps_prose_and_rejects_divergent_texts(corpus, profiles):
    good = [
        prose("new", size, lang)
        for lang in LANGUAGES
        for size in (20, 30, 60, 400, 20_000)
    ]
    content_words = [
        word for word in words(1, 400) if word not in LANGUAGES["north"][0]
    ]
    bad = [
        prose(1, 300).upper(),
        " ".join(f"{word}###" for word in words(1, 300)),
        " ".join(map(str, range(1_000, 1_300))),
        " ".join(content_words),
        " | ".join(words(1, 300)),
    ]
    rows = quality.assess(corpus(good + bad), profiles).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * len(good) + [False] * len(bad)
    assert not any(row.base_failed for row in rows)


def test_profile_is_robust_to_outliers_and_duplicates(spark):
    junk = [(" | ".join(words(seed, 300)), "north") for seed in range(2)]
    junk += [("buy it now " * 300, "north")] * 40
    filtered_df = quality.drop_rejected(
        create_local_df(spark, CLEAN_DOCS + junk, "text string, lang string")
    )
    assert sorted(map(tuple, filtered_df.collect())) == sorted(CLEAN_DOCS)


@pytest.mark.parametrize("nulls", [0, 50_000])
def test_profile_caps_weight_of_long_spam_and_ignores_nulls(spark, nulls):
    rows = (
        CLEAN_DOCS
        + [("buy cheap pills now " * 20_000, "north")] * 20
        + [(None, "north")] * nulls
    )
    filtered_df = quality.drop_rejected(
        create_local_df(spark, rows, "text string, lang string")
    )
    assert sorted(map(tuple, filtered_df.collect())) == sorted(CLEAN_DOCS)


def make_near_duplicates(text: str, count: int) -> list[str]:
    """Generate variants by inserting a numbered token, substituting another and deleting a word."""
    rng, variants = random.Random(0), []
    for serial in range(count):
        edited = text.split()
        edited.insert(rng.randrange(len(edited) + 1), f"offer{serial}")
        edited[rng.randrange(len(edited))] = str(serial)
        del edited[rng.randrange(len(edited))]
        variants.append(" ".join(edited))
    return variants


# Synthetic spam samples.
SPAM = {
    "slogan": "buy cheap pills now " * 75,
    "keywords": " ".join(
        word for word in words(1, 500) if word not in LANGUAGES["north"][0]
    ),
    "shouting": " ### ".join(words(2, 150)).upper(),
    "short": "WIN $$$ NOW !!! CALL 555",
}


@pytest.mark.parametrize("kind", SPAM)
def test_profile_is_robust_to_near_duplicate_spam(spark, kind):
    clean = [(prose(seed, 200), "north") for seed in range(100)]
    spam = [(text, "north") for text in make_near_duplicates(SPAM[kind], 2_000)]
    filtered_df = quality.drop_rejected(
        create_local_df(spark, clean + spam, "text string, lang string")
    )
    assert sorted(map(tuple, filtered_df.collect())) == sorted(clean)


def test_texts_sharing_only_boilerplate_are_not_downweighted(spark):
    boilerplate = prose("frame", 15)
    texts = [f"{boilerplate} {prose(seed, 170)} {boilerplate}" for seed in range(30)]
    texts += [prose(seed, 200) for seed in range(30, 60)]
    [profile] = quality.fit_profiles(create_local_df(spark, zip(texts), "text string"))
    word_counts = Counter(" ".join(texts).split())
    frequencies = [
        word_counts[word] / word_counts.total() for word in profile.common_words
    ]
    assert profile.word_shares[:-1] == pytest.approx(frequencies)


def test_small_fraction_of_duplicates_does_not_change_profile(spark):
    texts = [(prose(seed, 25), "north") for seed in range(6_000)] + [
        ("buy it now " * 9, "north")
    ]
    [baseline], [with_duplicates] = (
        quality.fit_profiles(create_local_df(spark, rows, "text string, lang string"))
        for rows in (texts, texts + texts[-200:] * 4)
    )
    assert with_duplicates.common_words == baseline.common_words
    assert with_duplicates.character_shares == baseline.character_shares
    assert with_duplicates.word_shares == pytest.approx(baseline.word_shares)


def test_saturated_bitmap_does_not_change_profiles(spark, profiles, monkeypatch):
    monkeypatch.setattr(quality, "BITMAP_CELLS", 1)
    duplicates = [(prose(seed, 25), "east") for seed in range(500)] * 2
    docs = create_local_df(
        spark, CLEAN_DOCS + CLEAN_DOCS[:5] + duplicates, "text string, lang string"
    )
    actual_by_lang = {profile.lang: profile for profile in quality.fit_profiles(docs)}
    for profile in profiles:
        assert actual_by_lang[profile.lang].common_words == profile.common_words
        assert actual_by_lang[profile.lang].word_shares == pytest.approx(
            profile.word_shares
        )


def test_warns_when_max_languages_is_exceeded(spark):
    docs = create_local_df(spark, CLEAN_DOCS, "text string, lang string")
    with pytest.warns(UserWarning, match="1 largest"):
        assert len(quality.fit_profiles(docs, max_languages=1)) == 1


def test_assess_plan_has_no_python_udf_or_shuffle(corpus, profiles, capsys):
    quality.assess(corpus(["text"]), profiles).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
