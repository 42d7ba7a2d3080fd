"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterhouse.llm.personal_data import find_personal_data
from quarterhouse.llm.redaction import redact
from tests.llm import plain
from tests.llm.made_up import prose


def get_non_rule_spans(rows) -> set[tuple[str, str]]:
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if span not in row.rule_spans
    }


def test_rule_spans_match_reference_regexes(corpus):
    rng = random.Random(0)
    fragments = [
        *"0125.. -+@a()😀",
        "255",
        "256",
        "a@b.c",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    texts += [
        "a@b.c+d@e.f",
        "0000000000000001.2.3.4",
        "1.2.3.4.5.6.7.8",
        "+1 (555) 010-0199.",
    ]
    for row in find_personal_data(corpus(texts), iterations=1).collect():
        assert [span[:3] for span in row.rule_spans] == plain.personal_data(row.text)
        assert set(row.rule_spans) <= set(row.spans)


def test_very_long_words_numbers_and_lists_take_linear_time(corpus):
    texts = [
        "a" * 400_000 + " 1",
        "7" * 400_000,
        "1 " * 200_000,
        "ann@example.org " * 20_000,
    ]
    result_df = find_personal_data(corpus(texts), iterations=1).orderBy("doc_id")
    assert [size for (size,) in result_df.select(F.size("spans")).collect()] == [
        0,
        0,
        0,
        20_000,
    ]


def test_bootstrapping_learns_new_patterns_from_discovered_instances(corpus):
    seeds = [f"Please call +1 555 010 01{n:02} today." for n in range(30)]
    unseen = [f"Or call 555-01{n:02}. Our pager 555-01{n:02} rings." for n in range(8)]
    texts = [
        *seeds,
        *unseen,
        "His pager 020 7946 0999 rings.",
        "Order 2025-0001 left.",
        prose(1),
    ]
    first_iteration_spans = {("phone", f"555-01{n:02}") for n in range(8)}

    assert (
        get_non_rule_spans(find_personal_data(corpus(texts), iterations=1).collect())
        == first_iteration_spans
    )
    all_spans = get_non_rule_spans(find_personal_data(corpus(texts)).collect())
    assert all_spans == {*first_iteration_spans, ("phone", "020 7946 0999")}


def test_discovers_identifiers_at_or_above_min_length(corpus):
    short, long = "55-01", "555" + "-0199" * 80
    seeds = [f"Please call +1 555 010 01{n:02} today." for n in range(30)]
    docs = corpus([*seeds, f"Or call {short}.", f"Or call {long}."])
    assert get_non_rule_spans(find_personal_data(docs, iterations=1).collect()) == {
        ("phone", long)
    }
    result_df = find_personal_data(docs, iterations=1, min_length=5)
    assert get_non_rule_spans(result_df.collect()) == {
        ("phone", short),
        ("phone", long),
    }


def test_contexts_match_whole_words_regardless_of_length_or_distance(corpus):
    suffix = "nummer" * 10
    seeds = [f"Ruf{suffix}: +1 555 010 01{n:02}" for n in range(30)]
    texts = [
        *seeds,
        f"😀 Ruf{suffix} {'. ' * 60} 555-0199",
        f"Bestell{suffix}: 2025-0001",
    ]
    result_df = find_personal_data(corpus(texts), iterations=1)
    assert get_non_rule_spans(result_df.collect()) == {("phone", "555-0199")}


def test_confidence_ties_resolve_to_last_kind_in_sort_order(corpus):
    seeds = [f"call +1 555 010 01{n:02}, host 192.0.2.{n}" for n in range(10)]
    result_df = find_personal_data(
        corpus([*seeds, "call 555-0199, host 555-0199"]), iterations=1
    )
    assert get_non_rule_spans(result_df.collect()) == {("phone", "555-0199")}


def test_learns_no_patterns_from_duplicates_or_ambiguous_contexts(corpus):
    duplicates = ["Please call +1 555 010 0100 today."] * 50
    ambiguous = [f"See 192.0.2.{n} here. See 1999-20{n:02} here." for n in range(20)]
    result_df = find_personal_data(
        corpus([*duplicates, "Or call 555-0199.", *ambiguous])
    )
    assert not get_non_rule_spans(result_df.collect())


def test_overlapping_spans_are_masked_once(corpus):
    texts = [
        "😀 a@192.0.2.1, b@example.org",
        "clean",
        None,
        "😀\n" * 200 + "a@b.c é " * 9_000,
    ]
    result_df = find_personal_data(corpus(texts), iterations=0).orderBy("doc_id")
    masked = result_df.select(redact(col("text"), col("spans"), "#")).collect()
    assert [text for (text,) in masked] == [
        "😀 #, #",
        "clean",
        None,
        texts[3].replace("a@b.c", "#"),
    ]
