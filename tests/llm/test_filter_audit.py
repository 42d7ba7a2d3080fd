"""Tests for the filter audit's packed counters against a row-by-row reference implementation."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    spark_partition_id,
    when,
)

from quarterhouse.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    evaluate_standard_filters,
)
from quarterhouse.sources.local import create_local_df
from tests.compare import sorted_rows


def expected_cascade_counts(rows: list[dict], filters: str) -> list[tuple]:
    """Return per-step counts for each filter order. Rows need a flag per filter and for `good`."""
    steps, shapley = [], Counter()
    for order in permutations(filters):
        remaining, dropped = rows, []
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if row[name]]
            remaining = [row for row in remaining if not row[name]]
            redundant = sum(bool(row[name]) for row in dropped)
            exclusive = sum(
                [flag for flag in filters if row[flag]] == [name] for row in rows
            )
            good_lost = sum(bool(row["good"]) for row in removed)
            steps.append(
                (
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    good_lost,
                )
            )
            dropped, shapley[name] = dropped + removed, shapley[name] + len(removed)
    return [
        (*step, shapley[name], name) for step in steps for name in step[0][step[1] - 1]
    ]


def collect_failed_filters(spark, rows: list[tuple]) -> list[tuple]:
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    conflicting_df = docs.withColumns(
        dict.fromkeys("part a E digest order words salt".split(), lit(0))
    )
    failed = concat_ws("", *(when(col(name), name) for name in "ABCDE")).alias("failed")
    return sorted_rows(
        evaluate_standard_filters(conflicting_df).select("doc_id", failed)
    )


@pytest.mark.parametrize("filters", ["A", "ABC", "ABCDE"])
def test_counters_match_reference_cascades(spark, filters):
    rng = random.Random(filters)
    flags = [*filters, "good"]
    rows = [
        {"part": rng.choice(["web", "web", "", None, "books"])}
        | {name: rng.choice([True, False, False, None]) for name in flags}
        for _ in range(400)
    ]
    rows.append({"part": "spotless"} | dict.fromkeys(flags, False))
    schema = ", ".join(["part string", *(f"{name} boolean" for name in flags)])
    df = create_local_df(spark, (row.values() for row in rows), schema)
    df = df.withColumns(dict.fromkeys(["mask", "count", "kept", "step"], lit("extra")))

    audit_df = audit_filters(df, filters, {"good_lost": col("good")})

    assert sorted_rows(audit_df) == [
        (part, *step)
        for part in ("", "books", "spotless", "web")
        for step in expected_cascade_counts(
            [row for row in rows if (row["part"] or "") == part], filters
        )
    ]
    empty_df = audit_filters(df.limit(0), filters, {"good_lost": col("good")})
    assert (empty_df.collect(), empty_df.dtypes) == ([], audit_df.dtypes)


def test_large_counts_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters(tuple("ABCDE"))
    large_count = 2**55 + 1
    totals = counters.add_up({0b00001: large_count, 0b11111: large_count})
    unit_totals = counters.add_up({0b00001: 1}) + counters.add_up({0b11111: 1})
    assert totals.shape == (5, 600)
    assert totals.tolist() == [
        [large_count * count for count in row] for row in unit_totals.tolist()
    ]
    with pytest.raises(OverflowError):
        counters.add_up({1: 2**57})


def test_supports_long_filter_names_and_rejects_too_many_filters(spark):
    df = create_local_df(
        spark, [(7, True, False)], "shard int, short boolean, spam boolean"
    )
    audit_df = audit_filters(df, ["short", "spam"], part="shard", separator=">")
    assert sorted_rows(
        audit_df.select("part", "filter_order", "filter", "removed")
    ) == [
        ("7", "short>spam", "short", 1),
        ("7", "short>spam", "spam", 0),
        ("7", "spam>short", "short", 1),
        ("7", "spam>short", "spam", 0),
    ]
    with pytest.raises(ValueError, match="filters"):
        audit_filters(df, ["short"] * 8)


def test_each_standard_filter_at_its_threshold(spark):
    def make_text(distinct: int, count: int) -> str:
        return "\v".join(f"é{number % distinct}" for number in range(count))

    texts = [
        *(make_text(50, 50), make_text(49, 49), make_text(49, 49) + " more"),
        *(make_text(65, 100), make_text(64, 100), make_text(64, 99) + " É0"),
        *(
            "A" + "😀" * 19,
            "A" + "😀" * 18,
            "ÉÉÉ",
            "a|b",
            "a<b>",
            make_text(300_000, 300_000),
        ),
    ]
    failures = collect_failed_filters(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )
    expected = ["", "A", "A", "", "B", "", "A", "AC", "A", "AD", "A", ""]
    assert failures == list(enumerate(expected))


def test_flags_duplicates_of_a_lower_id_across_sources(spark):
    rows = [
        (5, "x", "web"),
        (-2, "x", "books"),
        (-2, "x", None),
        (None, "x", "web"),
        (3, "X ", ""),
    ]
    rows += [(7, None, "web"), (8, "", "web"), (None, "y", "web"), (None, "y", "web")]
    duplicate_ids = [
        doc_id
        for doc_id, failed in collect_failed_filters(spark, rows)
        if "E" in failed
    ]
    assert duplicate_ids == [5, 8, None]
    assert collect_failed_filters(spark, []) == []


def test_heavily_duplicated_text_does_not_skew_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'same' AS text", "'web' AS source"
    )
    partition_counts = (
        evaluate_standard_filters(docs)
        .groupBy(spark_partition_id())
        .agg(count_if("E"))
        .collect()
    )
    assert sum(duplicates for _, duplicates in partition_counts) == 29_999
    assert max(duplicates for _, duplicates in partition_counts) < 12_000
