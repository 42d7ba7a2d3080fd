"""Test the generic operators against brute-force Python implementations."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quarterhouse.operators.components import connected_components
from quarterhouse.operators.day_blocks import dedupe_by_day, pack, unpack, unpack_spans
from quarterhouse.operators.diff import keyed_diff, row_diff
from quarterhouse.operators.quantiles import exact_quantiles
from quarterhouse.operators.ranking import top_k_per_group
from quarterhouse.operators.slices import partition_filter_from_rows
from quarterhouse.operators.survivors import dedupe_by_key, upsert
from quarterhouse.operators.unions import union_allow_missing, union_strict
from quarterhouse.sources.local import create_local_df
from tests.compare import assert_tables_equal, sorted_rows

KEYED_SCHEMA = "id string, value int"
DAILY_SCHEMA = "id string, day date, loaded string, value int"

# The dates span several block boundaries and the Unix epoch, before which day numbers are negative.
daily_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "a"]),
        st.none() | st.dates(date(1969, 10, 25), date(1970, 3, 10)),
        st.sampled_from(["early", "late"]),
        st.none() | st.integers(-1, 1),
    ),
    min_size=150,
    max_size=300,
)


def test_dedupe_by_key_keeps_entire_highest_ranked_row(spark):
    rows = [("a", 9, 1), ("a", None, 2), ("a", 1, 2), (None, None, 1), (None, 0, 1)]
    deduped_df = dedupe_by_key(
        create_local_df(spark, rows, f"{KEYED_SCHEMA}, load int"), ["id"], ["load"]
    )
    assert sorted_rows(deduped_df) == [("a", 1, 2), (None, 0, 1)]


@pytest.mark.parametrize(
    "needed", [[], ["day"], ["loaded"], ["value"], ["value", "day"]]
)
@given(daily_rows)
def test_dedupe_by_key_keeps_same_rows_with_column_pruning(spark, needed, rows):
    df = create_local_df(
        spark, [(str(n % 20), *row[1:]) for n, row in enumerate(rows)], DAILY_SCHEMA
    )
    pruned_df = dedupe_by_key(df, ["id"], ["loaded"], needed)
    assert set(pruned_df.columns) == {"id", *needed}
    assert_tables_equal(
        pruned_df, dedupe_by_key(df, ["id"], ["loaded"]).select(*pruned_df.columns)
    )


def test_upsert_matches_null_keys(spark):
    target_df = create_local_df(spark, [("a", 1), ("b", 9), (None, 1)], KEYED_SCHEMA)
    updates_df = create_local_df(
        spark, [("b", None), ("c", 2), (None, 2)], KEYED_SCHEMA
    )
    assert sorted_rows(upsert(target_df, updates_df, ["id"])) == [
        ("a", 1),
        ("b", None),
        ("c", 2),
        (None, 2),
    ]


@given(daily_rows)
def test_pack_round_trip_preserves_distinct_rows(spark, rows):
    daily_df = create_local_df(spark, rows, DAILY_SCHEMA)
    assert_tables_equal(
        unpack(pack(daily_df, "day"), "day").select(*daily_df.columns),
        daily_df.distinct(),
    )


@given(daily_rows)
def test_dedupe_by_day_keeps_highest_ranked_rows(spark, rows):
    ascending = sorted(
        rows, key=lambda row: (row[2], -math.inf if row[3] is None else row[3])
    )
    expected = {row[:2]: row for row in ascending}.values()
    df = create_local_df(spark, rows, DAILY_SCHEMA)
    first_batch, second_batch = (
        pack(create_local_df(spark, rows[i::2], DAILY_SCHEMA), "day") for i in (0, 1)
    )
    dedupe_args = ["id"], ["loaded", "value"]
    full_df = dedupe_by_day(pack(df, "day"), *dedupe_args)
    incremental_df = dedupe_by_day(
        second_batch,
        *dedupe_args,
        settled=dedupe_by_day(first_batch, *dedupe_args),
        clustered=True,
    )
    for blocks in (full_df, incremental_df):
        assert_tables_equal(
            unpack(blocks, "day").select(*df.columns),
            create_local_df(spark, expected, DAILY_SCHEMA),
        )


def test_unpack_spans_returns_one_span_per_run_in_block(spark):
    epoch = date(1970, 1, 1)
    runs = [(start, length) for start in range(64) for length in range(1, 65 - start)]
    expected = [
        (id, epoch + timedelta(start), length)
        for id, (start, length) in enumerate(runs)
    ]
    expected += [(-1, epoch + timedelta(start), 2) for start in range(2, 64, 3)]
    rows = [
        (id, day + timedelta(n)) for id, day, length in expected for n in range(length)
    ]
    blocks = pack(create_local_df(spark, rows, "id int, day date"), "day")
    assert sorted_rows(unpack_spans(blocks, "first_day", "days")) == sorted(expected)


def test_top_k_keeps_ties_and_leaves_rank_gaps(spark):
    df = create_local_df(
        spark,
        [("a", 5), ("a", 5), ("a", 3), ("a", 3), ("a", 1), ("b", 1)],
        KEYED_SCHEMA,
    )
    ranks = [rank for *_, rank in sorted_rows(top_k_per_group(df, ["id"], "value", 3))]
    assert ranks == [3, 3, 1, 1, 1]


def test_only_union_allow_missing_accepts_schema_drift(spark):
    dfs = [
        create_local_df(spark, [("a", 1)], KEYED_SCHEMA),
        create_local_df(spark, [(2,), (2,)], "value int"),
    ]
    assert sorted_rows(union_allow_missing(dfs)) == [("a", 1), (None, 2), (None, 2)]
    with pytest.raises(AnalysisException):
        union_strict(dfs)


def test_partition_filter_matches_exact_combinations_not_cross_product(spark):
    df = create_local_df(
        spark,
        [(id, value) for id in ("a", "b", None) for value in (1, 2)],
        KEYED_SCHEMA,
    )
    subset_df = create_local_df(spark, [("a", 1), ("b", 2), (None, 1)], KEYED_SCHEMA)
    assert_tables_equal(
        df.where(partition_filter_from_rows(subset_df, subset_df.columns)), subset_df
    )
    assert (
        df.where(
            ~partition_filter_from_rows(subset_df.limit(0), subset_df.columns)
        ).count()
        == 6
    )
    assert (
        df.where(
            ~partition_filter_from_rows(subset_df.dropna(), subset_df.columns)
        ).count()
        == 4
    )


def test_diffs_are_null_safe(spark):
    before = create_local_df(
        spark, [("gone", 1), ("same", None), ("set", None), (None, 1)], KEYED_SCHEMA
    )
    after = create_local_df(
        spark, [("new", None), ("same", None), ("set", 2), (None, 1)], KEYED_SCHEMA
    )
    changes = dict(keyed_diff(before, after, ["id"]).select("id", "change").collect())
    assert changes == {
        "gone": "DELETED",
        "new": "INSERTED",
        "same": "KEPT",
        "set": "UPDATED",
        None: "KEPT",
    }
    assert sorted_rows(row_diff(before, after.union(after.where("id IS NULL")))) == [
        ("gone", 1, -1),
        ("new", None, 1),
        ("set", 2, 1),
        ("set", None, -1),
        (None, 1, 1),
    ]


@pytest.mark.parametrize("accuracy", [20, 200, 10_000])
def test_quantiles_are_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(12_000)],
        "tied": [float(rng.choice([-1, 0, 0, 7])) for _ in range(3_001)],
        **{
            f"{size} rows": [float(n) for n in range(size)]
            for size in (1, 2, 3, 20, 21, 200)
        },
        None: [4.0, 1.0, 3.0, 2.0],
    }
    fractions = {"tail": 1 / 128, "quarter": 0.25, "half": 0.5}
    rows = [(id, value) for id, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, "id string, value double").repartition(5)

    actual = exact_quantiles(df, ["id"], "value", fractions, accuracy).collect()

    assert {row.id: row.group_size for row in actual} == {
        id: len(v) for id, v in groups.items()
    }
    for row in actual:
        sorted_values = sorted(groups[row.id])
        for name, fraction in fractions.items():
            position = fraction * len(sorted_values)
            assert row[name] == (
                sorted_values[math.ceil(position) - 1],
                sorted_values[math.floor(position)],
            )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 1_200)
    chain = nodes[:400]
    spokes = nodes[400:800]
    other_nodes = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((10_000, spoke) for spoke in spokes),
        *((rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(200)),
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    edges_df = create_local_df(
        spark, [*edges, (20_000, 20_000), (20_001, None)], "a int, b int"
    )

    assert sorted_rows(connected_components(edges_df, "a", "b")) == expected
