"""Test SCD Type 2 histories.

A state such as `T1` is a superhost status (`T` true, `F` false, `N` null) followed by a listing
count. `-` means the host is missing from the snapshot.
"""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from quarterhouse.operators import scd2
from quarterhouse.plans.history import HOST_DIMENSION
from quarterhouse.reports.hosts import superhost_status_changes
from quarterhouse.session import materialize
from quarterhouse.sources.local import create_local_df
from tests.compare import assert_tables_equal, sorted_rows

STATUSES = {"T": True, "F": False, "N": None}

# Host ID -> (states in quarters a, b and c, expected versions, expected null-safe versions).
CASES = {
    "stable": ("T1 T1 T1", "T1[a,)", "T1[a,)"),
    "loses": ("T1 F1 F1", "T1[a,b) F1[b,)", "T1[a,b) F1[b,)"),
    "grows": ("F1 F2 T2", "F1[a,b) F2[b,c) T2[c,)", "F1[a,b) F2[b,c) T2[c,)"),
    "flips back": ("T1 F1 T1", "T1[a,b) F1[b,c) T1[c,)", "T1[a,b) F1[b,c) T1[c,)"),
    "starts unknown": ("N1 T1 F1", "N1[a,)", "N1[a,b) T1[b,c) F1[c,)"),
    "unknown between": ("T1 N1 F1", "T1[a,c) F1[c,)", "T1[a,b) N1[b,c) F1[c,)"),
    "leaves": ("T1 - -", "T1[a,)", "T1[a,)"),
    "arrives": ("- F1 F1", "F1[b,)", "F1[b,)"),
    "blanked by a change": ("T1 N2 N2", "T1[a,b) N2[b,)", "T1[a,b) N2[b,)"),
    None: ("T1 T1 F1", "T1[a,) T1[b,) F1[c,)", "T1[a,) T1[b,) F1[c,)"),
}


def build_snapshots(spark, states_by_host: dict):
    rows = [
        (host, "alba", quarter, STATUSES[state[0]], int(state[1]))
        for host, states in states_by_host.items()
        for quarter, state in zip("abcd", states.split())
        if state != "-"
    ]
    schema = (
        "host_id string, city string, quarter_label string, "
        "host_is_superhost boolean, host_listings_count int"
    )
    return create_local_df(spark, rows, schema)


def format_history(history) -> dict:
    status_codes = {status: code for code, status in STATUSES.items()}
    versions_by_host = {}
    for host, _, status, count, start, end, is_current in history.orderBy(
        scd2.START
    ).collect():
        assert is_current == (end is None)
        versions_by_host.setdefault(host, []).append(
            f"{status_codes[status]}{count}[{start},{end or ''})"
        )
    return {host: " ".join(versions) for host, versions in versions_by_host.items()}


def filter_quarter(snapshots, quarter: str):
    return snapshots.where(col(scd2.QUARTER_COLUMN) == quarter)


@pytest.fixture(scope="module")
def snapshots(spark):
    return build_snapshots(spark, {host: case[0] for host, case in CASES.items()})


@pytest.mark.parametrize("null_safe", [False, True])
def test_build_history_returns_expected_versions(snapshots, null_safe):
    history = scd2.build_history(
        snapshots, replace(HOST_DIMENSION, null_safe=null_safe)
    )
    assert format_history(history) == {
        host: case[1 + null_safe] for host, case in CASES.items()
    }


def test_status_changes_compare_each_prior_version_with_current(snapshots):
    changes = superhost_status_changes(scd2.build_history(snapshots, HOST_DIMENSION))
    assert sorted_rows(changes.drop("city", "previous_status", "current_status")) == [
        ("flips back", "b", "c", "GAINED_SUPERHOST"),
        ("grows", "a", "c", "GAINED_SUPERHOST"),
        ("grows", "b", "c", "GAINED_SUPERHOST"),
        ("loses", "a", "b", "LOST_SUPERHOST"),
        ("unknown between", "a", "c", "LOST_SUPERHOST"),
    ]


def test_applying_latest_quarter_is_idempotent(snapshots):
    history = scd2.build_history(snapshots, HOST_DIMENSION)
    assert_tables_equal(
        scd2.apply_snapshot(
            history, filter_quarter(snapshots, "c"), HOST_DIMENSION, "c"
        ),
        history,
    )


def test_out_of_order_quarter_is_rejected(snapshots):
    history = materialize(
        scd2.build_history(snapshots, HOST_DIMENSION), partition_by=scd2.START
    )
    with pytest.raises(
        SparkRuntimeException, match="b is too old for a history that holds c"
    ):
        scd2.apply_snapshot(
            history, filter_quarter(snapshots, "b"), HOST_DIMENSION, "b"
        ).count()


def test_correcting_latest_quarter_leaves_no_zero_length_version(spark):
    history = scd2.build_history(
        build_snapshots(spark, {"x": "T1 F1", "y": "T1 F1"}), HOST_DIMENSION
    )
    corrected = build_snapshots(spark, {"x": "- T1", "y": "- F2"})
    merged = scd2.apply_snapshot(history, corrected, HOST_DIMENSION, "b")
    assert format_history(merged) == {"x": "T1[a,)", "y": "T1[a,b) F2[b,)"}


def test_join_as_of_matches_one_version_per_row_with_non_null_key(snapshots):
    matched = scd2.join_as_of(
        snapshots, scd2.build_history(snapshots, HOST_DIMENSION), HOST_DIMENSION
    )
    assert_tables_equal(matched.drop("version"), snapshots.dropna(subset="host_id"))


state_sequences = st.lists(
    st.sampled_from("T1 T2 F1 F2 N1 N2 -".split()), min_size=4, max_size=4
)


@given(st.lists(state_sequences.map(" ".join), min_size=40, max_size=60), st.booleans())
def test_incremental_merge_matches_full_rebuild(spark, sequences, null_safe):
    dimension = replace(HOST_DIMENSION, null_safe=null_safe)
    snapshots = build_snapshots(
        spark, dict(zip([None, *map(str, range(len(sequences)))], sequences))
    )
    history = scd2.init_history(filter_quarter(snapshots, "a"), dimension, "a")
    for quarter in "bcd":
        merged = scd2.apply_snapshot(
            history, filter_quarter(snapshots, quarter), dimension, quarter
        )
        history = spark.createDataFrame(merged.toArrow())
    assert_tables_equal(history, scd2.build_history(snapshots, dimension))
