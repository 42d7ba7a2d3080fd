"""Tests for column functions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from quarterhouse.functions import dates, flags, parsing
from quarterhouse.functions.keys import surrogate_key
from quarterhouse.functions.measures import ratio
from quarterhouse.plans.silver import normalize_room_type
from quarterhouse.sources.local import create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, setting, request):
    """Assert that a function maps each input in `cases` (a scalar or tuple) to its expected output."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_cases(function, cases: dict, schema: str = "text string") -> None:
        input_df = create_local_df(
            spark, [k if isinstance(k, tuple) else (k,) for k in cases], schema
        )
        results = input_df.select(function(*map(col, input_df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def unparseable_cases(*texts: str) -> dict:
    return dict.fromkeys([None, "", *texts])


def test_parse_int_truncates_fractions_and_rejects_int32_overflow(check):
    valid = {
        "2": 2,
        "2.0": 2,
        "2.": 2,
        "1.5": 1,
        "-1.9": -1,
        "+3": 3,
        " 4\t": 4,
        "007": 7,
    }
    limits = {"2147483647": 2**31 - 1, "-2147483648.9": -(2**31), "2147483648": None}
    invalid = unparseable_cases("1e2", ".5", "1,204", "16+", "1.x", "٣")
    check(parsing.parse_int, valid | limits | invalid)


def test_parse_double_accepts_only_finite_decimals(check):
    valid = {"4.75": 4.75, " 96 ": 96.0, ".5": 0.5, "5.": 5.0, "-1E2": -100.0}
    check(
        parsing.parse_double,
        valid | unparseable_cases("NaN", "inf", "1e999", "1d", "0x1p3", "4,8"),
    )


def test_parse_money_strips_dollar_signs_and_commas(check):
    valid = {
        "$1,250.00": 1250.0,
        "85": 85.0,
        "$ 85.50": 85.5,
        "-$5.00": -5.0,
        "$0": 0.0,
    }
    check(
        parsing.parse_money,
        valid | unparseable_cases("$", "€85", "on request", "85 per night"),
    )


def test_parse_flag_accepts_only_t_and_f(check):
    check(
        parsing.parse_flag,
        {"t": True, "f": False} | unparseable_cases("T", "true", "1", "t "),
    )


def test_parse_date_requires_valid_hyphenated_dates(check):
    expected = date(2025, 3, 4)
    variants = [
        "2025-03-04",
        "2025-3-4",
        " 2025-03-04 ",
        "2025-03-04T23:59",
        "2025-03-04 junk",
    ]
    partial = {"2025": date(2025, 1, 1), "2025-3": date(2025, 3, 1)}
    invalid = unparseable_cases(
        "2025-02-29", "04/03/2025", "20250304", "25-03-04", "2025-03T1", "2025-03-"
    )
    invalid_years = unparseable_cases(
        "12025-03-04", "+2025-03-04", "0000-01-01", "+202-03-04", "2o25-03-04"
    )
    check(
        parsing.parse_date,
        dict.fromkeys(variants, expected) | partial | invalid | invalid_years,
    )


def test_parse_utc_time_applies_offset_and_defaults_to_utc(check):
    expected = datetime(2025, 9, 21, 23, 30)
    subsecond = {"2025-09-21T23:30:00.250000": expected.replace(microsecond=250_000)}
    variants = [
        "2025-09-21T23:30",
        "2025-09-21T23:30:00Z",
        "2025-09-22T01:30:00+02:00",
        "2025-09-22T01:30+0200",
    ]
    invalid = unparseable_cases("now", "2025-09-31T10:00:00", "10:00:00")
    check(
        parsing.parse_utc_time, dict.fromkeys(variants, expected) | subsecond | invalid
    )


def test_normalize_room_type_follows_keyword_precedence(check):
    cases = {
        "Entire home/apt": "Entire place",
        "Private entrance, ENTIRE flat": "Entire place",
        "PRIVATE room in hotel": "Private room",
        " Shared dorm": "Shared room",
        "aparthotel": "Hotel room",
        "Boat": "Boat",
        "ſhared": "ſhared",
        None: None,
    }
    check(normalize_room_type, cases)


def test_flags_are_never_null(check):
    check(flags.is_positive, {1: True, 0: False, -1: False, None: False}, "n int")
    ranges = {(5, 2): True, (2, 2): False, (None, 2): False, (5, None): False}
    check(flags.is_inverted_range, ranges, "low int, high int")


def test_transitions_require_two_non_null_values(check):
    cases = {(True, False): "LOST_X", (False, True): "GAINED_X"}
    fallbacks = dict.fromkeys(
        [(True, True), (None, True), (True, None)], "OTHER_CHANGE"
    )
    check(
        lambda a, b: flags.transition_label(a, b, "X"),
        cases | fallbacks,
        "a boolean, b boolean",
    )


def test_ratio_is_null_for_zero_denominator(check):
    check(ratio, {(1, 4): 0.25, (1, 0): None, (1, None): None}, "part int, whole int")


def test_date_key_and_parts(check):
    check(dates.date_key, {date(2026, 1, 4): 20260104, None: None}, "day date")
    check(dates.quarter_label, {date(2025, 9, 30): "2025-Q3", None: None}, "day date")
    cases = {
        date(2026, 1, 2): (2026, 1, 2, "Friday", False, 1),
        date(2026, 1, 4): (2026, 1, 4, "Sunday", True, 1),
        date(2025, 12, 27): (2025, 12, 27, "Saturday", True, 4),
    }
    check(lambda day: struct(*dates.date_parts(day).values()), cases, "day date")


def test_surrogate_keys_do_not_collide_for_similar_inputs(spark):
    natural_keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        ("a", ""),
        ("a", "-"),
        (None, "a"),
        ("A", ""),
    ]
    key_col = surrogate_key(col("x"), col("y"))
    keys_df = create_local_df(spark, natural_keys, "x string, y string").select(key_col)
    assert len({row[0] for row in keys_df.collect()} - {None}) == len(natural_keys)
