"""Tests for the general-purpose column helpers and run parameters."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from tallybook.functions import clock
from tallybook.functions.classify import bucketize, decode, flag, rules
from tallybook.functions.expressions import is_in, literal
from tallybook.functions.text import (
    contains_any,
    lowercase_connectors,
    title_case,
    trim_trailing,
)
from tallybook.params import (
    CONVERTED_CONVENTIONS,
    CUTOVER_RUN,
    REPORTING_ZONE,
    RunParams,
)
from tests.builders import make_df
from tests.support import assert_same_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each given value of column ``x``."""

    def run(expression: str, data_type: str, values: list) -> list:
        rows = (
            make_df(spark, {"n": "int", "x": data_type}, enumerate(values))
            .selectExpr("n", expression)
            .collect()
        )
        return [result for _, result in sorted(rows)]

    return run


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "a\nb",
        "",
        "é",
        None,
        -7,
        Decimal("3.33"),
        date(2024, 2, 29),
    ]
    values += [
        datetime(2025, 3, 9, 2, 30, 0, 5),
        timedelta(minutes=90),
        Decimal("1E-7"),
        "${spark.master}",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    ("listed", "kept"), [([1], [1]), ([None], [None]), ([2, None], [2, None]), ([], [])]
)
def test_is_in_treats_none_as_null(spark, listed, kept):
    df = make_df(spark, {"x": "int"}, [(1,), (2,), (None,)])
    assert_same_rows(df.filter(is_in("x", listed)), [(value,) for value in kept])


def test_bucket_boundaries_are_inclusive_and_exact(evaluate):
    bucket_expr = bucketize(
        "x", {0.3: "middle", 0.1: "low"}, above="high", missing="none"
    )
    values = [-1, 0.1, 0.100001, 0.3, 0.300001, None]
    assert evaluate(bucket_expr, "decimal(18,6)", values) == [
        "low",
        "low",
        "middle",
        "middle",
        "high",
        "none",
    ]


def test_rules_use_first_match_and_treat_null_as_false(evaluate):
    assert evaluate(
        rules({"x > 1": "a", "x > 0": "b"}, "c"), "int", [2, 1, 0, None]
    ) == ["a", "b", "c", "c"]
    assert evaluate(rules({}, "c"), "int", [1]) == ["c"]
    assert evaluate(flag("x > 0", "yes", "no"), "int", [1, 0, None]) == [
        "yes",
        "no",
        "no",
    ]


def test_decode_requires_exact_match(evaluate):
    expr = decode("x", {"Golf": ["golf", "golf-golf"]}, "Other")
    assert evaluate(expr, "string", ["golf-golf", "Golf", "golf ", None]) == [
        "Golf",
        "Other",
        "Other",
        "Other",
    ]


def test_title_case_splits_on_spaces_or_on_punctuation(evaluate):
    names = ["tip-a-TOP", "élan  o'hara", "", None]
    assert evaluate(title_case("x"), "string", names) == [
        "Tip-a-top",
        "Élan  O'hara",
        "",
        None,
    ]
    assert evaluate(title_case("x", after_punctuation=True), "string", names) == [
        "Tip-A-Top",
        "Élan  O'Hara",
        "",
        None,
    ]


def test_connectors_are_lowercased_left_to_right_without_overlap(evaluate):
    names = ["A At B V C", "At A", "A V V B"]
    assert evaluate(lowercase_connectors("x", ["at", "v"]), "string", names) == [
        "A at B v C",
        "At A",
        "A v V B",
    ]


def test_trim_trailing_and_contains_any(evaluate):
    assert evaluate(trim_trailing("x", "0"), "string", ["10", "1200", "101", "0"]) == [
        "1",
        "12",
        "101",
        "",
    ]
    names = ["NCAA Cup", "ncaa", "nba", None]
    assert evaluate(contains_any("x", ["ncaa"]), "string", names) == [
        True,
        True,
        False,
        None,
    ]
    assert evaluate(
        contains_any("x", ["ncaa"], ignore_case=False), "string", names
    ) == [False, True, False, None]


def test_local_periods_match_zoneinfo(spark):
    starts = [
        datetime(2025, 3, 9),
        datetime(2025, 11, 1),
        datetime(2024, 12, 31),
        datetime(1969, 12, 31),
    ]
    timestamps = [
        start + timedelta(minutes=30 * step, microseconds=-1)
        for start in starts
        for step in range(96)
    ]

    def build_expected_row(ts: datetime) -> tuple:
        local_ts = (
            ts.replace(tzinfo=timezone.utc)
            .astimezone(ZoneInfo(REPORTING_ZONE))
            .replace(tzinfo=None)
        )
        day = local_ts.date()
        micros_since_year_one = (local_ts - datetime.min) // clock.MICROSECOND
        return (
            ts,
            micros_since_year_one,
            day,
            day - timedelta(days=day.weekday()),
            datetime(day.year, day.month, 1),
        )

    day = clock.to_local_date("x", REPORTING_ZONE)
    actual = make_df(
        spark, {"x": "timestamp_ntz"}, [(ts,) for ts in [*timestamps, None]]
    ).selectExpr(
        "x",
        clock.to_local_micros("x", REPORTING_ZONE),
        day,
        clock.first_day(day, "week"),
        clock.period_start(day, "month"),
    )
    assert_same_rows(actual, [*map(build_expected_row, timestamps), (None,) * 5])


@pytest.mark.parametrize(
    ("start", "end", "boundaries", "elapsed"),
    [
        ("2025-06-01 10:00:59", "2025-06-01 10:01:01", 1, 0),
        ("2025-06-01 10:00:00", "2025-06-01 09:00:30", -60, -59),
        ("2025-03-09 06:30:00", "2025-03-09 07:30:00", 120, 60),
        ("2025-11-02 05:30:00", "2025-11-02 06:30:00", 0, 60),
    ],
)
def test_local_minute_boundaries_differ_from_elapsed_minutes(
    spark, start, end, boundaries, elapsed
):
    df = make_df(spark, {"a": "timestamp_ntz", "b": "timestamp_ntz"}, [(start, end)])
    minute_exprs = [
        clock.boundaries("a", "b", clock.MINUTE, REPORTING_ZONE),
        clock.elapsed("a", "b", clock.MINUTE),
    ]
    assert tuple(df.selectExpr(*minute_exprs).first()) == (boundaries, elapsed)


def test_lookback_windows_are_relative_to_run_date():
    assert CUTOVER_RUN.loaded_from == date(2025, 11, 1)
    assert CUTOVER_RUN.detail_from == date(2025, 10, 21)
    assert CUTOVER_RUN.recent_from == date(2024, 8, 1)
    assert RunParams(date(2024, 3, 31)).months_ago(13) == date(2023, 2, 28)


def test_run_params_round_trip_through_dict():
    params = RunParams(
        date(2025, 1, 31),
        lookback_days=5,
        run_type="Gameplay",
        conventions=CONVERTED_CONVENTIONS,
    )
    assert RunParams.from_dict(params.to_dict()) == params
