"""Tests for the rolling standard deviation report, with a hand-calculated case for each rule."""

from __future__ import annotations

import math

import pytest

from tests.support import INF, NAN, assert_same_rows, at, create_df, collect_rows
from tickloom.plans.deviations import build_stdev_grid, build_stdev_report
from tickloom.sources.tables import SNAPSHOTS_SCHEMA

# Input (hour, bid) points and the last row's expected (is_contiguous, stdev) for window=3.
CASES = {
    "three hours": ([(0, 1), (1, 2), (2, 4)], (True, math.sqrt(7 / 3))),
    "too short": ([(1, 2), (2, 4)], (False, None)),
    "after a gap": ([(0, 1), (1, 2), (2, 4), (4, 8)], (False, None)),
    "a repeat hides a gap": ([(0, 1), (0, 2), (2, 4)], (True, math.sqrt(7 / 3))),
    "an off-hour row hides a gap": (
        [(0, 1), (0.5, 2), (2, 4)],
        (True, math.sqrt(7 / 3)),
    ),
    "a repeat breaks a full run": ([(0, 1), (1, 2), (1, 2), (2, 4)], (False, None)),
    "a microsecond too long": ([(0, 1), (1, 2), (2 + 1e-6 / 3600, 4)], (False, None)),
    "a null is skipped": ([(0, 1), (1, None), (2, 4)], (True, math.sqrt(4.5))),
    "the last value is null": ([(0, 1), (1, 4), (2, None)], (True, math.sqrt(4.5))),
    "one value": ([(0, None), (1, None), (2, INF)], (True, None)),
    "an infinite value": ([(0, INF), (1, 2), (2, 4)], (True, NAN)),
    "a NaN has left the window": (
        [(0, NAN), (1, 0.1), (2, 0.1), (3, 0.1)],
        (True, 0.0),
    ),
}


def snapshots(spark, **series):
    rows = [
        (at(hour), name, bid, bid, bid) for name in series for hour, bid in series[name]
    ]
    return create_df(spark, rows, SNAPSHOTS_SCHEMA)


@pytest.fixture(scope="module")
def last_rows(spark):
    df = snapshots(spark, **{name: points for name, (points, _) in CASES.items()})
    return {row[0]: row[2:4] for row in collect_rows(build_stdev_report(df, window=3))}


@pytest.mark.parametrize("case", CASES)
def test_three_row_window(last_rows, case):
    assert_same_rows([last_rows[case]], [CASES[case][1]], tolerance=1e-14)


def test_default_window_requires_twenty_contiguous_hours(spark):
    complete = [(hour, 100 + hour) for hour in range(30)]
    with_gap = complete[:15] + complete[16:]
    report = collect_rows(
        build_stdev_report(snapshots(spark, whole=complete, broken=with_gap))
    )
    null_stats = (False, None, None, None)
    full_stats = (True, *[math.sqrt(35)] * 3)
    assert [row[2:] for row in report] == [null_stats] * 29 + [null_stats] * 19 + [
        full_stats
    ] * 11


@pytest.mark.parametrize(("lookback_days", "is_contiguous"), [(7, True), (0, False)])
def test_history_is_limited_to_lookback(spark, lookback_days, is_contiguous):
    df = snapshots(spark, a=[(0, 1), (1, 2), (2, 4), (3, 8)])
    report = build_stdev_report(df, at(2), at(2), lookback_days, window=3)
    assert [row[1:3] for row in collect_rows(report)] == [(at(2), is_contiguous)]


def test_single_row_window_is_contiguous_with_null_stdev(spark):
    report = build_stdev_report(snapshots(spark, a=[(0, 1), (0, 1), (5, 2)]), window=1)
    assert [row[2:] for row in collect_rows(report)] == [(True, None, None, None)] * 3


@pytest.mark.parametrize(
    "options",
    [
        {"window": 0},
        {"lookback_days": -1},
        {"start": "20/11/2021"},
        {"end": "2021-11-19"},
    ],
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        build_stdev_report(snapshots(spark), **options)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_report_is_sorted_lexicographically_with_nulls_last(spark, request, is_crowded):
    if is_crowded:
        request.getfixturevalue("crowded")
    names = ["sec_10", "sec_2", None]
    keys = [(name, at(hour)) for name in names for hour in range(-150, 150)]
    df = create_df(
        spark,
        [(time, name, 1.0, 1.0, 1.0) for name, time in reversed(keys)],
        SNAPSHOTS_SCHEMA,
    )
    assert [
        row[:2] for row in collect_rows(build_stdev_report(df, at(-200), at(200)))
    ] == keys


def test_hourly_grid_forward_fills_latest_complete_window(spark):
    df = snapshots(spark, a=[(0, 1), (1, 3), (3, 0), (4, 0)], never=[(0, 1)])
    grid = build_stdev_grid(df, at(-0.5), at(4.5), window=2).drop(
        "mid_stdev", "ask_stdev"
    )
    expected = [("never", at(hour), None, False, None) for hour in range(5)]
    expected += [("a", at(hour), at(1), hour == 1, math.sqrt(2)) for hour in (1, 2, 3)]
    expected += [("a", at(0), None, False, None), ("a", at(4), at(4), True, 0.0)]
    assert_same_rows(grid, expected)
