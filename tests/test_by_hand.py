"""Test queries on small synthetic inputs against hand-computed results, independent of any SQL."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.support import INF, NAN, assert_same_rows, at, collect_rows, write_tables
from tickloom.catalog import find_queries

QUERIES = find_queries()
TODAY, TOMORROW = at().date(), at(24).date()
NO_SPOT = "No spot rate in window"

# The sample standard deviation of 20 consecutive integers.
RAMP_STDEV = math.sqrt(35)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, expected, **tables):
        assert_same_rows(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), expected
        )

    return assert_query_result


def make_snapshots(security, values):
    """Build hourly snapshots starting at noon, skipping hours whose value is None."""
    hourly_mids = ((hour, mid) for hour, mid in enumerate(values) if mid is not None)
    return [(at(hour), security, None, float(mid), None) for hour, mid in hourly_mids]


def make_quotes(pair, log_returns):
    """Build hourly quotes starting at noon with the given log returns."""
    return [
        (at(hour), pair, rate)
        for hour, rate in enumerate(np.exp(np.cumsum([0, *log_returns])))
    ]


def make_rule_file(name, hour, *lines):
    return (
        name,
        at(hour),
        "\n".join(["ccy_pair,convert_price,conversion_factor", *lines]),
    )


def test_rule_audit_reports_first_failed_check(check):
    rules = [("a", True, 1.0), ("a", True, None), ("b", None, 1.0), ("b", None, 1.0)]
    rules += [("c", None, 0.0), ("d", True, INF), ("e", True, 1.0), ("f", True, 1.0)]
    check(
        "rule_audit",
        [
            ("A", 0, 0, 1, "no_rule"),
            ("a", 2, 0, 0, "conflicting"),
            ("b", 2, 0, 0, "repeated"),
            ("c", 1, 0, 0, "no_flag"),
            ("d", 1, 0, 0, "bad_factor"),
            ("e", 1, 0, 0, "unused"),
            ("f", 1, 2, 0, "no_quotes"),
            ("g", 1, 1, 0, "ok"),
        ],
        ccy_rules=[*rules, ("g", False, 0.0), (None, True, 1.0)],
        price_ticks=[(None, None, None, pair) for pair in "ffg"],
        spot_quotes=[(at(), "A", 1.0)],
    )


def test_latest_price_allows_null_and_breaks_ties_by_highest_value(check):
    ticks = [(at(0), "a", 9.0, "p"), (at(1), "a", None, None), (None, "a", 99.0, "p")]
    ticks += [(at(), "b", 1.0, "z"), (at(), "b", 2.0, "p"), (at(), "b", 2.0, "q")]
    expected = [("a", at(1), None, None), ("b", at(), 2.0, "q")]
    check("latest_price_per_security", expected, price_ticks=ticks)


def test_last_hourly_quote_uses_exclusive_upper_bound(check):
    quotes = [
        (at(0.1), "p", 9.0),
        (at(0.9), "p", 1.0),
        (at(0.9), "p", 2.0),
        (at(1), "p", None),
    ]
    expected = [("p", at(0), at(0.9), 2.0), ("p", at(1), at(1), None)]
    check("last_quote_of_each_hour", expected, spot_quotes=quotes)


def test_daily_high_joins_all_quotes_in_preceding_hour(check):
    high = ("p", TODAY, 7.0, at(1))
    check(
        "daily_highs_with_live_quotes",
        [(*high, at(0.2), 2.0), (*high, at(0.4), None), (*high, at(1), 4.0)]
        + [("p", TOMORROW, 1.0, at(24), None, None)],
        price_ticks=[
            (at(1), "s", 7.0, "p"),
            (at(2), "s", 6.0, "p"),
            (at(24), "s", 1.0, "p"),
        ],
        spot_quotes=[
            (at(h), "p", r) for h, r in ((0, 1.0), (0.2, 2.0), (0.4, None), (1, 4.0))
        ],
    )


def test_snapshots_sort_lexicographically_then_by_time_with_nulls_last(spark, tmp_path):
    keys = [
        (time, name)
        for name in ("sec_10", "sec_2", None)
        for time in (at(0), at(1), None)
    ]
    expected = [(*key, bid, 1.0, 1.0) for key in keys for bid in (1.0, 2.0, None)]
    folder = write_tables(tmp_path, price_snapshots=expected[1::2] + expected[::-2])
    assert collect_rows(QUERIES["sorted_snapshots"](spark, folder)) == expected


def test_duplicate_snapshot_can_mask_gap_or_break_contiguity(check):
    with_gap = make_snapshots("hides", [*[1] * 5, None, *[1] * 14]) + make_snapshots(
        "hides", [None, 1]
    )
    without_gap = make_snapshots("breaks", [1] * 20) + make_snapshots(
        "breaks", [None, 1]
    )
    expected = [("hides", 20, at(19), 68400.0, True, False)]
    expected += [("breaks", 21, at(19), 64800.0, False, True)]
    check("contiguity_audit", expected, price_snapshots=with_gap + without_gap)


def test_collisions_count_rows_securities_and_prices(check):
    ticks = [
        (at(), s, p, "p") for s, p in (("a", 1.0), ("a", 1.0), ("b", 3.0), (None, None))
    ]
    ticks += [
        (at(1), "a", 1.0, "p"),
        *[(at(2), None, None, "p"), (None, "a", 1.0, "p")] * 2,
    ]
    expected = [("p", at(), 4, 2, 2, 3.0, 1.0), ("p", at(2), 2, 0, 0, None, None)]
    check("price_collisions", expected, price_ticks=ticks)


def test_daily_profile_counts_nulls_and_duplicates(check):
    check(
        "feed_daily_profile",
        [
            ("price_ticks", TODAY, 4, 2, 2, 2, 1),
            ("spot_quotes", None, 1, 1, 0, 0, 0),
            ("price_snapshots", TOMORROW, 1, 1, 0, 1, 0),
        ],
        price_ticks=[
            (at(), "s", 1.0, "p"),
            (at(), "s", 1.0, "P"),
            *[(at(), "s", None, None)] * 2,
        ],
        spot_quotes=[(None, "p", 1.0)],
        price_snapshots=[(at(12), "s", 1.0, 1.0, INF)],
    )


def test_prices_use_point_in_time_rule_file(check):
    check(
        "fx_point_in_time_rules",
        [
            ("p", at(0), 100.0, None, 100.0, False, False, ""),
            ("p", at(1), 100.0, "b", 10.5, True, False, ""),
            ("p", at(2), 100.0, "b", None, False, True, NO_SPOT),
            ("p", at(90), 100.0, "d", 100.0, False, False, ""),
        ],
        price_ticks=[(at(hour), "s", 100.0, "p") for hour in (0, 1, 2, 90)],
        spot_quotes=[(at(1), "p", 0.5)],
        rule_files=[
            make_rule_file("a", 1, "p,true,2"),
            make_rule_file("b", 1, "p,true,4", "p,true,10", "p,true,bad"),
            make_rule_file("c", 2, "p,maybe,1"),
            make_rule_file("d", 3, "q,true,1"),
        ],
    )


def test_rule_change_impact_counts_changed_broken_and_fixed_prices(check):
    check(
        "fx_rule_change_impact",
        [("a", 1, 1, 0, 0, 9.0), ("b", 1, 1, 1, 0, None), ("c", 1, 1, 0, 1, None)]
        + [("d", 1, 0, 0, 0, 0.0)],
        price_ticks=[(at(), "s", 100.0, pair) for pair in "abcd"],
        spot_quotes=[(at(), "a", 1.0)],
        ccy_rules=[("a", True, 10.0), ("c", True, None)],
        rule_files=[
            make_rule_file("old", 0, "d,true,5"),
            make_rule_file("new", 1, "a,true,100", "b,true,1"),
        ],
    )


def test_attribution_decomposes_change_into_price_rule_and_rate(check):
    days = [TODAY + timedelta(n) for n in range(4)]
    prices = ((0, 90.0), (0, 100.0), (24, 200.0), (26, 7.0), (48, 7.0), (72, 300.0))
    check(
        "adjusted_price_attribution",
        [
            ("s", "p", days[1], days[0], 5.0, 11.0, 10.0, -18.0, 2.0),
            ("s", "p", days[3], days[1], 300.0, 5.0, 1.0, 294.0, 0.0),
        ],
        price_ticks=[(at(hour), "s", price, "p") for hour, price in prices],
        spot_quotes=[(at(0), "p", 1.0), (at(24), "p", 3.0)],
        rule_files=[
            make_rule_file("a", 0, "p,true,10"),
            make_rule_file("b", 20, "p,true,100"),
            make_rule_file("c", 70, "p,false,"),
        ],
    )


def test_daily_quality_counts_each_conversion_outcome(check):
    check(
        "fx_quality_by_day",
        [("p", TODAY, 3, 2, 0, 0, 1, 1, 1 / 3), ("q", None, 2, 0, 1, 1, 0, 0, 0.5)],
        price_ticks=[
            (at(0), "s", 1.0, "p"),
            (at(0), "s", 2.0, "p"),
            (at(0.5), "s", None, "p"),
        ]
        + [(at(1), "s", 1.0, "p"), (None, "s", 1.0, "q")],
        spot_quotes=[(at(), "p", 1.0)],
        ccy_rules=[("p", True, 1.0), ("q", True, None), ("q", False, None)],
    )


def test_outage_starts_one_hour_after_last_quote(check):
    check(
        "spot_outages",
        [("p", at(2), at(2.5), 1800.0, 3, 1), ("p", at(3.5), at(30), 95400.0, 0, 0)],
        spot_quotes=[(at(hour), "p", None) for hour in (0, 1, 2.5, 30)],
        price_ticks=[
            (at(h), s, 1.0, "p") for h, s in [(2, "a")] * 2 + [(2.2, None), (2.5, "b")]
        ],
    )


def test_staleness_sweep_counts_quote_ages_strictly_below_each_limit(check):
    matches_by_limit = {1: 1, 5: 1, 15: 2, 60: 2, 240: 3, 1440: 3}
    check(
        "staleness_limit_sweep",
        [("p", limit, 4, n, n / 4) for limit, n in matches_by_limit.items()],
        spot_quotes=[(at(0), "p", 1.0), (at(2), "p", None)],
        price_ticks=[(at(minutes=minute), "s", 1.0, "p") for minute in (0, 5, 60, 120)],
    )


def test_gap_recovery_requires_twenty_consecutive_hourly_snapshots(check):
    series = [1, None, None, 1, None, *[1] * 20, None, 1]
    expected = [("s", at(1), at(2), 2, at(24)), ("s", at(4), at(4), 1, at(24))]
    expected += [("s", at(25), at(25), 1, None)]
    check(
        "snapshot_gaps",
        expected,
        price_snapshots=[*make_snapshots("s", series), (at(1.5), "s", 1, 1, 1)],
    )


def test_frozen_run_requires_six_consecutive_hours(check):
    series = [*[1] * 5, *[2] * 6, None, *[2] * 21]
    expected = [("s", at(5), at(10), 6, 2.0, 0), ("s", at(12), at(32), 21, 2.0, 2)]
    check("frozen_snapshot_runs", expected, price_snapshots=make_snapshots("s", series))


def test_gaps_are_forward_filled_up_to_three_hours(check):
    expected = [
        ("s", at(hour), 0.0, hour in (1, 2, 3), None, None) for hour in range(19)
    ]
    # When k mids equal 20 and the rest are zero, the sum of squared deviations is 20 k (20 - k).
    expected += [
        ("s", at(18 + k), 20.0, k > 1, n_filled, math.sqrt(20 * k * (20 - k) / 19))
        for k, n_filled in ((1, 3), (2, 4), (3, 4), (4, 4))
    ]
    series = [0, None, None, None, *[0] * 15, 20, *[None] * 4, 5]
    expected.append(("s", at(24), 5.0, False, None, None))
    check(
        "rolling_stdev_gap_filled",
        expected,
        price_snapshots=make_snapshots("s", series),
    )


def test_multi_window_stdev_is_null_until_each_window_is_full(check):
    def make_expected_row(hour):
        stdevs = [
            math.sqrt(n * (n + 1) / 12) if hour + 1 >= n else None for n in (5, 20, 168)
        ]
        return "s", at(hour), *stdevs, stdevs[2] and math.sqrt(2.5 / 2366)

    expected = list(map(make_expected_row, range(168)))
    check(
        "rolling_stdev_multi_window",
        expected,
        price_snapshots=make_snapshots("s", range(168)),
    )


def test_adjusted_price_stdev_uses_hourly_closes(check):
    ticks = [(at(h + 0.5), "s", 10.0 * h, "p") for h in range(20)]
    check(
        "adjusted_price_rolling_stdev",
        [
            ("s", "p", at(h), h + 2.0, h == 19, RAMP_STDEV if h == 19 else None)
            for h in range(20)
        ],
        price_ticks=[*ticks, (at(3.1), "s", 999.0, "p"), (at(3.9), "s", NAN, "p")],
        spot_quotes=[(at(hour), "p", 2.0) for hour in range(20)],
        ccy_rules=[("p", True, 10.0)],
    )


def test_band_breach_is_measured_against_preceding_window(check):
    snapshots = make_snapshots("falls", [*range(20), -9]) + make_snapshots(
        "stays", [*range(20), 27]
    )
    expected = [("falls", at(20), -9.0, 9.5, RAMP_STDEV, -18.5 / RAMP_STDEV)]
    check(
        "mid_band_breaches",
        expected,
        price_snapshots=snapshots + make_snapshots("flat", [1] * 20 + [9]),
    )


def test_off_market_tick_is_measured_against_start_of_hour_snapshot(check):
    prices = (
        (19.9, 49.0),
        (19.9, 49.0),
        (19.5, 48.0),
        (18.9, 999.0),
        (20, 999.0),
        (19.1, INF),
    )
    check(
        "off_market_ticks",
        [("s", None, at(19.9), 49.0, at(19), 19.0, RAMP_STDEV, 30 / RAMP_STDEV)] * 2,
        price_snapshots=make_snapshots("s", range(20)),
        price_ticks=[(at(hour), "s", price, None) for hour, price in prices],
    )


def test_volatility_ranking_keeps_top_ten_and_breaks_ties_by_name(check):
    start_mids = {f"s{n:02}": max(n, 2) for n in range(1, 13)}
    check(
        "most_volatile_securities",
        [(at(19), n, f"s{n:02}", RAMP_STDEV / (max(n, 2) + 9.5)) for n in range(1, 11)],
        price_snapshots=[
            row
            for s, n in start_mids.items()
            for row in make_snapshots(s, range(n, n + 20))
        ],
    )


def test_hourly_bar_breaks_ties_with_lowest_open_and_highest_close(check):
    prices = (
        (0.1, 30.0),
        (0.1, 20.0),
        (0.2, 90.0),
        (0.3, 10.0),
        (0.4, 40.0),
        (0.4, 50.0),
    )
    check(
        "adjusted_hourly_bars",
        [
            ("s", "p", at(0), 6, 1, 3.0, 10.0, 2.0, 6.0),
            ("s", "p", at(1), 0, 1, *[None] * 4),
        ],
        price_ticks=[
            (at(h), "s", price, "p") for h, price in (*prices, (0.9, None), (1, 5.0))
        ],
        spot_quotes=[(at(), "p", 1.0)],
        ccy_rules=[("p", True, 10.0)],
    )


def test_snapshot_uses_pair_of_latest_tick_regardless_of_age(check):
    check(
        "fx_adjusted_snapshots",
        [
            ("s", at(-1), None, 10.0, 20.0, None, False, False, ""),
            ("s", at(0), "q", None, None, None, False, True, NO_SPOT),
            ("s", at(500), "q", 1.5, 2.5, None, True, False, ""),
        ],
        price_snapshots=[(at(hour), "s", 10.0, 20.0, None) for hour in (-1, 0, 500)],
        price_ticks=[
            (at(), "s", 1.0, "p"),
            (at(), "s", 1.0, "q"),
            (at(1), "s", 1.0, None),
        ],
        spot_quotes=[(at(500), "q", 0.5)],
        ccy_rules=[("q", True, 10.0)],
    )


def test_rates_are_interpolated_between_quotes_under_an_hour_away(check):
    expected = [
        ("p", at(-1), None, None, None, "none"),
        ("p", at(-0.5), None, at(0), 1.0, "after"),
        ("p", at(0), at(0), at(0.8), 1.0, "both"),
        ("p", at(0.2), at(0), at(0.8), 2.0, "both"),
        ("p", at(1), at(0.8), None, 5.0, "before"),
    ]
    check(
        "spot_interpolated_rates",
        expected,
        price_ticks=[(row[1], "s", 1.0, "p") for row in expected] * 2,
        spot_quotes=[
            (at(h), "p", r) for h, r in ((0, 1.0), (0.1, -1.0), (0.8, 5.0), (0.8, 4.0))
        ],
    )


def test_rates_are_weighted_by_duration(check):
    quotes = [
        (at(0.25), "p", 1.0),
        (at(0.25), "p", 2.0),
        (at(0.5), "p", 0.0),
        (at(0.75), "p", 5.0),
    ]
    expected = [("p", at(0), 2, 2700.0, 3.0), ("p", at(1), 0, 2700.0, 5.0)]
    check("spot_time_weighted_rates", expected, spot_quotes=quotes)


def test_realized_volatility_includes_returns_across_midnight_but_not_outages(check):
    log_rates = ((11.9, 0), (12.1, 3), (12.2, -1), (13.2, 9))
    quotes = [(at(hour), "p", math.exp(log_rate)) for hour, log_rate in log_rates]
    check(
        "spot_realized_volatility", [("p", TOMORROW, 2, 5.0, 4.0)], spot_quotes=quotes
    )


# Two return series with zero mean, equal variance and zero covariance.
SWINGS = np.tile([0.1, -0.1], 10)
SLOW_SWINGS = np.tile([0.1, 0.1, -0.1, -0.1], 5)
CORRELATED_TABLES = {
    "spot_quotes": make_quotes("p", SWINGS),
    "price_ticks": [
        (at(), security, 1.0, pair) for security in ("s", "flat") for pair in "qpzqp"
    ],
    "price_snapshots": make_snapshots("flat", [1] * 21)
    + make_snapshots(
        "s", np.exp(np.cumsum([0, *(3 * SWINGS + 4 * SLOW_SWINGS + 0.01)]))
    ),
}


def test_rolling_correlation_of_known_linear_combination(check):
    expected = [("s", at(20), "p", 0.6), ("flat", at(20), "p", None)]
    check("rolling_spot_correlation", expected, **CORRELATED_TABLES)


def test_sensitivity_fit_recovers_known_coefficients(check):
    check(
        "spot_sensitivity_fit", [("s", "p", 20, 3.0, 0.01, 0.36)], **CORRELATED_TABLES
    )


def test_pair_correlation_requires_twenty_common_hours_and_is_null_for_constant_rates(
    check,
):
    a, b = np.random.default_rng(1).normal(0, 0.01, (2, 20))
    expected = [("a", "b", 20, np.cov(a, b)[0, 1], np.corrcoef(a, b)[0, 1])]
    expected += [("a", "flat", 20, 0.0, None), ("b", "flat", 20, 0.0, None)]
    quotes = (
        make_quotes("a", [*a, 0.5])
        + make_quotes("b", b)
        + make_quotes("flat", [0] * 20)
    )
    quotes += make_quotes("short", a[:19])
    check("pair_return_correlations", expected, spot_quotes=quotes)


def test_cross_rate_check_prefers_direct_quote_over_inverse(check):
    quotes = [
        ("AAABBB", 2.0),
        ("BBBAAA", 9.0),
        ("BBBCCC", 3.0),
        ("AAACCC", 6.0),
        ("aaaccc", 1.0),
    ]
    check(
        "cross_rate_check",
        [
            (at(0), "AAA", "BBB", "CCC", 1.0, False),
            (at(1), "AAA", "BBB", "CCC", 1.5, True),
        ],
        spot_quotes=[(at(h), *quote) for h in (0, 0.5) for quote in quotes]
        + [(at(1), "CCCAAA", 0.25)],
    )


def test_flags_quote_shared_by_inconsistent_triangles(check):
    consistent_pairs = ["AAACCC", "AAADDD", "BBBCCC", "BBBDDD", "CCCDDD"]
    quotes = [(at(h), pair, 1.0) for h in (0, 5) for pair in consistent_pairs]
    quotes += [
        (at(-0.5), "BBBAAA", 2.0),
        (at(0.25), "BBBAAA", None),
        (at(5), "BBBAAA", 3.0),
    ]
    isolated_triangle = [
        (at(9), "AAABBB", 2.0),
        (at(9), "BBBCCC", 1.0),
        (at(9), "AAACCC", 1.0),
    ]
    suspect_quote = (at(0), "BBBAAA", at(-0.5), 2.0, 2, 2)
    check(
        "suspect_spot_quotes",
        [(*suspect_quote, "s", at(hour), 50.0, 7.0) for hour in (-0.5, 0.2)]
        + [(at(5), "BBBAAA", at(5), 3.0, 2, 2, None, None, None, None)],
        spot_quotes=quotes + isolated_triangle,
        price_ticks=[
            (at(hour), "s", 50.0, "BBBAAA") for hour in (-0.6, -0.5, 0.2, 0.3)
        ],
        ccy_rules=[("BBBAAA", True, 10.0)],
    )


def test_currency_routes_use_shortest_path_and_break_ties_by_name(check):
    quotes = [
        ("BEXAVO", 2.0),
        ("AVOCIR", 4.0),
        ("DORBEX", 3.0),
        ("DORCIR", 1.0),
        ("XXXYYY", 1.0),
    ]
    check(
        "currency_routes",
        [
            (TODAY, "AVO", ["AVO"], 0, 1.0),
            (TODAY, "BEX", ["BEX", "AVO"], 1, 2.0),
            (TODAY, "CIR", ["CIR", "AVO"], 1, 0.25),
            (TODAY, "DOR", ["DOR", "BEX", "AVO"], 2, 6.0),
            (TODAY, "XXX", None, None, None),
            (TODAY, "YYY", None, None, None),
        ],
        spot_quotes=[(at(1), *quote) for quote in quotes] + [(at(0), "BEXAVO", 9.0)],
    )


def test_detects_misspelt_pairs_in_feeds_and_rules(check):
    check(
        "misspelt_pairs",
        [
            ("ＡＶＯ/bex", "AVOBEX", "AVOBEX", "feed", False, 1, 0),
            ("BEXJUR", "bexjur", "BEXJUR", "rule", True, 2, 0),
            (" BEXJUR", "bexjur", "BEXJUR", "both", True, 0, 1),
        ],
        ccy_rules=[("AVOBEX", False, None), ("bexjur", True, 10.0)],
        price_ticks=[
            (at(), "s", 1.0, p)
            for p in ("AVOBEX", "ＡＶＯ/bex", "BEXJUR", "BEXJUR", "XY")
        ],
        spot_quotes=[(at(), " BEXJUR", 1.0)],
    )


def test_tick_is_flagged_as_misfiled_only_if_security_has_dominant_pair(check):
    pairs_by_security = {"s": ["AB"] * 8 + ["a/b", "CD"], "split": ["AB"] * 8 + ["CD"]}
    ticks = [
        (at(), security, 1.0, pair)
        for security, pairs in pairs_by_security.items()
        for pair in pairs
    ]
    check("misfiled_ticks", [("s", at(), 1.0, "CD", "AB", 0.9)], price_ticks=ticks)


def test_rounding_loss_is_not_attributed_to_factor_for_zero_price(check):
    check(
        "conversion_rounding_loss",
        [("huge", 1, 0, 1, 0.001, 0.004), ("fine", 2, 1, 0, 0.5, 0.003)],
        price_ticks=[
            (at(), "s", 1.0, "huge"),
            (at(), "s", 0.0, "fine"),
            (at(), "s", 1.0, "fine"),
        ],
        spot_quotes=[(at(), "huge", 1.003), (at(), "fine", 1.003)],
        ccy_rules=[("huge", True, 1000.0), ("fine", True, 1.0)],
    )


def test_revision_wait_time_is_measured_from_end_of_revised_day(check):
    received_by_wait = {1: 2, 6: 3, 24: 3, 48: 3, 72: 3}
    revisions = [(at(), "p", 1.0, at(hour)) for hour in (1, 13, 13.001, 84.001)]
    check(
        "revision_wait_times",
        [("spot_revisions", wait, 4, n, n / 4) for wait, n in received_by_wait.items()],
        spot_revisions=[*revisions, (at(), "p", 1.0, None)],
    )
