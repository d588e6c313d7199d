"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tests.support import assert_same_rows, at, create_df, collect_rows, run_sql
from tickloom.plans import estimates
from tickloom.plans.adjustment_sql import asof_quote_join_sql
from tickloom.plans.series_sql import RELATIVE_STDEVS, seconds_between_sql
from tickloom.sources.tables import TICKS_SCHEMA


def assert_is_quantile(estimate, values, quantile, rank_tolerance):
    values = np.array(values)
    assert np.mean(values <= estimate * (1 + 1e-6)) >= quantile - rank_tolerance
    assert np.mean(values < estimate * (1 - 1e-6)) <= quantile + rank_tolerance


def assert_heavy_hitters(result, securities):
    counts = Counter(securities)
    total = len(securities)
    reported = {security: estimate for security, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {
        security for security in counts if counts[security] >= 0.005 * total
    } <= set(reported)
    for security, estimate in reported.items():
        assert counts[security] >= 0.004 * total
        assert abs(estimate - counts[security]) <= 0.001 * total


def test_busiest_securities(spark, folder):
    ticks = run_sql(
        "SELECT security_id FROM price_ticks WHERE security_id IS NOT NULL", folder
    )
    result = collect_rows(estimates.approx_busiest_securities(spark, folder))
    assert_heavy_hitters(result, ticks["security_id"].to_pylist())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    securities = ["just enough"] * 1000 + ["too few"] * 799 + ["most"] * 60_000
    securities += [str(n) for n in range(200_000 - len(securities))]
    ticks = create_df(
        spark, [(security,) for security in securities], "security_id string"
    ).coalesce(2)
    assert_heavy_hitters(
        collect_rows(estimates.find_busiest_securities(ticks)), securities
    )


def test_distinct_activity(spark, folder):
    groups = defaultdict(list)
    for time, security, _, pair in collect_rows(run_sql("FROM price_ticks", folder)):
        if time is not None and pair is not None:
            day = time.date()
            for key in (
                ("pair_day", pair, day),
                ("pair", pair, None),
                ("day", None, day),
            ):
                groups[key].append((security, pair, time))
            groups["all", None, None].append((security, pair, time))
    result = collect_rows(estimates.approx_distinct_activity(spark, folder))
    assert Counter(row[:3] for row in result) == Counter(list(groups))
    for *key, n_ticks, n_securities, n_pair_timestamps in result:
        rows = groups[tuple(key)]
        assert n_ticks == len(rows)
        for estimate, exact in (
            (n_securities, len({row[0] for row in rows} - {None})),
            (n_pair_timestamps, len({row[1:] for row in rows})),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    rows = [(at(seconds=n), f"sec_{n % 9000}", 1.0, "AVOBEX") for n in range(30_000)]
    baseline = collect_rows(
        estimates.estimate_distinct_activity(
            create_df(spark, rows, TICKS_SCHEMA).coalesce(1)
        )
    )
    assert all(
        abs(row[4] / 9000 - 1) < 0.03 and abs(row[5] / 30_000 - 1) < 0.03
        for row in baseline
    )
    for n_partitions in (1, 5):
        duplicated_df = create_df(spark, rows[::-1] * 2, TICKS_SCHEMA).coalesce(
            n_partitions
        )
        result = estimates.estimate_distinct_activity(duplicated_df)
        assert_same_rows(result, [(*row[:3], 2 * row[3], *row[4:]) for row in baseline])


def test_quote_age_quantiles(spark, folder):
    sql = f"""SELECT ccy_pair, list({seconds_between_sql("timestamp", "quote_time")})
              FROM ({asof_quote_join_sql("FROM price_ticks", max_age="10000 YEAR")})
              WHERE quote_time IS NOT NULL GROUP BY ccy_pair"""
    ages = dict(collect_rows(run_sql(sql, folder)))
    result = collect_rows(estimates.approx_quote_age_quantiles(spark, folder))
    assert sorted(row[0] for row in result) == sorted(ages)
    for pair, n_ticks, *quantiles, max_age in result:
        assert (n_ticks, max_age) == (len(ages[pair]), max(ages[pair]))
        assert [0, *quantiles, max_age] == sorted([0, *quantiles, max_age])
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, ages[pair], quantile, 0.005)


def test_volatility_percentiles(spark, folder):
    sql = f"SELECT snap_time::DATE, list(relative_stdev) FROM ({RELATIVE_STDEVS}) GROUP BY ALL"
    values = dict(collect_rows(run_sql(sql, folder)))
    result = collect_rows(estimates.approx_volatility_percentiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(values[day])) for day in values
    )
    for day, _, *quantiles in result:
        for estimate, quantile in zip(quantiles, (0.05, 0.5, 0.95)):
            assert_is_quantile(estimate, values[day], quantile, 0.01)
