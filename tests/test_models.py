"""Tests for fitted models against brute-force results, held-out data or synthetic ground truth."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, at, create_df, collect_rows, run_sql
from tickloom.functions.times import HOUR
from tickloom.models import bad_ticks, clipping, clusters, forecast, garch, regimes
from tickloom.plans.currencies import implied_currency_values
from tickloom.plans.series_sql import (
    POSITIVE_MIDS,
    RATES_BY_HOUR,
    RETURNS,
    hourly_window_sql,
    stdev_sql,
)
from tickloom.sources.tables import (
    QUOTES_SCHEMA,
    SNAPSHOTS_SCHEMA,
    TICKS_SCHEMA,
    read_table,
)


def returns_by_security(folder) -> dict[str, list[float]]:
    sql = f"SELECT security_id, list(log_return ORDER BY snap_time) FROM ({RETURNS}) GROUP BY ALL"
    return dict(collect_rows(run_sql(sql, folder)))


def create_snapshots_df(spark, **mids):
    rows = [
        (at(n), name, mid, mid, mid)
        for name in mids
        for n, mid in enumerate(mids[name])
    ]
    return create_df(spark, rows, SNAPSHOTS_SCHEMA)


def walk(returns) -> np.ndarray:
    return 50 * np.exp(np.cumsum(returns))


def test_sigma_clipping_matches_brute_force(spark, folder):
    expected = []
    for security, returns in returns_by_security(folder).items():
        if len(returns) >= 20:
            steps = [returns]
            while len(steps) == 1 or steps[-1] != steps[-2]:
                mean, stdev = statistics.mean(steps[-1]), statistics.stdev(steps[-1])
                steps.append(
                    [value for value in steps[-1] if abs(value - mean) <= 3 * stdev]
                )
            raw_stats = len(returns), statistics.stdev(returns)
            expected.append(
                (security, *raw_stats, len(steps[-1]), stdev, len(steps) - 2)
            )
    assert_same_rows(clipping.sigma_clipped_volatility(spark, folder), expected)


def test_clipped_volatility_is_zero_for_constant_series_with_one_spike(spark):
    snapshots = create_snapshots_df(spark, flat=[5.0] * 30 + [50.0] + [5.0] * 30)
    assert [row[3:] for row in collect_rows(clipping.clip_volatility(snapshots))] == [
        (58, 0.0, 1)
    ]


def garch_by_recurrence(returns, alpha, beta):
    base_variance = statistics.fmean(value**2 for value in returns)
    variance, log_likelihood = base_variance, 0.0
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * math.pi * variance) + value**2 / variance) / 2
        )
        variance = (
            (1 - alpha - beta) * base_variance + alpha * value**2 + beta * variance
        )
    return base_variance, log_likelihood, np.sqrt(variance)


def test_garch_likelihood_matches_or_exceeds_grid_search(spark, folder):
    series = {
        k: v for k, v in returns_by_security(folder).items() if len(v) >= 100 and any(v)
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = collect_rows(garch.garch_volatility_fit(spark, folder))
    assert sorted(fit[:2] for fit in fits) == sorted(
        (k, len(v)) for k, v in series.items()
    )
    for (
        security,
        _,
        base_variance,
        alpha,
        beta,
        log_likelihood,
        next_volatility,
    ) in fits:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        expected = garch_by_recurrence(series[security], alpha, beta)
        assert (base_variance, log_likelihood, next_volatility) == pytest.approx(
            expected, rel=1e-9, abs=0
        )
        assert (
            log_likelihood
            >= garch_by_recurrence(series[security], *grid)[1].max() - 1e-6
        )


def test_garch_finds_optimum_between_coarse_grid_points(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(1).normal(size=8000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.05e-4 + 0.125 * returns[-1] ** 2 + 0.825 * variance
    (fit,) = garch.fit_garch(
        create_snapshots_df(spark, planted=walk(returns), flat=[1.0] * 200)
    ).collect()
    fine_grid = (
        np.array(list(itertools.product(range(100, 150), range(775, 850)))).T / 1000
    )
    likelihoods = garch_by_recurrence(returns[1:], *fine_grid)[1]
    assert [fit.alpha, fit.beta] == pytest.approx(
        fine_grid[:, likelihoods.argmax()], abs=0.002
    )
    assert fit.log_likelihood == pytest.approx(likelihoods.max(), abs=0.01)


def test_implied_value_residuals_sum_to_zero_per_currency(spark, folder):
    sql = f"""SELECT rate_hour, ccy_pair[:3] AS base, ccy_pair[4:] AS counter, rate
              FROM ({RATES_BY_HOUR}) WHERE ccy_pair SIMILAR TO '[A-Z]{{6}}' AND base <> counter"""
    result = {
        row[:2]: row[2:] for row in collect_rows(implied_currency_values(spark, folder))
    }
    residuals, components = defaultdict(list), {}
    for hour, base, counter, rate in collect_rows(run_sql(sql, folder)):
        residual = math.log(result[hour, base][1] / result[hour, counter][1] / rate)
        residuals[hour, base].append(residual)
        residuals[hour, counter].append(-residual)
        component = components.get((hour, base), {base}) | components.get(
            (hour, counter), {counter}
        )
        components |= {(hour, currency): component for currency in component}
    assert set(result) == set(residuals)
    for key, (anchor, _, n_pairs) in result.items():
        assert (anchor, n_pairs) == (min(components[key]), len(residuals[key]))
        assert result[key[0], anchor][1] == 1
        assert sum(residuals[key]) == pytest.approx(0, abs=1e-11)


def test_forecast_covers_all_held_out_windows_with_correct_actuals(spark, folder):
    sql = f"""
    WITH whole AS (
        SELECT security_id, snap_time, {stdev_sql("mid", "w")} AS stdev FROM ({POSITIVE_MIDS})
        WINDOW w AS {hourly_window_sql(20)} QUALIFY count(*) OVER w = 20
    )
    SELECT a.*, b.stdev AS later FROM whole a LEFT JOIN whole b
      ON a.security_id = b.security_id AND b.snap_time = a.snap_time + INTERVAL 20 HOUR
    WHERE a.snap_time >= '2021-11-24' AND a.stdev > 0"""
    result = forecast.volatility_forecast(spark, folder).toArrow()
    assert_same_rows(result.drop_columns("predicted_stdev"), run_sql(sql, folder))
    assert all(0 < value < math.inf for value in result["predicted_stdev"].to_pylist())


def test_forecast_beats_naive_baseline_on_held_out_days(spark, sample_folder):
    result = forecast.volatility_forecast(spark, sample_folder).filter(
        "actual_stdev > 0"
    )
    n_rows, model_error, naive_error = result.selectExpr(
        "count(*)",
        "avg(abs(ln(predicted_stdev / actual_stdev)))",
        "avg(abs(ln(current_stdev / actual_stdev)))",
    ).first()
    assert n_rows >= 1000
    assert model_error <= 0.9 * naive_error


def test_forecast_has_no_lookahead_bias(spark, awkward_folder):
    snapshots = read_table(spark, awkward_folder, "price_snapshots")
    cutoff_filter = "snap_time <= TIMESTAMP_NTZ '2021-11-24 06:00:00'"
    expected = collect_rows(
        forecast.backtest_forecast(snapshots.filter(cutoff_filter)).drop("actual_stdev")
    )
    assert expected
    assert_same_rows(
        forecast.backtest_forecast(snapshots)
        .filter(cutoff_filter)
        .drop("actual_stdev"),
        expected,
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def test_clustering_uses_exact_medians_and_converges(spark, folder):
    sql = f"""
    FROM (SELECT security_id, median(abs(log_return)) AS move FROM ({RETURNS}) GROUP BY ALL)
    JOIN (
        SELECT security_id, median((ask - bid) / mid) AS spread FROM price_snapshots
        WHERE isfinite(bid) AND isfinite(mid) AND isfinite(ask) AND mid > 0 GROUP BY ALL
    ) USING (security_id) WHERE move > 0 AND spread > 0"""
    result = collect_rows(clusters.security_clusters(spark, folder))
    assert_same_rows([row[:3] for row in result], run_sql(sql, folder))
    points = np.log([row[1:3] for row in result])
    labels = np.array([row[3] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(2).normal(size=(8, 2)),
        np.array(
            [(0, 0), (0, 1e-5), (0, 1.1e-5), (0, 3e-5), (9, 0), (9, 1e-6), (0, 9)]
        ),
        np.array([(0, 0), (0, 0), (1, 1)]),
    ],
    ids=["scattered", "three tight groups", "two distinct points"],
)
def test_clustering_error_is_near_brute_force_optimum(spark, points):
    rows = [(str(n), *np.exp(point).tolist()) for n, point in enumerate(points)]
    features = create_df(
        spark, rows, "security_id string, typical_move double, typical_spread double"
    )
    labels = np.array(
        [row[3] for row in sorted(collect_rows(clusters.cluster_securities(features)))]
    )
    assignments = itertools.product(range(4), repeat=len(points) - 1)
    min_error = min(
        squared_error(points, np.array([0, *assignment])) for assignment in assignments
    )
    assert len(set(labels)) == min(4, len(np.unique(points, axis=0)))
    assert squared_error(points, labels) <= 1.05 * min_error


def test_every_tick_is_scored(spark, folder):
    scored = bad_ticks.bad_tick_scores(spark, folder).toArrow()
    ticks = run_sql("FROM price_ticks", folder)
    assert_same_rows(scored.select(ticks.column_names), ticks)
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_flags_injected_bad_ticks_but_not_spot_rate_jump(spark):
    rng = np.random.default_rng(4)
    spot_returns = rng.normal(0, 0.002, 300)
    spot_returns[200] = 0.08
    mids = {
        "follower": walk(spot_returns + rng.normal(0, 0.0003, 300)),
        "negative": -walk(rng.normal(0, 0.002, 300)),
        "without snapshots": walk(rng.normal(0, 0.002, 300)),
    }
    quotes = [(at(n), "AVOBEX", rate) for n, rate in enumerate(walk(spot_returns))]
    valid_ticks = [
        (
            at(n, minutes=minute),
            name,
            prices[n + (minute > 30)] * rng.normal(1, 0.0005),
            "AVOBEX",
        )
        for name, prices in mids.items()
        for n in range(299)
        for minute in rng.choice(
            [5, 15, 25, 45, 55], rng.integers(1, 6), replace=False
        ).tolist()
    ]
    valid_ticks.append(
        (at(199, minutes=50), "follower", mids["follower"][200], "AVOBEX")
    )
    outliers = [
        (at(n, minutes=1), name, prices[n] * error_factor, "AVOBEX")
        for name, prices in mids.items()
        for n, error_factor in {
            0: 10,
            40: 0.1,
            80: 0,
            120: 1.2,
            160: -1,
            240: NAN,
        }.items()
    ]
    mids["follower"][100] *= 10
    del mids["without snapshots"]
    scored_df = bad_ticks.score_ticks(
        create_df(spark, valid_ticks + outliers, TICKS_SCHEMA),
        create_snapshots_df(spark, **mids),
        create_df(spark, quotes, QUOTES_SCHEMA),
    )
    flagged_df = scored_df.filter("is_suspect").select(
        "timestamp", "security_id", "price", "ccy_pair"
    )
    assert_same_rows(flagged_df, outliers)


def test_regimes_alternate_and_do_not_overlap(spark, folder):
    periods = sorted(collect_rows(regimes.volatility_regimes(spark, folder)))
    assert periods
    for _, group in itertools.groupby(periods, key=lambda period: period[0]):
        security_periods = list(group)
        assert [period[4] for period in security_periods] == [False] + [True] * (
            len(security_periods) - 1
        )
        assert all(
            a[1] <= a[2] < b[1] and a[3] != b[3]
            for a, b in itertools.pairwise(security_periods)
        )


def test_stressed_regime_predicts_larger_next_hour_moves(spark, sample_folder):
    periods = collect_rows(regimes.volatility_regimes(spark, sample_folder))
    lagged_regimes = {
        (security, start + (n + 1) * HOUR): regime
        for security, start, end, regime, *_ in periods
        for n in range((end - start) // HOUR + 1)
    }
    sql = f"""SELECT security_id, snap_time,
                     percent_rank() OVER (PARTITION BY security_id ORDER BY abs(log_return))
              FROM ({RETURNS})"""
    ranks = defaultdict(list)
    for *key, rank in collect_rows(run_sql(sql, sample_folder)):
        ranks[lagged_regimes.get(tuple(key))].append(rank)
    assert 0.1 < len(ranks["stressed"]) / len(ranks["calm"]) < 2
    assert statistics.fmean(ranks["stressed"]) > statistics.fmean(ranks["calm"]) + 0.05


def test_detects_injected_stress_period_and_ignores_price_outlier(spark):
    rng = np.random.default_rng(6)
    hours = np.arange(600)
    is_stressed = (300 <= hours) & (hours < 420)
    mids = {
        f"s{n}": walk(rng.normal(0, np.where(is_stressed, 5, 1) * n / 4000))
        for n in range(1, 13)
    }
    for prices in mids.values():
        prices[100] *= 10
    levels = regimes.compute_stress_levels(create_snapshots_df(spark, **mids))
    periods = collect_rows(
        regimes.detect_regime_periods(levels, regimes.fit_regimes(levels))
    )

    def get_stressed_fraction(hour: int) -> float:
        flags = [
            period[3] == "stressed"
            for period in periods
            if period[1] <= at(hour) <= period[2]
        ]
        assert len(flags) == len(mids)
        return statistics.fmean(flags)

    assert statistics.fmean(map(get_stressed_fraction, range(320, 420))) > 0.95
    assert (
        statistics.fmean(
            map(get_stressed_fraction, [*range(20, 300), *range(450, 600)])
        )
        < 0.03
    )
    assert get_stressed_fraction(110) < 0.1


def test_detects_stress_period_spanning_two_thirds_of_history(spark):
    rng = np.random.default_rng(7)
    calm_mids = {f"s{n}": walk(rng.normal(0, 0.001, 600)) for n in range(4)}
    volatile_mids = walk(rng.normal(0, np.where(np.arange(600) < 200, 0.001, 0.005)))
    levels = regimes.compute_stress_levels(
        create_snapshots_df(spark, stormy=volatile_mids, **calm_mids)
    )
    periods = sorted(
        collect_rows(regimes.detect_regime_periods(levels, regimes.fit_regimes(levels)))
    )
    assert [period[3] for period in periods] == ["calm"] * 5 + ["stressed"]
    assert at(200) <= periods[-1][1] <= at(215) and periods[-1][2] == at(599)


@pytest.mark.parametrize(
    ("stresses", "expected"),
    [([0, 0, 9, 9], ["calm", "stressed"]), ([0, 0, 0, 0], ["calm"])],
)
def test_two_distinct_stress_levels_yield_two_regimes(spark, stresses, expected):
    rows = [("s", at(hour), 1.0, float(stress)) for hour, stress in enumerate(stresses)]
    schema = (
        "security_id string, snap_time timestamp_ntz, volatility double, stress double"
    )
    levels = create_df(spark, rows, schema)
    periods = sorted(
        collect_rows(regimes.detect_regime_periods(levels, regimes.fit_regimes(levels)))
    )
    assert [period[3] for period in periods] == expected
