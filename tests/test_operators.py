"""Tests comparing operators with brute-force Python results, with and without skew splitting."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_same_rows, at, create_df, collect_rows
from tickloom.functions.times import HOUR, period_start
from tickloom.operators.asof import asof_join
from tickloom.operators.crowding import IS_SPLIT, SPLIT_ID, split_crowded
from tickloom.operators.hourly import HourlySeries
from tickloom.operators.interval import aggregate_in_range, interval_join
from tickloom.operators.moments import RollingMoments
from tickloom.operators.ordered import (
    OrderedGroups,
    ahead,
    following,
    overall,
    place,
    previous,
)
from tickloom.operators.quantiles import aggregate_with_quantiles
from tickloom.operators.series import SeriesWindow

LEFT_SCHEMA = "key string, time timestamp_ntz, size double"
RIGHT_SCHEMA = "key string, seen timestamp_ntz, value double"
JOIN_OPTIONS = {"by": ["key"], "left_time": "time", "right_time": "seen"}

points = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "b", None]),
        st.none() | st.integers(-12, 12).map(lambda n: at(minutes=15 * n)),
        st.sampled_from([None, 1.0, 2.0, 3.5]),
    ),
    min_size=15,
    max_size=40,
)
tolerances = st.sampled_from(
    [timedelta(minutes=minutes) for minutes in (1, 15, 30, 50)]
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def band(row, right, tolerance):
    key, time = row[:2]
    if key is None or time is None:
        return []
    candidates = (
        other[1:] for other in right if other[0] == key and other[1] is not None
    )
    return [
        (ts, value) for ts, value in candidates if timedelta(0) <= time - ts < tolerance
    ]


@few_examples
@given(points, points, tolerances | st.none())
def test_asof_join_picks_latest_match_and_breaks_ties_by_max_value(
    spark, left, right, tolerance
):
    def find_best_match(row):
        matches = band(row, right, tolerance or timedelta.max)
        return max(
            matches, key=lambda match: (match[0], match[1] or 0), default=(None, None)
        )

    inputs = create_df(spark, left, LEFT_SCHEMA), create_df(spark, right, RIGHT_SCHEMA)
    joined_df = asof_join(*inputs, **JOIN_OPTIONS, tolerance=tolerance, period=HOUR)
    assert_same_rows(joined_df, [row + find_best_match(row) for row in left])


@few_examples
@given(points, points, tolerances)
def test_interval_join_has_left_outer_semantics(spark, left, right, tolerance):
    inputs = create_df(spark, left, LEFT_SCHEMA), create_df(spark, right, RIGHT_SCHEMA)
    padding = [(None, None)]
    expected = [
        row + match for row in left for match in band(row, right, tolerance) or padding
    ]
    assert_same_rows(
        interval_join(*inputs, **JOIN_OPTIONS, tolerance=tolerance), expected
    )


@few_examples
@given(points, points, tolerances)
def test_range_aggregation_matches_brute_force(spark, left, right, tolerance):
    def aggregate_matches(row):
        matches = [
            match for match in band(row, right, tolerance) if match[1] is not None
        ]
        if not matches:
            return 0, None, None, None, None
        times, values = zip(*matches)
        return (
            len(matches),
            min(times),
            min(values),
            max(values),
            statistics.mean(values),
        )

    inputs = create_df(spark, left, LEFT_SCHEMA), create_df(spark, right, LEFT_SCHEMA)
    result = aggregate_in_range(
        *inputs, by=["key"], time="time", value="size", tolerance=tolerance
    )
    key_times = {row[:2] for row in left if None not in row[:2]}
    assert_same_rows(result, [row + aggregate_matches(row) for row in key_times])


@pytest.mark.parametrize("join", [asof_join, interval_join])
def test_joins_reject_column_name_collisions_and_zero_tolerance(spark, join):
    left = create_df(spark, [], LEFT_SCHEMA)
    right = create_df(spark, [], RIGHT_SCHEMA)
    with pytest.raises(ValueError, match="size"):
        join(left, right.withColumn("size", F.lit(1)), **JOIN_OPTIONS, tolerance=HOUR)
    with pytest.raises(ValueError, match="tolerance"):
        join(left, right, **JOIN_OPTIONS, tolerance=timedelta(0))


def make_skewed_rows(n_duplicates: int) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", "cold", None]
    rows = [
        (rng.choice(keys), at(rng.uniform(0, 4)), float(rng.randrange(9)))
        for _ in range(400)
    ]
    return rows + [("hot", at(2), 4.0)] * n_duplicates


@pytest.mark.parametrize("copies", [0, 200])
def test_skew_splits_are_bounded_in_size_and_ordered(spark, crowded, copies):
    rows = make_skewed_rows(copies)
    split_df = split_crowded(create_df(spark, rows, LEFT_SCHEMA), ["key"], ["time"])
    assert_same_rows(split_df.drop(SPLIT_ID, IS_SPLIT), rows)
    splits = collect_rows(
        split_df.groupBy("key", SPLIT_ID).agg(
            F.min("time"), F.max("time"), F.count("*")
        )
    )
    assert max(split[-1] for split in splits) < 35
    hot_key_splits = sorted(split[1:4] for split in splits if split[0] == "hot")
    assert all(
        earlier[2] <= later[1] for earlier, later in itertools.pairwise(hot_key_splits)
    )


def test_duplicate_rows_in_small_file_are_split_with_default_config(spark, tmp_path):
    duplicates = spark.range(3_000_000).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2021-11-21' AS time"
    )
    duplicates.write.parquet(str(tmp_path / "copies"))
    split_df = split_crowded(
        spark.read.parquet(str(tmp_path / "copies")), ["key"], ["time"]
    )
    sizes = [size for _, size in split_df.groupBy(SPLIT_ID).count().collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 1_000_000


def test_balanced_groups_are_not_split(spark, crowded):
    rows = [(str(n % 100), at(n), 1.0) for n in range(500)]
    assert split_crowded(create_df(spark, rows, LEFT_SCHEMA), ["key"], ["time"]) is None


@pytest.mark.parametrize("period", [None, HOUR])
@pytest.mark.parametrize("copies", [0, 200])
def test_window_aggregates_span_periods_and_splits(spark, crowded, period, copies):
    rows, expected = make_skewed_rows(copies), []
    for key in {row[0] for row in rows}:
        times, sizes = zip(*sorted(row[1:] for row in rows if row[0] == key))
        padded_times = [None, *times, None]
        expected += [
            (
                key,
                time,
                sizes[n],
                n + 1,
                padded_times[n],
                padded_times[n + 2],
                sum(sizes[n:]),
                sum(sizes),
            )
            for n, time in enumerate(times)
        ]
    time_bucket = period_start("time", period) if period else None
    groups = OrderedGroups(
        create_df(spark, rows, LEFT_SCHEMA),
        ["key"],
        ["time", "size"],
        spread_by=time_bucket,
    )
    totals = groups.with_totals(
        number=place(),
        before=previous("time"),
        after=following("time"),
        rest=ahead(F.sum, "size"),
        everything=overall(F.sum, "size"),
    )
    assert_same_rows(totals, expected)


def test_quantiles_are_exact_for_split_groups(spark, crowded):
    values = {
        "odd": [float(n * n) for n in range(301)],
        "even": [1.0] * 100 + [4.0] * 100,
    }
    rows = [(key, None, value) for key in values for value in [*values[key], None]]
    rows.append(("none", None, None))
    quantiles = {"median": 0.5, "eighth": 0.125}
    result = aggregate_with_quantiles(
        create_df(spark, rows, LEFT_SCHEMA), ["key"], "size", quantiles
    )
    expected = [("odd", 22500.0, 1406.5), ("even", 2.5, 1.0), ("none", None, None)]
    assert_same_rows(result, expected, tolerance=0)


def exact_stdev(values):
    non_null = [value for value in values if value is not None]
    if len(non_null) < 2:
        return None
    return statistics.stdev(non_null) if all(map(math.isfinite, non_null)) else NAN


@pytest.mark.parametrize("size", [1, 2, 7, 8, 11, 20, 53, 168])
def test_rolling_stdev_is_exact_for_any_window_length(spark, size):
    rng = random.Random(size)
    series = {
        "high and still": [1e9 + rng.randrange(3) / 100 for _ in range(220)],
        "flat after a spike": [1e12, NAN, *[None] * 9, *[0.1] * 200],
        "sparse": [rng.choice([None, None, rng.random()]) for _ in range(220)]
        + [INF, None, 1.0],
    }
    rows = [
        (key, at(n), value) for key in series for n, value in enumerate(series[key])
    ]
    moments = RollingMoments(
        create_df(spark, rows, LEFT_SCHEMA),
        SeriesWindow(["key"], ["time"]),
        ["size"],
        size,
    )
    expected = [
        (key, at(n), value, exact_stdev(series[key][max(0, n + 1 - size) : n + 1]))
        for key in series
        for n, value in enumerate(series[key])
    ]
    assert_same_rows(
        moments.with_columns({"stdev": moments.stdev("size")}), expected, 1e-12
    )


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_exponential_mean_matches_recurrence_across_blocks(spark, decay):
    rng = random.Random(5)
    values = [0.0 if 8000 < n < 8130 else rng.random() for n in range(17000)]
    means = itertools.accumulate(
        values, lambda mean, value: decay * mean + (1 - decay) * value
    )
    rows = [("a", at(n), value) for n, value in enumerate(values)]
    result = HourlySeries("key", time="time").with_exponential_mean(
        create_df(spark, rows, LEFT_SCHEMA), "mean", F.col("size"), decay
    )
    assert_same_rows(result, [(*row, mean) for row, mean in zip(rows, means)], 1e-11)
