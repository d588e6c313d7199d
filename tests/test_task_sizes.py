"""Window operations must scale with more tasks, not larger ones, without changing the result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, settings
from tickloom.functions.times import DAY
from tickloom.operators.crowding import MIN_PART_ROWS, TASK_ROWS
from tickloom.operators.rolling import contiguous_rolling_stdev
from tickloom.plans.adjustment import match_quotes
from tickloom.plans.coverage import sweep_age_limits
from tickloom.plans.spot import interpolated_rates, quote_bands, compute_quote_stdevs
from tickloom.sources.tables import QUOTES_SCHEMA, TICKS_SCHEMA

SMALL_TASKS = {TASK_ROWS: 200, "spark.sql.shuffle.partitions": 2}


def feeds(spark, n_pairs: int, hours: int):
    rng = random.Random(7)
    pairs = [f"pair{n}" for n in range(n_pairs)]
    random_rows = [
        (at(rng.uniform(0, hours)), rng.choice(pairs), 1 + rng.random())
        for _ in range(8000)
    ]
    tick_rows = [
        (timestamp, "security", price, pair)
        for timestamp, pair, price in random_rows[:4000]
    ]
    return create_df(spark, tick_rows, TICKS_SCHEMA), create_df(
        spark, random_rows[4000:], QUOTES_SCHEMA
    )


def max_task_rows(df) -> int:
    # Collect every column, otherwise Spark would prune unused window expressions.
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def assert_runs_in_small_tasks(spark, job, n_shuffles: int | None = 1) -> None:
    expected = job().toArrow()
    with settings(spark, SMALL_TASKS):
        result_df = job()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert n_shuffles in (None, plan.count("Exchange"))
        assert max_task_rows(result_df) < 600
        assert_same_rows(result_df, expected)


def test_band_statistics_run_in_small_tasks(spark):
    ticks_df, quotes_df = feeds(spark, 20, 240)
    assert_runs_in_small_tasks(spark, lambda: quote_bands(ticks_df, quotes_df))


@pytest.mark.parametrize("sort", [False, True])
def test_contiguous_rolling_stdev_runs_in_small_tasks(spark, sort):
    ticks_df, _ = feeds(spark, 40, 480)
    series_args = ticks_df, ["ccy_pair"], "timestamp", ["price"]
    assert_runs_in_small_tasks(
        spark, lambda: contiguous_rolling_stdev(*series_args, 3, sort=sort)
    )


def test_quote_rolling_stdev_runs_in_small_tasks(spark):
    _, quotes_df = feeds(spark, 200, 24)
    assert_runs_in_small_tasks(
        spark, lambda: compute_quote_stdevs(quotes_df, 3), n_shuffles=None
    )


def test_interpolation_runs_in_small_tasks(spark):
    ticks_df, quotes_df = feeds(spark, 20, 240)
    assert_runs_in_small_tasks(spark, lambda: interpolated_rates(ticks_df, quotes_df))


def test_skewed_pair_with_large_max_age_runs_in_small_tasks(spark):
    ticks_df, quotes_df = feeds(spark, 1, 72)
    expected = sweep_age_limits(ticks_df, quotes_df).toArrow()
    with settings(spark, SMALL_TASKS | {MIN_PART_ROWS: 200}):
        assert max_task_rows(match_quotes(ticks_df, quotes_df, max_age=DAY)) < 600
        assert_same_rows(sweep_age_limits(ticks_df, quotes_df), expected)


def measure_last_shuffle_bytes(df) -> int:
    """Run the query and return the uncompressed bytes buffered by its last shuffle's writers."""
    df.collect()
    plan_node = df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    return plan_node.metrics().apply("dataSize").value()


@pytest.mark.parametrize("job", [interpolated_rates, quote_bands])
def test_splitting_skewed_pair_adds_little_shuffle_overhead(spark, job):
    ticks_df, quotes_df = feeds(spark, 1, 6)
    with settings(spark, SMALL_TASKS | {"spark.sql.adaptive.enabled": "false"}):
        unsplit_df = job(ticks_df, quotes_df)
        with settings(spark, {MIN_PART_ROWS: 200}):
            split_df = job(ticks_df, quotes_df)
        assert (
            1
            < measure_last_shuffle_bytes(split_df)
            / measure_last_shuffle_bytes(unsplit_df)
            < 1.5
        )
        assert_same_rows(split_df, unsplit_df)
