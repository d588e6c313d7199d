"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tests.support import at, create_df, settings
from tickloom.catalog import find_queries
from tickloom.plans import deviations
from tickloom.plans.adjustment import INPUT_TABLES, adjust_prices
from tickloom.plans.deviations import build_stdev_report
from tickloom.plans.spot import quote_bands
from tickloom.plans.volatility import rank_most_volatile
from tickloom.sources.tables import (
    SNAPSHOTS_SCHEMA,
    read_table,
    read_tables,
    get_table_path,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
        )
        return plan

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange \w+partitioning\((.*)", plan)


def test_adjustment_shuffles_once_by_pair_and_time(spark, sample_folder, plan_of):
    plan = plan_of(adjust_prices(*read_tables(spark, sample_folder, *INPUT_TABLES)))
    (shuffle_keys,) = find_shuffles(plan)
    assert "ccy_pair" in shuffle_keys and "_cell" in shuffle_keys
    assert "security_id" not in plan


def test_rules_are_broadcast_only_below_threshold(spark, sample_folder, plan_of):
    inputs = read_tables(spark, sample_folder, *INPUT_TABLES)
    assert "BroadcastHashJoin" in plan_of(adjust_prices(*inputs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10}):
        assert "Broadcast" not in plan_of(adjust_prices(*inputs))


def test_report_pushes_down_filters_and_shuffles_once(spark, sample_folder, plan_of):
    plan = plan_of(
        build_stdev_report(read_table(spark, sample_folder, "price_snapshots"))
    )
    (shuffle_keys,) = find_shuffles(plan)
    assert "security_id" in shuffle_keys and "_cell" in shuffle_keys
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(snap_time,2021-11-19T05:00", plan
    )


def test_quote_bands_shuffle_once_without_join(spark, sample_folder, plan_of):
    plan = plan_of(
        quote_bands(*read_tables(spark, sample_folder, "price_ticks", "spot_quotes"))
    )
    assert len(find_shuffles(plan)) == 1 and "Join" not in plan


def test_hourly_ranking_applies_group_limit_before_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(
        rank_most_volatile(read_table(spark, sample_folder, "price_snapshots"))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_correlation_matrix_uses_native_aggregates(spark, sample_folder, plan_of):
    plan = plan_of(find_queries()["pair_return_correlations"](spark, sample_folder))
    assert "partial_covar_samp" in plan and "collect_list" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "rolling_stdev_report",
        "rolling_stdev_custom_range",
        "rolling_stdev_hourly_grid",
        "report_history",
        "reported_snapshots",
    ],
)
def test_date_range_query_prunes_partitions(spark, tmp_path, plan_of, name):
    df = create_df(
        spark, [(at(hour), "s", 1.0, 1.0, 1.0) for hour in (0, 2400)], SNAPSHOTS_SCHEMA
    )
    dated_df = df.selectExpr("*", "date(snap_time) AS snap_date")
    dated_df.write.parquet(
        get_table_path(str(tmp_path), "price_snapshots"), partitionBy="snap_date"
    )
    for file in tmp_path.glob("*/snap_date=2022-*/*.parquet"):
        file.write_text(
            "damaged on purpose for the test, so that opening it would fail"
        )
    with mock.patch.object(
        deviations, "write_csv", wraps=deviations.write_csv
    ) as write_spy:
        result = find_queries()[name](spark, str(tmp_path))
    assert not result.isEmpty()
    plan = plan_of(write_spy.call_args.args[0] if write_spy.called else result)
    assert re.search(r"PartitionFilters: \[[^]]*snap_date", plan)
