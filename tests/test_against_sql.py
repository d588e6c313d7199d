"""Check every query expressible in SQL against an independent DuckDB reference implementation."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from tickloom.catalog import find_queries

QUERIES = find_queries()

# One query for each usage pattern of windows whose partitions can be split into chunks.
CHUNKED_QUERIES = [
    "contiguity_audit",
    "daily_spread_stats",
    "fx_adjusted_prices",
    "fx_adjusted_snapshots",
    "rolling_stdev_hourly_grid",
    "rolling_stdev_report",
    "snapshot_validation",
    "spot_asof_join",
    "spot_band_stats",
    "spot_interpolated_rates",
    "spot_realized_volatility",
    "spot_rolling_stdev",
    "spot_time_weighted_rates",
    "tick_sequence",
    "ungated_deviations",
]


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, folder, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, folder), get_reference_sql(query), folder)


@pytest.mark.parametrize("name", CHUNKED_QUERIES)
def test_chunked_query_matches_reference_sql(spark, crowded, awkward_folder, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_folder), get_reference_sql(query), awkward_folder
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
