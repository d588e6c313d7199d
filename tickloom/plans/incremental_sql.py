"""DuckDB reference queries for testing the tables written by the incremental Spark jobs."""

from tickloom.plans import adjustment_sql
from tickloom.plans.deviations_sql import rolling_stdev_sql

FX_INCREMENTAL_RUNS = f"""
SELECT timestamp::DATE AS price_date, * FROM ({adjustment_sql.FX_ADJUSTED_PRICES})
WHERE timestamp IS NOT NULL"""

ROLLING_STDEV_BACKFILL = f"""
SELECT snap_time::DATE AS snap_date, * EXCLUDE (seq_no) FROM ({rolling_stdev_sql()})
WHERE snap_time IS NOT NULL"""
