"""DuckDB reference queries used in tests to verify the final output of the result streams."""

from tickloom.plans import adjustment_sql
from tickloom.plans.deviations_sql import rolling_stdev_sql

STREAM_FX_ADJUSTED_PRICES = f"""
SELECT * FROM ({adjustment_sql.FX_ADJUSTED_PRICES})
WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL"""

STREAM_ROLLING_STDEV = f"""
SELECT * EXCLUDE (seq_no) FROM ({rolling_stdev_sql()})
WHERE security_id IS NOT NULL AND snap_time IS NOT NULL"""
