"""DuckDB reference queries for the adjusted price reports, used to test the Spark jobs."""

from tickloom.plans import adjustment_sql
from tickloom.plans.series_sql import hourly_window_sql, stdev_sql

FX_QUALITY_BY_DAY = f"""
SELECT ccy_pair, timestamp::DATE AS price_date, count(*) AS n_rows,
       count(*) FILTER (conversion_applied) AS n_converted,
       count(*) FILTER (NOT (conversion_applied OR insufficient_data)) AS n_unconverted,
       count(*) FILTER (error_message = 'No conversion factor') AS n_no_factor,
       count(*) FILTER (error_message = 'No spot rate in window') AS n_no_spot,
       count(*) FILTER (isfinite(new_price) IS NOT TRUE AND NOT insufficient_data)
           AS n_unflagged_bad,
       avg(insufficient_data::INT) AS insufficient_share
FROM ({adjustment_sql.FX_ADJUSTED_PRICES}) GROUP BY ccy_pair, price_date"""

_HOURLY_TICKS = f"""
SELECT *, date_trunc('hour', timestamp) AS hour_start, isfinite(new_price) IS TRUE AS is_priced
FROM ({adjustment_sql.FX_ADJUSTED_TICKS})
WHERE security_id IS NOT NULL AND ccy_pair IS NOT NULL AND timestamp IS NOT NULL"""

ADJUSTED_HOURLY_BARS = f"""
SELECT security_id, ccy_pair, hour_start,
       count(*) FILTER (is_priced) AS n_priced, count(*) FILTER (NOT is_priced) AS n_unpriced,
       first(new_price ORDER BY timestamp, new_price) FILTER (is_priced) AS open_price,
       max(new_price) FILTER (is_priced) AS high_price,
       min(new_price) FILTER (is_priced) AS low_price,
       last(new_price ORDER BY timestamp, new_price) FILTER (is_priced) AS close_price
FROM ({_HOURLY_TICKS}) GROUP BY security_id, ccy_pair, hour_start"""

ADJUSTED_PRICE_ROLLING_STDEV = f"""
SELECT *, count(*) OVER w = 20 AS is_contiguous,
       if(count(*) OVER w = 20, {stdev_sql("close_price", "w")}, NULL) AS close_stdev
FROM (
    SELECT DISTINCT ON (security_id, ccy_pair, hour_start)
           security_id, ccy_pair, hour_start, new_price AS close_price
    FROM ({_HOURLY_TICKS}) WHERE is_priced ORDER BY timestamp DESC, new_price DESC
)
WINDOW w AS {hourly_window_sql(20, "security_id, ccy_pair", "hour_start")}"""
