"""DuckDB reference queries used in tests to verify the final output of the tick streams."""

from tickloom.plans.series_sql import stdev_sql

STREAM_TICK_INGEST = """
SELECT DISTINCT timestamp::DATE AS tick_date, timestamp, security_id, price, ccy_pair
FROM price_ticks
WHERE timestamp IS NOT NULL AND security_id IS NOT NULL AND ccy_pair IS NOT NULL AND isfinite(price)
"""

STREAM_HOURLY_BARS = f"""
SELECT security_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_ticks,
       first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
       {stdev_sql("price")} AS price_stdev
FROM price_ticks WHERE security_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price)
GROUP BY security_id, hour_start"""
