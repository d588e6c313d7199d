"""DuckDB reference queries for the tick reports, used to verify the Spark jobs in tests."""

from tickloom.plans.series_sql import (
    MIDS,
    hourly_window_sql,
    seconds_between_sql,
    stdev_sql,
)

LATEST_PRICE_PER_SECURITY = """
SELECT DISTINCT ON (security_id) security_id, timestamp, price, ccy_pair FROM price_ticks
WHERE security_id IS NOT NULL AND timestamp IS NOT NULL
ORDER BY timestamp DESC, price DESC, ccy_pair DESC"""

TICK_SEQUENCE = f"""
SELECT *, {seconds_between_sql("timestamp", "previous_time")} AS elapsed_seconds FROM (
    SELECT ccy_pair, row_number() OVER w AS seq_no, timestamp, security_id, price,
           lag(timestamp) OVER w AS previous_time
    FROM price_ticks WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY ccy_pair ORDER BY timestamp, security_id, price)
)"""

PRICE_COLLISIONS = """
SELECT ccy_pair, timestamp, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities,
       count(DISTINCT price) AS n_prices, max(price) AS kept_price, min(price) AS lowest_price
FROM price_ticks WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ccy_pair, timestamp HAVING count(*) > 1"""

CLOSING_TICK_INTERVAL_JOIN = """
WITH closes AS (
    SELECT DISTINCT ON (ccy_pair, date_trunc('hour', timestamp))
           ccy_pair, timestamp AS close_time, price AS close_price
    FROM price_ticks WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
    ORDER BY timestamp DESC, price DESC
)
SELECT c.*, q.timestamp AS quote_time, spot_mid_rate
FROM closes c LEFT JOIN spot_quotes q ON c.ccy_pair = q.ccy_pair
 AND epoch_us(close_time) - epoch_us(q.timestamp) BETWEEN 0 AND 3599999999"""

OFF_MARKET_TICKS = f"""
WITH yardsticks AS (
    SELECT *, {stdev_sql("mid", "w")} AS mid_stdev FROM ({MIDS}) WINDOW w AS {hourly_window_sql(20)}
    QUALIFY count(*) OVER w = 20 AND min(mid) OVER w < max(mid) OVER w
)
SELECT t.security_id, ccy_pair, timestamp, price, snap_time, mid, mid_stdev,
       (price - mid) / mid_stdev AS distance
FROM price_ticks t JOIN yardsticks y
  ON t.security_id = y.security_id AND date_trunc('hour', timestamp) = snap_time
WHERE isfinite(price) AND abs(distance) > 5"""
