"""DuckDB reference queries for the quote statistics, used in tests to verify the Spark jobs."""

from tickloom.plans.series_sql import (
    DISTINCT_TICK_TIMES,
    RATES,
    seconds_between_sql,
    stdev_sql,
)

SPOT_BAND_STATS = f"""
SELECT p.ccy_pair, p.timestamp, count(q.timestamp) AS n_quotes,
       min(q.timestamp) AS oldest_quote_time, min(spot_mid_rate) AS min_rate,
       max(spot_mid_rate) AS max_rate, avg(spot_mid_rate) AS mean_rate
FROM ({DISTINCT_TICK_TIMES}) p
LEFT JOIN (FROM spot_quotes WHERE isfinite(spot_mid_rate) AND spot_mid_rate > 0) q
  ON p.ccy_pair = q.ccy_pair
 AND epoch_us(p.timestamp) - epoch_us(q.timestamp) BETWEEN 0 AND 3599999999
GROUP BY p.ccy_pair, p.timestamp"""

SPOT_INTERPOLATED_RATES = f"""
WITH rates AS ({RATES}), around AS (
    SELECT p.ccy_pair, p.timestamp, b.rate AS before_rate, a.rate AS after_rate,
           if(b.timestamp + INTERVAL 1 HOUR > p.timestamp, b.timestamp, NULL) AS before_time,
           if(a.timestamp - INTERVAL 1 HOUR < p.timestamp, a.timestamp, NULL) AS after_time,
           CASE WHEN before_time IS NULL THEN if(after_time IS NULL, 'none', 'after')
                ELSE if(after_time IS NULL, 'before', 'both') END AS basis
    FROM ({DISTINCT_TICK_TIMES}) p
    ASOF LEFT JOIN rates b ON p.ccy_pair = b.ccy_pair AND p.timestamp >= b.timestamp
    ASOF LEFT JOIN rates a ON p.ccy_pair = a.ccy_pair AND p.timestamp < a.timestamp
)
SELECT ccy_pair, timestamp, before_time, after_time,
       CASE basis WHEN 'before' THEN before_rate WHEN 'after' THEN after_rate
            WHEN 'both' THEN before_rate + (after_rate - before_rate)
                * ({seconds_between_sql("timestamp", "before_time")})
                / ({seconds_between_sql("after_time", "before_time")}) END AS estimated_rate,
       basis
FROM around"""

SPOT_ROLLING_STDEV = f"""
SELECT ccy_pair, seq_no, timestamp, (count(spot_mid_rate) OVER w)::INT AS n_values,
       {stdev_sql("spot_mid_rate", "w")} AS rate_stdev,
       {seconds_between_sql("timestamp", "first_value(timestamp) OVER w")} AS span_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY ccy_pair ORDER BY timestamp, spot_mid_rate) AS seq_no
    FROM spot_quotes WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
)
WINDOW w AS (PARTITION BY ccy_pair ORDER BY seq_no ROWS 19 PRECEDING)"""

SPOT_TIME_WEIGHTED_RATES = f"""
WITH holds AS (
    SELECT *, least(timestamp + INTERVAL 1 HOUR,
                    lead(timestamp) OVER (PARTITION BY ccy_pair ORDER BY timestamp)) AS ends
    FROM ({RATES})
), pieces AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(timestamp, hour_start)) AS micros
    FROM (
        SELECT *, date_trunc('hour', timestamp) + to_hours(unnest([0, 1])) AS hour_start FROM holds
    )
)
SELECT ccy_pair, hour_start, count(*) FILTER (timestamp >= hour_start) AS n_new_rates,
       sum(micros) / 1e6 AS covered_seconds, sum(rate * micros) / sum(micros) AS weighted_rate
FROM pieces WHERE micros > 0 GROUP BY ccy_pair, hour_start"""

SPOT_REALIZED_VOLATILITY = f"""
SELECT a.ccy_pair, a.timestamp::DATE AS quote_date, count(*) AS n_returns,
       sqrt(sum(ln(a.rate / b.rate) ** 2)) AS realized_volatility,
       max(abs(ln(a.rate / b.rate))) AS largest_move
FROM ({RATES}) a ASOF JOIN ({RATES}) b ON a.ccy_pair = b.ccy_pair AND a.timestamp > b.timestamp
WHERE a.timestamp < b.timestamp + INTERVAL 1 HOUR GROUP BY a.ccy_pair, quote_date"""
