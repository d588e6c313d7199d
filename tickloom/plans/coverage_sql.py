"""DuckDB reference queries for the coverage reports, used to test the Spark jobs."""

from tickloom.plans.adjustment_sql import asof_quote_join_sql
from tickloom.plans.series_sql import seconds_between_sql

SPOT_OUTAGES = f"""
WITH outages AS (
    SELECT ccy_pair, timestamp + INTERVAL 1 HOUR AS stale_from,
           lead(timestamp) OVER (PARTITION BY ccy_pair ORDER BY timestamp) AS stale_until
    FROM spot_quotes WHERE ccy_pair IS NOT NULL QUALIFY stale_until > stale_from
)
SELECT o.ccy_pair, stale_from, stale_until,
       {seconds_between_sql("stale_until", "stale_from")} AS stale_seconds,
       count(timestamp) AS n_ticks, count(DISTINCT security_id) AS n_securities
FROM outages o LEFT JOIN price_ticks t
  ON t.ccy_pair = o.ccy_pair AND timestamp >= stale_from AND timestamp < stale_until
GROUP BY o.ccy_pair, stale_from, stale_until"""

STALENESS_LIMIT_SWEEP = f"""
SELECT ccy_pair, limit_minutes, count(*) AS n_ticks,
       count(spot_mid_rate) FILTER (quote_time + to_minutes(limit_minutes) > timestamp)
           AS n_matched,
       n_matched / n_ticks AS matched_share
FROM (
    SELECT *, unnest([1, 5, 15, 60, 240, 1440]) AS limit_minutes
    FROM ({asof_quote_join_sql("FROM price_ticks", max_age="10000 YEAR")})
)
WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL GROUP BY ccy_pair, limit_minutes"""
