"""DuckDB reference queries used in tests to verify the final output of the quote streams."""

STREAM_LATEST_SPOT = """
SELECT DISTINCT ON (ccy_pair) ccy_pair, timestamp AS quote_time, spot_mid_rate,
       count(*) OVER (PARTITION BY ccy_pair) AS n_quotes,
       timestamp <= max(timestamp) OVER () - INTERVAL 1 HOUR AS is_stale
FROM spot_quotes WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
ORDER BY timestamp DESC, spot_mid_rate DESC"""

STREAM_QUOTE_COVERAGE = """
WITH marked AS (
    SELECT ccy_pair, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY ccy_pair ORDER BY timestamp)
               + INTERVAL 1 HOUR AS follows_gap
    FROM spot_quotes WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_gap) OVER (PARTITION BY ccy_pair ORDER BY timestamp) AS n_gaps
    FROM marked
)
SELECT ccy_pair, min(timestamp) AS covered_from, max(timestamp) + INTERVAL 1 HOUR AS covered_until,
       count(*) AS n_quotes
FROM numbered GROUP BY ccy_pair, n_gaps"""
