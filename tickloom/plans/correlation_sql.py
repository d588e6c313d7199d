"""DuckDB reference queries for the correlation reports, used to test the Spark jobs."""

from tickloom.plans.series_sql import RETURNS, SPOT_RETURNS, hourly_window_sql

_PAIRED_RETURNS = f"""
SELECT r.security_id, snap_time, m.ccy_pair, log_return AS y, spot_return AS x
FROM ({RETURNS}) r
JOIN (
    SELECT security_id, ccy_pair FROM price_ticks
    WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL GROUP BY security_id, ccy_pair
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY count(*) DESC, ccy_pair) = 1
) m ON m.security_id = r.security_id
JOIN ({SPOT_RETURNS}) s ON s.ccy_pair = m.ccy_pair AND rate_hour = snap_time"""

ROLLING_SPOT_CORRELATION = f"""
SELECT security_id, snap_time, ccy_pair,
       if(min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w, corr(x, y) OVER w, NULL)
           AS correlation
FROM ({_PAIRED_RETURNS}) WINDOW w AS {hourly_window_sql(20)} QUALIFY count(*) OVER w = 20"""

SPOT_SENSITIVITY_FIT = f"""
SELECT security_id, ccy_pair, count(*) AS n_hours, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM ({_PAIRED_RETURNS}) GROUP BY security_id, ccy_pair
HAVING count(*) >= 20 AND min(x) < max(x) AND min(y) < max(y)"""

PAIR_RETURN_CORRELATIONS = f"""
SELECT pair_a, pair_b, count(*) AS n_hours,
       if(min(x) < max(x) AND min(y) < max(y), covar_samp(x, y), 0) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM ({SPOT_RETURNS}) a(pair_a, rate_hour, x)
JOIN ({SPOT_RETURNS}) b(pair_b, rate_hour, y) USING (rate_hour)
WHERE pair_a < pair_b GROUP BY pair_a, pair_b HAVING count(*) >= 20"""
