"""DuckDB reference queries for the volatility reports, used to verify the Spark jobs in tests."""

from tickloom.plans.series_sql import (
    MIDS,
    RELATIVE_STDEVS,
    RETURNS,
    hourly_window_sql,
    stdev_sql,
)

_STDEV_COLUMNS = ", ".join(
    f"if(count(*) OVER {hourly_window_sql(n)} = {n}, {stdev_sql('mid', hourly_window_sql(n))}, NULL) AS stdev_{n}"
    for n in (5, 20, 168)
)

ROLLING_STDEV_MULTI_WINDOW = f"""
SELECT *, stdev_5 / nullif(stdev_168, 0) AS short_long_ratio
FROM (SELECT security_id, snap_time, {_STDEV_COLUMNS} FROM ({MIDS}))"""

MID_BAND_BREACHES = f"""
SELECT *, (mid - prior_mean) / prior_stdev AS z_score FROM (
    SELECT *, avg(mid) OVER w AS prior_mean, stddev_samp(mid) OVER w AS prior_stdev FROM ({MIDS})
    WINDOW w AS (PARTITION BY security_id ORDER BY snap_time
                 RANGE BETWEEN INTERVAL 20 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY count(*) OVER w = 20 AND min(mid) OVER w < max(mid) OVER w
)
WHERE abs(z_score) > 3"""

MOST_VOLATILE_SECURITIES = f"""
SELECT snap_time,
       (row_number() OVER (PARTITION BY snap_time ORDER BY relative_stdev DESC, security_id))::INT
           AS place,
       security_id, relative_stdev
FROM ({RELATIVE_STDEVS}) QUALIFY place <= 10"""

EWMA_VOLATILITY = f"""
SELECT security_id, snap_time, log_return, sqrt(list_reduce(
    list(log_return * log_return) OVER (PARTITION BY security_id ORDER BY snap_time),
    lambda so_far, square: 0.94 * so_far + 0.06 * square
)) AS volatility
FROM ({RETURNS})"""

DAILY_SPREAD_STATS = """
SELECT security_id, snap_time::DATE AS snap_date, count(*) AS n_rows,
       count(*) FILTER (bid > ask) AS n_crossed, avg(bps) AS mean_spread_bps,
       median(bps) AS median_spread_bps, max(bps) AS max_spread_bps
FROM (SELECT *, if(bid <= ask, (ask - bid) / mid * 10000, NULL) AS bps FROM price_snapshots)
WHERE security_id IS NOT NULL AND snap_time IS NOT NULL
  AND isfinite(bid) AND isfinite(ask) AND isfinite(mid) AND mid > 0
GROUP BY security_id, snap_date"""
