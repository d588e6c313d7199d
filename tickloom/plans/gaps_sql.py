"""DuckDB reference queries for testing the Spark gap reports."""

from tickloom.plans.series_sql import (
    MIDS,
    hourly_window_sql,
    seconds_between_sql,
    stdev_sql,
)

CONTIGUITY_AUDIT = f"""
WITH placed AS (
    SELECT security_id, row_number() OVER w AS seq_no, snap_time,
           {seconds_between_sql("snap_time", "lag(snap_time, 19) OVER w")} AS span_seconds
    FROM price_snapshots WHERE security_id IS NOT NULL AND snap_time IS NOT NULL
    WINDOW w AS (PARTITION BY security_id ORDER BY snap_time)
), times AS (
    SELECT DISTINCT security_id, snap_time FROM placed
), preceded AS (
    SELECT security_id, snap_time, count(*) AS n_hours
    FROM (SELECT security_id, snap_time + to_hours(unnest(range(1, 20))) AS snap_time FROM times)
    GROUP BY security_id, snap_time
)
SELECT p.*, span_seconds IS NOT DISTINCT FROM 68400 AS is_contiguous,
       n_hours IS NOT DISTINCT FROM 19 AS hours_complete
FROM placed p LEFT JOIN preceded USING (security_id, snap_time)
WHERE is_contiguous <> hours_complete"""

SNAPSHOT_GAPS = f"""
WITH hours AS (
    SELECT DISTINCT security_id, snap_time FROM price_snapshots
    WHERE security_id IS NOT NULL AND snap_time = date_trunc('hour', snap_time)
), gaps AS (
    SELECT security_id, snap_time + INTERVAL 1 HOUR AS gap_start,
           lead(snap_time) OVER (PARTITION BY security_id ORDER BY snap_time) - INTERVAL 1 HOUR
               AS gap_end
    FROM hours QUALIFY gap_end >= gap_start
), whole AS (
    FROM hours QUALIFY count(*) OVER {hourly_window_sql(20)} = 20
)
SELECT g.*, date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
       (SELECT min(snap_time) FROM whole w
        WHERE w.security_id = g.security_id AND snap_time > gap_end) AS recovered_at
FROM gaps g"""

FROZEN_SNAPSHOT_RUNS = f"""
SELECT security_id, min(snap_time) AS run_start, max(snap_time) AS run_end, count(*) AS n_hours,
       mid, greatest(count(*) - 19, 0) AS n_flat_windows
FROM (
    SELECT *, snap_time - to_hours(row_number() OVER same_mid) AS run FROM ({MIDS})
    WINDOW same_mid AS (PARTITION BY security_id, mid ORDER BY snap_time)
)
GROUP BY security_id, mid, run HAVING count(*) >= 6"""

ROLLING_STDEV_GAP_FILLED = f"""
WITH offered AS (
    SELECT *, snap_time + to_hours(unnest([0, 1, 2, 3])) AS slot
    FROM (SELECT *, max(snap_time) OVER (PARTITION BY security_id) AS last_time FROM ({MIDS}))
), filled AS (
    SELECT security_id, slot AS snap_time, arg_max(mid, o.snap_time) AS mid,
           max(o.snap_time) < slot AS is_filled
    FROM offered o WHERE slot <= last_time GROUP BY security_id, slot
)
SELECT *, if(count(*) OVER w = 20, sum(is_filled::INT) OVER w, NULL)::INT AS n_filled,
       if(count(*) OVER w = 20, {stdev_sql("mid", "w")}, NULL) AS mid_stdev
FROM filled WINDOW w AS {hourly_window_sql(20)}"""
