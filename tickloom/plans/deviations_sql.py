"""DuckDB reference queries for testing the Spark rolling standard deviation jobs."""

from tickloom.plans.series_sql import stdev_sql


def numbered_snapshots_sql(source_sql: str = "FROM price_snapshots") -> str:
    """Build a query that adds a per-security row number, ``seq_no``, to the snapshots."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY snap_time, bid, mid, ask) AS seq_no
FROM ({source_sql})"""


def rolling_stdev_sql(
    source_sql: str = "FROM price_snapshots", window: int = 20
) -> str:
    """Build a gap-aware rolling stdev query over ``source_sql``, with ``seq_no`` selected last."""
    stdevs = ", ".join(
        f"if(is_contiguous, {stdev_sql(f'b.{side}')}, NULL) AS {side}_stdev"
        for side in ("bid", "mid", "ask")
    )
    return f"""
WITH placed AS MATERIALIZED ({numbered_snapshots_sql(source_sql)})
SELECT a.security_id, a.snap_time,
       count(b.snap_time) = {window}
           AND min(b.snap_time) + INTERVAL {window - 1} HOUR = a.snap_time AS is_contiguous,
       {stdevs}, a.seq_no
FROM (SELECT *, seq_no - unnest(range({window})) AS member FROM placed) a
JOIN placed b ON a.security_id IS NOT DISTINCT FROM b.security_id AND a.member = b.seq_no
GROUP BY a.security_id, a.snap_time, a.seq_no"""


REPORT_HISTORY = """
FROM price_snapshots WHERE snap_time BETWEEN '2021-11-13 00:00:00' AND '2021-11-23 09:00:00'"""

ROLLING_STDEV_REPORT = f"""
SELECT * EXCLUDE (seq_no) FROM ({rolling_stdev_sql(REPORT_HISTORY)})
WHERE snap_time >= '2021-11-20 00:00:00' ORDER BY security_id, snap_time"""

_CUSTOM_RANGE_SNAPSHOTS = """
FROM price_snapshots WHERE snap_time BETWEEN '2021-11-02 00:00:00' AND '2021-11-29 23:00:00'"""

ROLLING_STDEV_CUSTOM_RANGE = (
    f"SELECT * EXCLUDE (seq_no) FROM ({rolling_stdev_sql(_CUSTOM_RANGE_SNAPSHOTS, 6)})"
)

ROLLING_STDEV_HOURLY_GRID = f"""
WITH whole AS (
    FROM ({rolling_stdev_sql(REPORT_HISTORY)}) WHERE is_contiguous
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY security_id, snap_time)
), grid AS (
    SELECT security_id, TIMESTAMP '2021-11-20' + to_hours(unnest(range(82))) AS grid_time
    FROM (SELECT DISTINCT security_id FROM ({REPORT_HISTORY}) WHERE security_id IS NOT NULL)
)
SELECT g.security_id, grid_time, snap_time AS window_end,
       snap_time IS NOT DISTINCT FROM grid_time AS is_current, bid_stdev, mid_stdev, ask_stdev
FROM grid g ASOF LEFT JOIN whole w ON g.security_id = w.security_id AND grid_time >= snap_time"""
