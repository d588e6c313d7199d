"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""


def stdev_sql(value: str, window: str = "") -> str:
    """Build a sample standard deviation expression that handles edge cases explicitly."""
    over = f"OVER {window}" if window else ""
    return f"""CASE
        WHEN count({value}) {over} < 2 THEN NULL
        WHEN NOT bool_and(isfinite({value})) {over} THEN 'NaN'::DOUBLE
        WHEN min({value}) {over} = max({value}) {over} THEN 0
        ELSE stddev_samp(CASE WHEN isfinite({value}) THEN {value} END) {over} END"""


def hourly_window_sql(
    hours: int, partition_by: str = "security_id", time: str = "snap_time"
) -> str:
    """Build a trailing window spec of whole hours, using a RANGE frame rather than ROWS."""
    return f"(PARTITION BY {partition_by} ORDER BY {time} RANGE INTERVAL {hours - 1} HOUR PRECEDING)"


def seconds_between_sql(end: str, start: str) -> str:
    """Build an expression for the difference between two timestamps in fractional seconds."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


MIDS = """
SELECT security_id, snap_time, max(mid) AS mid FROM price_snapshots
WHERE security_id IS NOT NULL AND snap_time = date_trunc('hour', snap_time) AND isfinite(mid)
GROUP BY ALL"""

POSITIVE_MIDS = f"SELECT * FROM ({MIDS}) WHERE mid > 0"

RETURNS = f"""
SELECT a.security_id, a.snap_time, ln(a.mid / b.mid) AS log_return
FROM ({POSITIVE_MIDS}) a JOIN ({POSITIVE_MIDS}) b
  ON a.security_id = b.security_id AND a.snap_time = b.snap_time + INTERVAL 1 HOUR"""

RELATIVE_STDEVS = f"""
SELECT security_id, snap_time, {stdev_sql("mid", "w")} / avg(mid) OVER w AS relative_stdev
FROM ({POSITIVE_MIDS}) WINDOW w AS {hourly_window_sql(20)} QUALIFY count(*) OVER w = 20"""

RATES = """
SELECT ccy_pair, timestamp, max(spot_mid_rate) AS rate FROM spot_quotes
WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
  AND isfinite(spot_mid_rate) AND spot_mid_rate > 0
GROUP BY ALL"""

RATES_BY_HOUR = f"""
SELECT ccy_pair,
       date_trunc('hour', timestamp - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS rate_hour,
       arg_max(rate, timestamp) AS rate
FROM ({RATES}) GROUP BY ALL"""

SPOT_RETURNS = f"""
SELECT a.ccy_pair, a.rate_hour, ln(a.rate / b.rate) AS spot_return
FROM ({RATES_BY_HOUR}) a JOIN ({RATES_BY_HOUR}) b
  ON a.ccy_pair = b.ccy_pair AND a.rate_hour = b.rate_hour + INTERVAL 1 HOUR"""

DISTINCT_TICK_TIMES = """
SELECT DISTINCT ccy_pair, timestamp FROM price_ticks
WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL"""
