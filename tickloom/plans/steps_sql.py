"""DuckDB reference queries for the individual steps, used to verify the Spark jobs in tests."""

from tickloom.plans import deviations_sql, intake_sql
from tickloom.plans.adjustment_sql import (
    HIGHEST_PRICES,
    QUOTED_TICKS,
    STATUS_COLUMNS,
    formula_sql,
    new_price_sql,
    asof_quote_join_sql,
)
from tickloom.plans.series_sql import seconds_between_sql, stdev_sql

LOADED_TICKS = "SELECT timestamp, security_id, price, ccy_pair FROM price_ticks"

LOADED_PRICES = "SELECT ccy_pair, timestamp, price FROM price_ticks"

EXPORTED_SNAPSHOTS = "SELECT snap_time, security_id, bid, mid, ask FROM price_snapshots"

PARSED_TIMES = (
    f"SELECT raw_timestamp, timestamp FROM ({intake_sql.LOAD_TEXT_TIME_TICKS})"
)

QUOTE_WINDOWS = """
SELECT ccy_pair, timestamp, timestamp - INTERVAL 60 MINUTE AS fresh_after FROM price_ticks"""

LAST_QUOTE_OF_EACH_HOUR = """
SELECT DISTINCT ON (ccy_pair, hour_start)
       ccy_pair, date_trunc('hour', timestamp) AS hour_start, timestamp AS quote_time, spot_mid_rate
FROM spot_quotes WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL
ORDER BY timestamp DESC, spot_mid_rate DESC"""

DAILY_HIGHS_WITH_LIVE_QUOTES = """
SELECT t.*, q.timestamp AS quote_time, spot_mid_rate
FROM (
    SELECT DISTINCT ON (ccy_pair, tick_date)
           ccy_pair, timestamp::DATE AS tick_date, price, timestamp
    FROM price_ticks ORDER BY price DESC, timestamp DESC
) t LEFT JOIN spot_quotes q ON t.ccy_pair = q.ccy_pair
 AND epoch_us(t.timestamp) - epoch_us(q.timestamp) BETWEEN 0 AND 3599999999"""

PRICES_WITH_QUOTES = asof_quote_join_sql(HIGHEST_PRICES)

TICKS_WITH_RULES = """
SELECT ccy_pair, timestamp, security_id, price, convert_price, conversion_factor
FROM price_ticks LEFT JOIN ccy_rules USING (ccy_pair)"""


def _conversion_step_sql(column_name: str) -> str:
    return f"""
SELECT ccy_pair, timestamp, price, spot_mid_rate, convert_price, conversion_factor, {column_name} FROM (
    SELECT *, {formula_sql()} AS formula_price, {new_price_sql()} AS new_price, {STATUS_COLUMNS}
    FROM ({QUOTED_TICKS}) LEFT JOIN ccy_rules r USING (ccy_pair)
)"""


FORMULA_PRICES = _conversion_step_sql("formula_price")
NEW_PRICES = _conversion_step_sql("new_price")
APPLIED_FLAGS = _conversion_step_sql("conversion_applied")
INSUFFICIENCY_FLAGS = _conversion_step_sql("insufficient_data")
FAILURE_REASONS = _conversion_step_sql("error_message")

REPORT_HISTORY = f"SELECT * {deviations_sql.REPORT_HISTORY}"

REPORTED_SNAPSHOTS = f"{REPORT_HISTORY} AND snap_time >= '2021-11-20 00:00:00'"

NUMBERED_SNAPSHOTS = deviations_sql.numbered_snapshots_sql()

WINDOW_STARTS = f"""
SELECT a.* EXCLUDE (seq_no), b.snap_time AS window_start
FROM ({NUMBERED_SNAPSHOTS}) a LEFT JOIN ({NUMBERED_SNAPSHOTS}) b
  ON a.security_id IS NOT DISTINCT FROM b.security_id AND a.seq_no = b.seq_no + 19"""

WINDOW_SPANS = f"""
SELECT security_id, snap_time, {seconds_between_sql("snap_time", "window_start")} AS span_seconds
FROM ({WINDOW_STARTS})"""

CONTIGUITY_FLAGS = f"""
SELECT * EXCLUDE (window_start),
       (window_start + INTERVAL 19 HOUR = snap_time) IS TRUE AS is_contiguous
FROM ({WINDOW_STARTS})"""

UNGATED_DEVIATIONS = f"""
SELECT * EXCLUDE (seq_no), {stdev_sql("bid", "w")} AS bid_stdev,
       {stdev_sql("mid", "w")} AS mid_stdev, {stdev_sql("ask", "w")} AS ask_stdev
FROM ({NUMBERED_SNAPSHOTS}) WINDOW w AS (PARTITION BY security_id ORDER BY seq_no ROWS 19 PRECEDING)
"""

GATED_DEVIATIONS = (
    f"SELECT * EXCLUDE (seq_no) FROM ({deviations_sql.rolling_stdev_sql()})"
)

SORTED_SNAPSHOTS = (
    f"{EXPORTED_SNAPSHOTS} ORDER BY security_id, snap_time, bid, mid, ask"
)
