"""DuckDB reference queries that fully recompute restatements, used to verify the Spark jobs."""

from tickloom.plans.adjustment_sql import (
    HIGHEST_PRICES,
    error_message_sql,
    new_price_sql,
    asof_quote_join_sql,
)
from tickloom.plans.deviations_sql import rolling_stdev_sql

_ORIGINAL_SNAPSHOTS = """
SELECT DISTINCT ON (security_id, snap_time) security_id, snap_time, bid, mid, ask
FROM price_snapshots WHERE security_id IS NOT NULL AND snap_time IS NOT NULL
ORDER BY bid DESC, mid DESC, ask DESC"""

SNAPSHOT_UPSERT = f"""
WITH originals AS ({_ORIGINAL_SNAPSHOTS}), revised AS (
    SELECT DISTINCT ON (security_id, snap_time) security_id, snap_time, bid, mid, ask, received_at
    FROM snapshot_revisions WHERE security_id IS NOT NULL AND snap_time IS NOT NULL
    ORDER BY received_at DESC, bid DESC, mid DESC, ask DESC
)
SELECT *, 'replaced' AS outcome FROM revised SEMI JOIN originals USING (security_id, snap_time)
UNION ALL
SELECT *, 'inserted' FROM revised ANTI JOIN originals USING (security_id, snap_time)
UNION ALL
SELECT *, NULL, 'kept' FROM originals ANTI JOIN revised USING (security_id, snap_time)"""

_REVISED_QUOTES = """
WITH revised AS (
    SELECT DISTINCT ON (ccy_pair, timestamp) ccy_pair, timestamp, spot_mid_rate
    FROM spot_revisions ORDER BY received_at DESC, spot_mid_rate DESC
)
FROM revised
UNION ALL BY NAME
FROM spot_quotes ANTI JOIN revised USING (ccy_pair, timestamp)"""

_PRICES_BEFORE = f"""
SELECT ccy_pair, timestamp, price, convert_price, conversion_factor,
       {new_price_sql()} AS previous_new_price, {error_message_sql()} AS previous_message
FROM ({asof_quote_join_sql(HIGHEST_PRICES)}) LEFT JOIN ccy_rules r USING (ccy_pair)"""

FX_RESTATEMENT = f"""
SELECT ccy_pair, timestamp, price, previous_new_price, {new_price_sql()} AS new_price,
       previous_message, {error_message_sql()} AS error_message
FROM ({asof_quote_join_sql(_PRICES_BEFORE, _REVISED_QUOTES)}) r
WHERE new_price IS DISTINCT FROM previous_new_price OR error_message <> previous_message"""

ROLLING_STDEV_RESTATEMENT = f"""
SELECT security_id, snap_time, b.is_contiguous AS was_contiguous, b.mid_stdev AS old_mid_stdev,
       a.is_contiguous, a.bid_stdev, a.mid_stdev, a.ask_stdev
FROM ({rolling_stdev_sql(SNAPSHOT_UPSERT)}) a
LEFT JOIN ({rolling_stdev_sql(_ORIGINAL_SNAPSHOTS)}) b USING (security_id, snap_time)
WHERE EXISTS (
    FROM snapshot_revisions v WHERE v.security_id = a.security_id
    AND v.snap_time BETWEEN a.snap_time - INTERVAL 19 HOUR AND a.snap_time
)"""
