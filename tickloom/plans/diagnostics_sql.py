"""DuckDB reference queries for testing the Spark diagnostics jobs."""

from tickloom.plans import adjustment_sql

_NORMALIZED_PAIR = r"""regexp_replace(
    translate(upper(ccy_pair), 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ',
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    '[\s\pZ\pP]', '', 'g')"""

MISSPELT_PAIRS = f"""
WITH spellings AS (
    SELECT ccy_pair, {_NORMALIZED_PAIR} AS intended_pair
    FROM (SELECT ccy_pair FROM price_ticks UNION SELECT ccy_pair FROM spot_quotes
          EXCEPT SELECT ccy_pair FROM ccy_rules)
)
SELECT s.ccy_pair, r.ccy_pair AS rule_pair, intended_pair,
       if(s.ccy_pair = plain, 'rule', if(r.ccy_pair = plain, 'feed', 'both')) AS misspelt_in,
       count(*) FILTER (convert_price) > 0 AS is_converted,
       (SELECT count(*) FROM price_ticks t WHERE t.ccy_pair = s.ccy_pair) AS n_ticks,
       (SELECT count(*) FROM spot_quotes q WHERE q.ccy_pair = s.ccy_pair) AS n_quotes
FROM spellings s JOIN (SELECT *, {_NORMALIZED_PAIR} AS plain FROM ccy_rules) r ON plain = intended_pair
GROUP BY s.ccy_pair, r.ccy_pair, intended_pair, plain"""

MISFILED_TICKS = f"""
WITH filed AS (
    SELECT *, {_NORMALIZED_PAIR} AS plain FROM price_ticks
    WHERE security_id IS NOT NULL AND ccy_pair IS NOT NULL
)
SELECT security_id, timestamp, price, ccy_pair, usual_pair,
       avg((plain = usual_pair)::INT) OVER (PARTITION BY security_id) AS usual_share
FROM filed JOIN (SELECT security_id, mode(plain) AS usual_pair FROM filed GROUP BY ALL)
USING (security_id) QUALIFY usual_share >= 0.9 AND plain <> usual_pair"""

CONVERSION_ROUNDING_LOSS = f"""
SELECT ccy_pair, count(*) AS n_converted, count(*) FILTER (price = 0) AS n_zero,
       count(*) FILTER (price <> 0 AND points < miss) AS n_swamped,
       avg(points) AS mean_points, avg(miss) AS mean_error
FROM (
    SELECT ccy_pair, price, abs(price / conversion_factor) AS points,
           abs(price / conversion_factor + spot_mid_rate - new_price) AS miss
    FROM ({adjustment_sql.FX_ADJUSTED_TICKS}) WHERE conversion_applied AND isfinite(new_price)
)
GROUP BY ccy_pair"""

REVISION_WAIT_TIMES = """
WITH revisions AS (
    SELECT 'spot_revisions' AS feed, timestamp::DATE AS day, received_at FROM spot_revisions
    UNION ALL SELECT 'snapshot_revisions', snap_time::DATE, received_at FROM snapshot_revisions
)
SELECT feed, wait_hours, count(*) AS n_revisions,
       count(*) FILTER (received_at <= day + to_hours(24 + wait_hours)) AS n_received,
       n_received / n_revisions AS received_share
FROM (SELECT *, unnest([1, 6, 24, 48, 72]) AS wait_hours FROM revisions)
WHERE day IS NOT NULL AND received_at IS NOT NULL GROUP BY feed, wait_hours"""
