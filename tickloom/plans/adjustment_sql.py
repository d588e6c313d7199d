"""DuckDB reference queries for the price adjustment, used to test the Spark jobs."""

from tickloom.plans.series_sql import seconds_between_sql


def asof_quote_join_sql(
    rows: str, quotes: str = "FROM spot_quotes", max_age: str = "1 HOUR"
) -> str:
    """Return SQL that adds the time and rate of the latest quote less than ``max_age`` old."""
    return f"""
SELECT p.*,
       CASE WHEN q.timestamp + INTERVAL {max_age} > p.timestamp THEN q.timestamp END AS quote_time,
       CASE WHEN quote_time IS NOT NULL THEN q.rate END AS spot_mid_rate
FROM ({rows}) p
ASOF LEFT JOIN (
    SELECT ccy_pair, timestamp, max(spot_mid_rate) AS rate FROM ({quotes})
    WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
) q ON p.ccy_pair = q.ccy_pair AND p.timestamp >= q.timestamp"""


def formula_sql(price: str = "price", rule: str = "r") -> str:
    """Return SQL for the conversion formula. ``rule`` is the alias of the rules table."""
    return (
        f"round(({price} / {rule}.conversion_factor + spot_mid_rate) * 100) / 100 + 0.0"
    )


def new_price_sql(price: str = "price", rule: str = "r") -> str:
    """Return SQL that converts the price if the rule requires it, and otherwise keeps it."""
    return f"if({rule}.convert_price, {formula_sql(price, rule)}, {price})"


def error_message_sql(rule: str = "r") -> str:
    """Return SQL for the conversion error message, which is empty if there is no error."""
    return f"""CASE WHEN NOT coalesce({rule}.convert_price, false) THEN ''
                    WHEN {rule}.conversion_factor IS NULL THEN 'No conversion factor'
                    WHEN spot_mid_rate IS NULL THEN 'No spot rate in window' ELSE '' END"""


STATUS_COLUMNS = f"""coalesce(r.convert_price, false) AND {error_message_sql()} = '' AS conversion_applied,
       {error_message_sql()} <> '' AS insufficient_data, {error_message_sql()} AS error_message"""

HIGHEST_PRICES = (
    "SELECT ccy_pair, timestamp, max(price) AS price FROM price_ticks GROUP BY ALL"
)

QUOTED_TICKS = asof_quote_join_sql(
    "SELECT security_id, ccy_pair, timestamp, price FROM price_ticks"
)

FX_ADJUSTED_PRICES = f"""
SELECT ccy_pair, timestamp, price, {new_price_sql()} AS new_price, {STATUS_COLUMNS}
FROM ({asof_quote_join_sql(HIGHEST_PRICES)}) LEFT JOIN ccy_rules r USING (ccy_pair)"""

FX_ADJUSTED_TICKS = f"""
SELECT t.*, r.conversion_factor, {new_price_sql()} AS new_price, {STATUS_COLUMNS}
FROM ({QUOTED_TICKS}) t LEFT JOIN ccy_rules r USING (ccy_pair)"""

_SNAPSHOTS_WITH_PAIRS = """
SELECT s.security_id, s.snap_time AS timestamp, t.ccy_pair, bid, mid, ask
FROM (FROM price_snapshots WHERE security_id IS NOT NULL AND snap_time IS NOT NULL) s
ASOF LEFT JOIN (
    SELECT security_id, timestamp, max(ccy_pair) AS ccy_pair FROM price_ticks
    WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL GROUP BY security_id, timestamp
) t ON s.security_id = t.security_id AND s.snap_time >= t.timestamp"""

FX_ADJUSTED_SNAPSHOTS = f"""
SELECT security_id, timestamp AS snap_time, ccy_pair, {new_price_sql("bid")} AS new_bid,
       {new_price_sql("mid")} AS new_mid, {new_price_sql("ask")} AS new_ask, {STATUS_COLUMNS}
FROM ({asof_quote_join_sql(_SNAPSHOTS_WITH_PAIRS)}) LEFT JOIN ccy_rules r USING (ccy_pair)"""

SPOT_ASOF_JOIN = f"""
SELECT *, {seconds_between_sql("timestamp", "quote_time")} AS age_seconds FROM ({QUOTED_TICKS})"""
