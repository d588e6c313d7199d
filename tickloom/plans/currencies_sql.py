"""DuckDB reference queries for the currency graph reports, used to test the Spark jobs."""

from tickloom.plans import adjustment_sql
from tickloom.plans.series_sql import RATES, RATES_BY_HOUR


def _prices_sql(rates: str) -> str:
    """Return SQL for the price of ``x`` in ``y`` per period (``term``).

    Uses the direct quote if there is one, and otherwise inverts the reverse quote.
    """
    return f"""
WITH direct AS (
    SELECT term, ccy_pair[:3] AS x, ccy_pair[4:] AS y, rate AS price
    FROM ({rates}) r(ccy_pair, term, rate)
    WHERE regexp_full_match(ccy_pair, '[A-Z]{{6}}') AND x <> y
)
FROM direct
UNION ALL
FROM (SELECT term, y, x, 1 / price FROM direct) i(term, x, y, price)
ANTI JOIN direct USING (term, x, y)"""


CROSS_RATE_CHECK = f"""
WITH prices AS MATERIALIZED ({_prices_sql(RATES_BY_HOUR)})
SELECT ab.term AS rate_hour, ab.x AS ccy_a, bc.x AS ccy_b, ca.x AS ccy_c,
       ab.price * bc.price * ca.price AS loop_product, abs(loop_product - 1) > 0.005 AS is_broken
FROM prices ab
JOIN prices bc ON bc.term = ab.term AND bc.x = ab.y
JOIN prices ca ON ca.term = ab.term AND ca.x = bc.y AND ca.y = ab.x
WHERE ab.x < bc.x AND bc.x < ca.x"""

SUSPECT_SPOT_QUOTES = f"""
WITH hourly AS MATERIALIZED (
    SELECT h.*, r.timestamp AS quote_time FROM ({RATES_BY_HOUR}) h
    ASOF JOIN ({RATES}) r ON r.ccy_pair = h.ccy_pair AND h.rate_hour >= r.timestamp
), legs AS (
    SELECT rate_hour, ccy_a || ccy_b || ccy_c AS triangle, is_broken,
           unnest([ccy_a || ccy_b, ccy_b || ccy_c, ccy_c || ccy_a]) AS leg
    FROM ({CROSS_RATE_CHECK})
), used AS (
    FROM legs JOIN hourly USING (rate_hour) WHERE ccy_pair IN (leg, leg[4:] || leg[:3])
    QUALIFY row_number() OVER (PARTITION BY rate_hour, triangle, leg ORDER BY ccy_pair <> leg) = 1
), counted AS MATERIALIZED (
    SELECT *, (count(*) OVER w)::INT AS n_triangles, (count_if(is_broken) OVER w)::INT AS n_broken
    FROM used WINDOW w AS (PARTITION BY rate_hour, ccy_pair)
), excused AS (
    SELECT rate_hour, q.ccy_pair FROM counted q JOIN counted other USING (rate_hour, triangle)
    WHERE q.is_broken AND other.ccy_pair <> q.ccy_pair
      AND [other.n_broken, -other.n_triangles] >= [q.n_broken, -q.n_triangles]
), suspects AS (
    SELECT DISTINCT rate_hour, ccy_pair, quote_time, rate AS spot_mid_rate, n_triangles, n_broken
    FROM counted ANTI JOIN excused USING (rate_hour, ccy_pair) WHERE n_broken > n_triangles / 2
)
SELECT suspects.*, security_id, timestamp, price, new_price
FROM suspects LEFT JOIN (FROM ({adjustment_sql.FX_ADJUSTED_TICKS}) WHERE conversion_applied)
USING (ccy_pair, quote_time, spot_mid_rate)"""

_CLOSES = f"SELECT ccy_pair, timestamp::DATE, arg_max(rate, timestamp) FROM ({RATES}) GROUP BY ALL"

CURRENCY_ROUTES = f"""
WITH RECURSIVE prices AS MATERIALIZED ({_prices_sql(_CLOSES)}),
routes(term, x, route, unit_value) USING KEY (term, x) AS (
    SELECT DISTINCT term, 'AVO', ['AVO'], 1::DOUBLE FROM prices
    UNION ALL
    SELECT p.term, p.x, list_prepend(p.x, min(r.route)), arg_min(p.price * r.unit_value, r.route)
    FROM routes r JOIN prices p ON p.term = r.term AND p.y = r.x
    ANTI JOIN recurring.routes known ON known.term = p.term AND known.x = p.x
    GROUP BY p.term, p.x
)
SELECT term AS quote_date, x AS currency, route, (len(route) - 1)::INT AS n_hops, unit_value
FROM (SELECT DISTINCT term, x FROM prices) LEFT JOIN routes USING (term, x)"""
