"""DuckDB reference queries for the ingestion checks, used in tests to verify the Spark jobs."""

LOAD_TEXT_TIME_TICKS = r"""
WITH fields AS (
    SELECT *, regexp_extract(
        timestamp,
        '^ *(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?)? *$',
        ['y', 'm', 'd', 'hh', 'mm', 'ss', 'fraction']
    ) AS f
    FROM text_price_ticks
), parsed AS (
    SELECT *, CASE WHEN f.y > '0000' AND f.hh < '24' AND f.mm < '60' AND f.ss < '60' THEN
        TRY_CAST(concat_ws('-', f.y, f.m, f.d) AS DATE)
        + to_hours(('0' || f.hh)::INT) + to_minutes(('0' || f.mm)::INT)
        + to_microseconds((f.ss || rpad(f.fraction, 6, '0'))::BIGINT) END AS moment
    FROM fields
)
SELECT timestamp AS raw_timestamp, moment AS timestamp, security_id, price, ccy_pair,
       CASE WHEN moment IS NOT NULL THEN 'ok'
            WHEN replace(coalesce(raw_timestamp, ''), ' ', '') = '' THEN 'missing'
            ELSE 'unreadable' END AS status
FROM parsed"""

SNAPSHOT_VALIDATION = """
WITH checked AS (
    SELECT *, CASE WHEN security_id IS NULL OR snap_time IS NULL THEN 'no_key'
                   WHEN snap_time <> date_trunc('hour', snap_time) THEN 'off_hour'
                   WHEN (isfinite(bid) AND isfinite(mid) AND isfinite(ask)) IS NOT TRUE
                       THEN 'missing_value'
                   WHEN bid > mid OR mid > ask THEN 'crossed' END AS defect
    FROM price_snapshots
)
SELECT security_id, snap_time, bid, mid, ask,
       coalesce(defect, if(row_number() OVER rivals = 1, 'ok', 'repeat')) AS verdict
FROM checked
WINDOW rivals AS (PARTITION BY security_id, snap_time, defect ORDER BY bid DESC, mid DESC, ask DESC)
"""


def _profile_sql(feed: str, time: str, series_col: str, is_complete: str) -> str:
    return f"""
SELECT '{feed}' AS feed, {time}::DATE AS feed_date, count(*) AS n_rows,
       count(DISTINCT {series_col}) AS n_series, count(*) - count({series_col}) AS n_null_series,
       count(*) FILTER (({is_complete}) IS NOT TRUE) AS n_missing_values,
       count(*) - count(DISTINCT t) AS n_repeats
FROM {feed} t GROUP BY feed_date"""


FEED_DAILY_PROFILE = " UNION ALL ".join(
    [
        _profile_sql("price_ticks", "timestamp", "ccy_pair", "isfinite(price)"),
        _profile_sql("spot_quotes", "timestamp", "ccy_pair", "isfinite(spot_mid_rate)"),
        _profile_sql(
            "price_snapshots",
            "snap_time",
            "security_id",
            "isfinite(bid) AND isfinite(mid) AND isfinite(ask)",
        ),
    ]
)
