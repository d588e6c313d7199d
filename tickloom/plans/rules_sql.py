"""DuckDB reference queries for the conversion rules, used in tests to verify the Spark jobs."""

from tickloom.plans.adjustment_sql import (
    HIGHEST_PRICES,
    QUOTED_TICKS,
    STATUS_COLUMNS,
    error_message_sql,
    new_price_sql,
    asof_quote_join_sql,
)

LOAD_RULE_FILES = r"""
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (
        SELECT file_name,
               regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM rule_files
    )
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM lines
), cells AS (
    SELECT l.file_name, l.line_no,
           nullif(l.fields[list_position(h.fields, 'ccy_pair')], '') AS ccy_pair,
           nullif(l.fields[list_position(h.fields, 'convert_price')], '') AS flag,
           nullif(l.fields[list_position(h.fields, 'conversion_factor')], '') AS factor,
           list_has_all(h.fields, ['ccy_pair', 'convert_price', 'conversion_factor']) AS has_names
    FROM split l JOIN split h ON l.file_name = h.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
)
SELECT file_name, line_no, ccy_pair,
       CASE lower(flag) WHEN 'true' THEN true WHEN 'false' THEN false END AS convert_price,
       if(regexp_full_match(factor, '-?\d+(\.\d+)?'), TRY_CAST(factor AS DOUBLE), NULL)
           AS conversion_factor,
       has_names AND ccy_pair IS NOT NULL AND (flag IS NULL OR convert_price IS NOT NULL)
           AND (factor IS NULL OR conversion_factor IS NOT NULL) AS is_valid
FROM cells"""

RULE_AUDIT = """
WITH pairs AS (
    SELECT ccy_pair FROM price_ticks UNION SELECT ccy_pair FROM spot_quotes
    UNION SELECT ccy_pair FROM ccy_rules
), counted AS (
    SELECT ccy_pair,
           (SELECT count(*) FROM ccy_rules r WHERE r.ccy_pair = p.ccy_pair) AS n_rules,
           (SELECT count(*) FROM price_ticks t WHERE t.ccy_pair = p.ccy_pair) AS n_ticks,
           (SELECT count(*) FROM spot_quotes q WHERE q.ccy_pair = p.ccy_pair) AS n_quotes
    FROM pairs p WHERE ccy_pair IS NOT NULL
)
SELECT DISTINCT ccy_pair, n_rules, n_ticks, n_quotes,
       CASE WHEN n_rules = 0 THEN 'no_rule'
            WHEN count(*) OVER (PARTITION BY ccy_pair) > 1 THEN 'conflicting'
            WHEN n_rules > 1 THEN 'repeated'
            WHEN convert_price IS NULL THEN 'no_flag'
            WHEN convert_price AND (isfinite(conversion_factor) AND conversion_factor <> 0)
                IS NOT TRUE THEN 'bad_factor'
            WHEN n_ticks = 0 THEN 'unused'
            WHEN convert_price AND n_quotes = 0 THEN 'no_quotes' ELSE 'ok' END AS status
FROM counted LEFT JOIN (SELECT DISTINCT * FROM ccy_rules) USING (ccy_pair)"""

_PUBLISHED = f"""
published AS MATERIALIZED (
    FROM ({LOAD_RULE_FILES}) WHERE is_valid
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, ccy_pair)
), publications AS (
    SELECT published_at, max(file_name) AS file_name
    FROM rule_files SEMI JOIN published USING (file_name) GROUP BY published_at
)"""

FX_POINT_IN_TIME_RULES = f"""
WITH {_PUBLISHED}
SELECT p.ccy_pair, timestamp, price, f.file_name, {new_price_sql()} AS new_price, {STATUS_COLUMNS}
FROM ({asof_quote_join_sql(HIGHEST_PRICES)}) p
ASOF LEFT JOIN publications f ON timestamp >= published_at
LEFT JOIN published r ON r.file_name = f.file_name AND r.ccy_pair = p.ccy_pair
WHERE p.ccy_pair IS NOT NULL AND timestamp IS NOT NULL"""

ADJUSTED_PRICE_ATTRIBUTION = f"""
WITH {_PUBLISHED}, closes AS MATERIALIZED (
    SELECT DISTINCT ON (security_id, t.ccy_pair, price_date)
           security_id, t.ccy_pair, timestamp::DATE AS price_date, {new_price_sql()} AS close_price,
           price AS p, if(convert_price, conversion_factor, 1) AS f,
           if(convert_price, spot_mid_rate, 0) AS rate, (convert_price IS TRUE)::INT AS converted
    FROM (FROM ({QUOTED_TICKS}) WHERE timestamp IS NOT NULL) t
    ASOF LEFT JOIN publications file ON timestamp >= published_at
    LEFT JOIN published r ON r.file_name = file.file_name AND r.ccy_pair = t.ccy_pair
    WHERE security_id IS NOT NULL AND t.ccy_pair IS NOT NULL AND isfinite(close_price)
    ORDER BY timestamp DESC, price DESC
)
SELECT a.security_id, a.ccy_pair, a.price_date, b.price_date AS previous_date, a.close_price,
       b.close_price AS previous_close, (a.p - b.p) / b.f AS price_effect,
       a.p / a.f - a.p / b.f + if(a.converted + b.converted = 1, a.rate - b.rate, 0) AS rule_effect,
       if(a.converted + b.converted = 2, a.rate - b.rate, 0) AS rate_effect
FROM closes a ASOF JOIN closes b
  ON a.security_id = b.security_id AND a.ccy_pair = b.ccy_pair AND a.price_date > b.price_date"""

FX_RULE_CHANGE_IMPACT = f"""
WITH {_PUBLISHED}, proposed AS (
    FROM published WHERE file_name = (SELECT arg_max(file_name, published_at) FROM publications)
), compared AS (
    SELECT p.ccy_pair, {new_price_sql()} AS was, {new_price_sql(rule="n")} AS will_be,
           {error_message_sql()} AS old_message, {error_message_sql("n")} AS new_message
    FROM ({asof_quote_join_sql(HIGHEST_PRICES)}) p
    LEFT JOIN ccy_rules r ON r.ccy_pair = p.ccy_pair
    LEFT JOIN proposed n ON n.ccy_pair = p.ccy_pair
    WHERE p.ccy_pair IS NOT NULL
)
SELECT ccy_pair, count(*) AS n_rows, count(*) FILTER (was IS DISTINCT FROM will_be) AS n_changed,
       count(*) FILTER (old_message = '' AND new_message <> '') AS n_broken,
       count(*) FILTER (old_message <> '' AND new_message = '') AS n_repaired,
       max(abs(was - will_be)) FILTER (isfinite(was) AND isfinite(will_be)) AS max_change
FROM compared GROUP BY ccy_pair"""
