"""Brute-force DuckDB queries for the corpus reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
texts AS (
    SELECT row_number() OVER (ORDER BY words) AS node, words, min(doc_id) AS first_id
    FROM worded WHERE len(words) > 0 GROUP BY words),
shingles AS (
    SELECT DISTINCT node, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle FROM texts),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
shared AS (
    SELECT x.node AS a, y.node AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)),
reached(node, doc_id) AS (
    SELECT node, first_id FROM texts
    UNION SELECT b, doc_id FROM reached JOIN links ON a = node),
smallest AS (SELECT node, min(doc_id) AS smallest_id FROM reached GROUP BY node)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest_id, doc_id) AS component_id,
       component_id IS NOT DISTINCT FROM doc_id AS kept
FROM worded LEFT JOIN texts USING (words) LEFT JOIN sizes USING (node)
LEFT JOIN smallest USING (node)
"""

BENCHMARK_LEAKS = f"""
WITH
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0),
passages AS (
    SELECT item, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS passage FROM items),
stretches AS (
    SELECT number, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS passage FROM worded, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT number, item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN passages USING (passage)),
totals AS (
    SELECT number, count(DISTINCT place) AS places, count(DISTINCT item) AS named,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(named, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN totals USING (number)
"""
