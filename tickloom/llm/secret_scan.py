"""Detect and redact secrets using only built-in Spark functions.

Three regexes match known secret formats. Any other long token is treated as a secret unless the
randomness tests reject it as ordinary text. Rejection thresholds are fitted over the whole corpus
with the Benjamini-Hochberg procedure (1995), stratified by encoding and log2 length bucket, so
only a small fraction of rejected tokens are expected to be truly random. The false discovery rate
halves as the length doubles, because the tests gain power and missing a long key is more costly.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import text_or_empty
from tickloom.llm.expressions import let, prefix_scan
from tickloom.llm.randomness import combined_p_value, infer_encoding

# Secret kind -> (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

# Below this length the tests cannot distinguish a key from a word.
_MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}"

# P-values are binned on a log2 scale, four bins per halving, to keep the histogram small.
_GRADES_PER_HALVING, _LEAST_P = 4, 1e-30


def fit_p_value_thresholds(docs: DataFrame, level: float = 0.05) -> dict[str, float]:
    """Return each stratum's p-value threshold, at or below which a token is ordinary text.

    ``level`` is the false discovery rate for the shortest tokens. Each distinct token counts once.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    candidates = F.filter(
        F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0), _looks_encoded
    )
    tokens = docs.select(F.explode(candidates).alias("token")).distinct()
    token = F.col("token")
    encoding = F.col("encoding")
    p = F.greatest(combined_p_value(token, encoding), F.lit(_LEAST_P))
    histogram = (
        tokens.withColumn("encoding", infer_encoding(token))
        .filter(encoding.isNotNull())
        .select(
            _stratum(token, encoding).alias("stratum"),
            _length_bucket(token).alias("doublings"),
            F.floor(-_GRADES_PER_HALVING * F.log2(p)).alias("grade"),
        )
        .groupBy("stratum", "doublings", "grade")
        .count()
    )
    window = Window.partitionBy("stratum")
    p_rank = F.sum("count").over(window.orderBy(F.desc("grade")))
    critical_value = (
        level * F.pow(0.5, "doublings") * p_rank / F.sum("count").over(window)
    )
    upper_bound = F.pow(0.5, F.col("grade") / _GRADES_PER_HALVING)
    bins = histogram.select(
        "stratum", upper_bound.alias("p"), critical_value.alias("allowed")
    )
    return dict(bins.filter("p <= allowed").groupBy("stratum").max("p").collect())


def secret_spans(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the secrets in a non-null text as ``(kind, start, end, byte_start, match_start)``.

    Spans are sorted by start, then kind. ``start``, ``end`` and ``match_start`` are zero-based code
    point offsets, with ``end`` exclusive. For an assignment, ``start`` points to the value and
    ``match_start`` to the keyword; for other kinds they are equal. Spans of different kinds may
    overlap, but a random token contained in a pattern's span is omitted.
    """
    entries = (F.lit(part) for entry in thresholds.items() for part in entry)
    threshold_map = F.create_map(*entries).cast("map<string, double>")

    def is_random(token: Column) -> Column:
        def passes_tests(encoding: Column) -> Column:
            threshold = F.try_element_at(threshold_map, _stratum(token, encoding))
            is_above = combined_p_value(token, encoding) > F.coalesce(
                threshold, F.lit(_LEAST_P)
            )
            return encoding.isNotNull() & is_above

        return _looks_encoded(token) & let([infer_encoding(token)], passes_tests)

    def has_min_length(min_len: int):
        return lambda value: F.length(value) >= min_len

    rules = [
        (pattern, group, has_min_length(min_len))
        for pattern, group, min_len in PATTERNS.values()
    ]
    rules.append((_TOKEN_PATTERN, 0, is_random))
    all_spans = F.concat(
        *(_locate_matches(text, rank, *rule) for rank, rule in enumerate(rules))
    )

    def deduplicate(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            return (span["rank"] < len(PATTERNS)) | (span["end"] > prev_end)

        return F.filter(spans, should_keep)

    def with_kind(span: Column) -> Column:
        kind = F.get(F.lit([*PATTERNS, RANDOM_KIND]), span["rank"]).alias("kind")
        offset_fields = ("start", "end", "byte_start", "match_start")
        return F.struct(kind, *(span[name].alias(name) for name in offset_fields))

    deduplicated = let(
        [F.sort_array(all_spans)],
        lambda spans: let([spans, prefix_scan(spans["end"], F.greatest)], deduplicate),
    )
    return F.transform(deduplicated, with_kind)


def find_secrets(docs: DataFrame, level: float = 0.05) -> DataFrame:
    """Add a ``secrets`` column with the result of ``secret_spans`` for each full text.

    The first scan of the corpus fits the thresholds and shuffles only candidate tokens; the second
    finds the spans without a shuffle. Null or empty texts have no spans, duplicate rows get the
    same spans, and other columns are passed through. Empty input gives empty output, and an
    existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", secret_spans(text_or_empty(), fit_p_value_thresholds(docs, level))
    )


def redact_secrets(
    docs: DataFrame, level: float = 0.05, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans.

    No rows are dropped. Texts without secrets, including null or empty ones, are unchanged.
    """
    text = F.col("text").cast("string")

    # Slicing by byte offset takes constant time; slicing by code point would rescan the text.
    def mask_spans(content: Column, starts: Column, max_ends: Column) -> Column:
        def gap_before(start: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            return F.when(
                (i == 0) | (start > prev_end),
                F.substr(content, prev_end + 1, start - prev_end),
            )

        suffix = F.substr(content, F.element_at(max_ends, -1) + 1)
        segments = F.concat(F.transform(starts, gap_before), F.array(suffix))
        return F.array_join(segments.cast("array<string>"), mask)

    def redact(spans: Column) -> Column:
        ends = F.transform(
            spans, lambda span: span["byte_start"] + span["end"] - span["start"]
        )
        bindings = [
            text.cast("binary"),
            spans["byte_start"],
            prefix_scan(ends, F.greatest),
        ]
        return F.when(F.size(spans) > 0, let(bindings, mask_spans)).otherwise(text)

    spans = secret_spans(text_or_empty(), fit_p_value_thresholds(docs, level))
    return docs.withColumn("text", let([spans], redact))


def _looks_encoded(token: Column) -> Column:
    """Check for mixed case or a mix of digits and letters, to exclude plain words and numbers."""
    return token.rlike("[a-z][A-Z]") | (token.rlike("[0-9]") & token.rlike("[A-Za-z]"))


def _length_bucket(token: Column) -> Column:
    return F.length(F.bin(F.floor(F.length(token) / _MIN_TOKEN_LENGTH))) - 1


def _stratum(token: Column, encoding: Column) -> Column:
    return F.concat_ws("/", encoding, _length_bucket(token))


def _locate_matches(
    text: Column, rank: int, pattern: str, group: int, predicate
) -> Column:
    """Return the spans where ``group`` satisfies ``predicate``. The group must end the match.

    Spark does not expose match offsets, so they are computed as cumulative match and gap lengths.
    """

    def build_spans(
        matches: Column, values: Column, ends: Column, byte_ends: Column
    ) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            end, length = F.get(ends, i), F.length(value)
            fields = {
                "start": end - length,
                "rank": F.lit(rank),
                "end": end,
                "byte_start": F.get(byte_ends, i) - length,
                "match_start": end - F.length(F.get(matches, i)),
            }
            span = F.struct(*(field.alias(name) for name, field in fields.items()))
            return F.when(value.isNotNull(), span)

        return F.array_compact(F.transform(values, build_span))

    def locate(matches: Column, values: Column, segments: Column) -> Column:
        ends = prefix_scan(F.transform(segments, lambda s: F.length(s)), operator.add)
        byte_ends = prefix_scan(
            F.transform(segments, lambda s: F.octet_length(s)), operator.add
        )
        return let([matches, values, ends, byte_ends], build_spans)

    def locate_if_any(matches: Column, values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segments = F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match))
        has_secret = F.exists(values, lambda value: value.isNotNull())
        return F.when(has_secret, let([matches, values, segments], locate)).otherwise(
            F.array()
        )

    def extract_secret(match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.when(predicate(value), value)

    return let(
        [F.regexp_extract_all(text, F.lit(pattern), 0)],
        lambda matches: let(
            [matches, F.transform(matches, extract_secret)], locate_if_any
        ),
    )
