"""Randomness tests for short tokens, implemented as column expressions.

Each test's null hypothesis is that the token's characters are drawn independently and uniformly
from its encoding's alphabet. Keys and digests pass; words, names and paths fail.
"""

from __future__ import annotations

import math
import operator
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.expressions import let

# Common key encodings, smallest alphabet first. The first to cover a token's characters is used.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHAR_CLASSES = {"0": digits, "A": ascii_uppercase, "a": ascii_lowercase, "+": "+/-_"}

# A token may be an entire embedded file, so it is split into characters one chunk at a time.
# Consecutive chunks overlap by one character.
_OVERLAPPING_CHUNK_PATTERN = "(?=(.{2,1025})).{1,1024}"

# Abramowitz and Stegun 7.1.26, for the complementary error function; highest power first.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)


def infer_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if none matches."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
            for name, alphabet in ENCODINGS.items()
        )
    )


def p_values(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for a token of at least two characters.

    ``symbols`` and ``classes`` are chi-squared uniformity tests, per character and per character
    class (digit, uppercase, lowercase, punctuation). ``runs`` is a runs test on those classes, and
    ``serial`` tests the lag-1 serial correlation of the character values.
    """

    def run_tests(alphabet: Column, classes: Column, n: Column) -> Column:
        size = F.length(alphabet)
        symbols = F.split(alphabet, "")
        class_probs = F.transform(
            F.lit(list(_CHAR_CLASSES)),
            lambda c: _count(_to_char_classes(alphabet), c) / size,
        )
        return let(
            [class_probs],
            lambda probs: F.struct(
                _chi_squared_p_value(
                    token, symbols, F.array_repeat(1 / size, size), n
                ).alias("symbols"),
                _chi_squared_p_value(
                    classes, F.lit(list(_CHAR_CLASSES)), probs, n
                ).alias("classes"),
                _runs_p_value(classes, probs, n).alias("runs"),
                _serial_correlation_p_value(token, alphabet, n).alias("serial"),
            ),
        )

    alphabets = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    return let(
        [alphabets[encoding], _to_char_classes(token), F.length(token).cast("double")],
        run_tests,
    )


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values with a Bonferroni correction, since the tests are not independent."""
    test_names = ("symbols", "classes", "runs", "serial")
    min_p = let(
        [p_values(token, encoding)],
        lambda p: F.least(*(p[name] for name in test_names)),
    )
    return F.least(F.lit(1.0), len(test_names) * min_p)


def _to_char_classes(text: Column) -> Column:
    labels = "".join(label * len(chars) for label, chars in _CHAR_CLASSES.items())
    return F.translate(text, "".join(_CHAR_CLASSES.values()), labels)


def _count(text: Column, character: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, character))


def _array_sum(values: Column) -> Column:
    return F.aggregate(F.array_compact(values), F.lit(0.0), operator.add)


def _chi_squared_p_value(
    text: Column, categories: Column, probs: Column, n: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""

    def chi_squared_term(category: Column, prob: Column) -> Column:
        return F.when(
            prob > 0, F.pow(_count(text, category) - n * prob, 2) / (n * prob)
        )

    def p_value(terms: Column) -> Column:
        dof = F.size(terms) - 1
        variance = 2 / (9 * dof)
        return _upper_tail(
            (F.cbrt(_array_sum(terms) / dof) - 1 + variance) / F.sqrt(variance)
        )

    return let(
        [F.array_compact(F.zip_with(categories, probs, chi_squared_term))], p_value
    )


def _runs_p_value(classes: Column, probs: Column, n: Column) -> Column:
    run_pattern = "|".join(f"{re.escape(label)}+" for label in _CHAR_CLASSES)
    n_same_pairs = n - F.length(F.regexp_replace(classes, run_pattern, "r"))

    def p_value(p_pair: Column, p_triple: Column) -> Column:
        variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
            p_triple - p_pair * p_pair
        )
        return 2 * _upper_tail(
            F.abs(n_same_pairs - (n - 1) * p_pair) / F.sqrt(variance)
        )

    squares = F.transform(probs, lambda p: p * p)
    cubes = F.transform(probs, lambda p: p * p * p)
    return let([_array_sum(squares), _array_sum(cubes)], p_value)


def _serial_correlation_p_value(token: Column, alphabet: Column, n: Column) -> Column:
    size = F.length(alphabet)

    def sum_lag_products(values: Column) -> Column:
        return _array_sum(
            F.transform(values, lambda value, i: value * F.get(values, i + 1))
        )

    def sum_chunk(chunk: Column) -> Column:
        centred = F.transform(
            F.split(chunk, ""), lambda c: F.instr(alphabet, c) - (size + 1) / 2
        )
        return let([centred], sum_lag_products)

    total = _array_sum(
        F.transform(
            F.regexp_extract_all(token, F.lit(_OVERLAPPING_CHUNK_PATTERN)), sum_chunk
        )
    )
    return 2 * _upper_tail(F.abs(total) / ((size * size - 1) / 12 * F.sqrt(n - 1)))


def _upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / math.sqrt(2) * F.abs(z))
        series = F.aggregate(
            F.lit(list(_ERFC_TERMS)), F.lit(0.0), lambda acc, a: (acc + a) * t
        )
        tail_prob = series * F.exp(-z * z / 2) / 2
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let([z_score], survival_function)
