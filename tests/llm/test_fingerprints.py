import os
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import column, documents, random_text
from tests.support import create_df
from tickloom.llm.fingerprints import (
    common_extensions,
    fingerprint,
    fingerprint_similarity,
)


def test_fingerprint_depends_only_on_text(spark):
    long_text = random_text(1, 200_000)
    texts = ["a", "a\0", "\0a", "😀", "", None, long_text, "a", long_text]
    texts.append(long_text[:500_000] + "?" + long_text[500_001:])
    fingerprints = column(fingerprint(documents(spark, texts)), "fingerprint")
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        0,
        6,
        9,
    ]
    assert len(fingerprints[6]) < 1300


def test_common_extensions_match_direct_comparison(spark):
    rng = random.Random(2)
    rows = []
    for doc_id in range(400):
        text, other_text = (
            "".join(rng.choices("a😀", [12, 1], k=rng.randrange(60))) for _ in "12"
        )
        rows.append((doc_id, text, rng.randint(0, 65), other_text, rng.randint(0, 10)))
    expected = [len(os.path.commonprefix([a[i:], b[j:]])) for _, a, i, b, j in rows]
    rows += [(400, None, 0, "a", 0), (401, "a", None, "a", 0), (402, "aa", -1, "aa", 0)]
    schema = "doc_id bigint, text string, start bigint, other_text string, other_start bigint"
    assert (
        column(common_extensions(create_df(spark, rows, schema)), "extension")
        == expected + [0] * 3
    )
    assert max(expected) > 20


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    cases = [
        ("", "", 1),
        (None, "", 1),
        ("same", "same", 1),
        ("", "x", 0),
        ("abcd", "wxyz", 0),
        ("abcdefgh", "abcd1234", 4 / 8),
        ("abcdefgh", "abc12fgh", 6 / 8),
        ("aaaa", "aaaaaaaa", 4 / 8),
        ("x" * 19 + "a", "x" * 19 + "b", 16 / 20),
        ("é" * 4096 + "a" * 904, "é" * 4096 + "b" * 904, 4096 / 5000),
    ]
    rows = [(i, left, right) for i, (left, right, _) in enumerate(cases)]
    pairs_df = create_df(spark, rows, "doc_id bigint, a string, b string")
    fingerprints_df = fingerprint(pairs_df, {"of_a": "a", "of_b": "b"})
    similarity_df = fingerprints_df.withColumn(
        "alike", fingerprint_similarity(F.col("of_a"), F.col("of_b"))
    )
    assert column(similarity_df, "alike") == pytest.approx(
        [expected for _, _, expected in cases]
    )
