import math
import random
import re
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, assert_matches_sql, documents
from tests.support import assert_same_rows, create_df
from tickloom.llm.decontamination import find_contamination, remove_contamination
from tickloom.llm.queries import benchmark_leaks
from tickloom.llm.queries_sql import BENCHMARK_LEAKS
from tickloom.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items, window, coverage):
    words = extract_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item)) for item_id, item in items
    ):
        size = max(1, min(window, math.ceil(coverage * len(item_words))))
        ngrams = [item_words[i : i + size] for i in range(len(item_words) - size + 1)]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_finds_longest_matches(items, text):
    automaton = SuffixAutomaton(items)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths
    assert len(automaton.length) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    ("window", "coverage", "block_bytes"), [(5, 1.0, 1 << 20), (6, 0.7, 300)]
)
def test_contamination_matches_brute_force(spark, window, coverage, block_bytes):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(rng.choices(["a ", "B, ", "b_", "é\n", "7 ", "É-"], k=n_words))

    items = [(i, make_text(rng.randint(3, 14))) for i in range(30)]
    items += [(100, items[0][1]), items[1], (2, make_text(6))]
    items += [(None, make_text(3)), (40, None), (41, "?")]
    texts = [
        f"{make_text(rng.randrange(40))} other {make_text(9)}" for _ in range(150)
    ] + ["", None]
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window, coverage, block_bytes
    )
    expected = [
        (i, *brute_force_contamination(text, items, window, coverage))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert 20 < sum(row[2] > 0 for row in expected) < 150


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_df(
        spark, [(0, "x one two"), (1, ""), (2, "three x")], "doc_id bigint, text string"
    )
    result_df = find_contamination(
        docs.coalesce(1), create_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    )
    assert result_df.filter("n_hit > 0").isEmpty()


def test_removal_repeats_until_no_contamination_remains(spark):
    benchmark_df = create_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    texts = [
        "Über: One, two THREE. Rest",
        "a one one two three two three b",
        "(one two three)",
    ]
    cleaned_df = remove_contamination(
        documents(spark, [*texts, "one  two", "", None]), benchmark_df
    )
    expected = [
        (0, "Über: \n. Rest"),
        (1, "a \n b"),
        (3, "one  two"),
        (4, ""),
        (5, None),
    ]
    assert_same_rows(cleaned_df, expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_removes_overlapping_and_nested_matches_across_blocks(spark, block_bytes):
    items = ["a b c", "c d e", "e f g", "g h i", "j k l", "m n o"]
    nested = [
        f"x {outer[:2]}{inner}{outer[1:]} y"
        for outer, inner in permutations(items[::2], 2)
    ]
    docs = documents(
        spark, ["x a b c d e f g h i y", *nested, "m j k l n o", "a c", None]
    )
    benchmark_df = create_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    cleaned_df = remove_contamination(docs, benchmark_df, block_bytes=block_bytes)
    assert_same_rows(
        cleaned_df, [*((i, "x \n y") for i in range(7)), (8, "a c"), (9, None)]
    )


def test_report_matches_reference_sql(spark, sample_folder):
    report_df = benchmark_leaks(spark, sample_folder)
    assert_matches_sql(report_df, BENCHMARK_LEAKS, sample_folder)
    assert not report_df.filter("contaminated").isEmpty()
