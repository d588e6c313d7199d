import itertools
import random

import numpy as np
import pytest

from tests.llm.support import assert_matches_sql, documents, random_text, shingles
from tests.support import assert_same_rows, create_df
from tickloom.llm.components import connected_components
from tickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickloom.llm.queries import near_duplicate_groups
from tickloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tickloom.llm.sketches import sketch
from tickloom.llm.words import mix64

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(texts, size, threshold_pct):
    shingle_sets = [shingles(text, size) for text in texts]
    component_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label, label == i)
        for i, label in enumerate(component_ids)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            "xyz", k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent", "first_wave"), [(3, 85, 4096), (5, 80, 4)])
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, size, percent, first_wave
):
    rng = random.Random(size)
    variants_without_original = [
        apply_random_edits(random_text(0, 100), 2 + i % 7, rng) for i in range(250)
    ]
    chain = [random_text(1, 120)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    shared_prefix_texts = [
        f"{random_text(2, 90)} {random_text(10 + i, i)}" for i in range(50)
    ]
    short_texts = [
        "a",
        "A",
        "a b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a a a a a a",
        "a " * 50,
    ]
    texts = [
        *variants_without_original,
        *chain,
        *shared_prefix_texts,
        *short_texts,
        "",
        " ",
        None,
        "",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), size, percent, first_wave=first_wave
    )
    assert_same_rows(
        result_df.select(*COLUMNS), brute_force_groups(texts, size, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(102)]
    texts = [" ".join(words), " ".join(words[:87]), " ".join(words[-86:])]
    result_df = find_near_duplicates(documents(spark, texts), 3, 85).select(*COLUMNS)
    assert_same_rows(
        result_df, [(0, 100, 0, True), (1, 85, 0, False), (2, 84, 2, True)]
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (random_text(seed, 80) for seed in range(3))
    rows = [
        (None, text_a, "x"),
        (7, text_a, "b"),
        (7, text_a, "a"),
        (7, text_a, "a"),
        (8, f"{text_a} end", "x"),
    ]
    rows += [
        (7, text_b, "x"),
        (None, text_c, "x"),
        (None, text_c, "x"),
        (1, "", "x"),
        (2, None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string, _key string")
    )
    assert_same_rows(deduplicated_df, [rows[i] for i in (2, 5, 6, 8, 9)])


def test_report_matches_reference_sql(spark, sample_folder):
    report_df = near_duplicate_groups(spark, sample_folder)
    assert_matches_sql(report_df, NEAR_DUPLICATE_GROUPS, sample_folder)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    n_pairs, n_bins = 200, 128
    starts = np.repeat(np.arange(n_pairs) * 2 * size, 2) + np.tile(
        [0, size // 3], n_pairs
    )
    elements = mix64((starts[:, None] + np.arange(size)).astype(np.uint64).ravel())
    sketches = sketch(elements, size * np.arange(2 * n_pairs + 1), n_bins)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.25 / n_bins)


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, 1000 + i) for i in range(1, 2000)
    ]
    labels = dict(
        connected_components(create_df(spark, edges, "a bigint, b bigint")).collect()
    )
    assert len(labels) == 2301 and labels[0] != labels[1000]
    assert all(
        label == labels[0 if node < 1000 else 1000] for node, label in labels.items()
    )
