import numpy as np
import pytest

from tests.llm.support import (
    column,
    documents,
    get_held_out_predictions,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df
from tickloom.llm import quality
from tickloom.llm.examples import labelled_sample
from tickloom.llm.quality import fit_quality, score_quality
from tickloom.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def test_held_out_recall_is_high_for_both_classes(spark, sample_folder):
    predictions = get_held_out_predictions(
        quality_scores(spark, sample_folder), sample_folder, "quality"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    baseline = quality_scores(spark, sample_folder).toArrow()
    held_out_ids = {row["doc_id"] for row in baseline.to_pylist() if row["held_out"]}
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids), 0)
        for row in read_rows(sample_folder, "labels")
    ]
    doc_rows = [
        (row["doc_id"], row["text"], None, None, None)
        for row in read_rows(sample_folder)
    ]
    folder = write_corpus(tmp_path, documents=doc_rows[::-1], labels=flipped_labels)
    assert_same_rows(quality_scores(spark, folder), baseline)


def test_svm_converges_to_maximum_margin():
    # By symmetry the bias is 0, and the minimum-norm weights with unit margins are 1 and -1.
    examples = [np.array([0]), np.array([0]), np.array([1]), np.array([1])]
    weights, bias = quality._fit_linear_svm(
        examples, np.array([1, 1, -1, -1]), np.ones(2), cost=100
    )
    assert [*weights, bias] == pytest.approx([1, -1, 0], abs=0.02)


def test_word_order_alone_can_separate_classes(spark):
    texts = [
        f"{random_text(i, 8)} {'man bites dog' if i % 2 else 'dog bites man'}"
        for i in range(60)
    ]
    docs = documents(spark, texts)
    model = fit_quality(
        docs, create_df(spark, [(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    )
    assert column(score_quality(docs, model), "predicted") == [i % 2 for i in range(60)]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, ["some words", "other words", "", None])
    scored_df = score_quality(
        docs, fit_quality(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert column(scored_df, "predicted") == [predicted] * 4
    assert labels or column(scored_df, "score") == [0.5] * 4


def test_sample_respects_limits_and_resolves_conflicting_labels(spark):
    docs = documents(spark, ["a", "b", "c", "d", "e" * 100, (None, "f")])
    label_rows = [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 1),
        (None, 1),
        (9, 1),
    ]
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    assert_same_rows(
        labelled_sample(docs, labels_df, "quality", 10, 50), [("a", 0), ("b", 1)]
    )
    assert labelled_sample(docs, labels_df, "quality", 2, 1000).count() == 2
