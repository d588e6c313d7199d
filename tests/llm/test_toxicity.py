"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

import math

import numpy as np
import pytest

from tests.llm.support import column, documents, get_held_out_predictions, random_text
from tests.support import create_df
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import ENGLISH_INSULTS, Lexicon, fit_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def test_matches_obfuscated_terms_and_skips_only_allowlisted_phrases(spark):
    cases = {
        "You IDIOTS!": ["idiot*"],
        "you 1d10t": ["idiot*"],
        "you id!ot": ["idiot*"],
        "what a 1oser": ["loser"],
        "so $tupid": ["stupid"],
        "sсum": ["scum"],
        "m\u200boron": ["moron*"],
        "ｔｒａｓｈ": ["trash"],
        "“stupid$$$”": ["stupid"],
        "Shut\n  up": ["shut up"],
        "the trash can is full": [],
        "a trash-can for trash": ["trash"],
        "shitake with an oxymoron, come closer": [],
    }
    assert column(score_toxicity(documents(spark, cases)), "terms") == list(
        cases.values()
    )


def test_score_is_normalised_by_length(spark):
    lexicon = Lexicon({"bad": 10.0, "very bad": 5.0}, bias=-2.0)
    texts = [
        "bad " * 4 + "x " * 2,
        "bad " * 4 + "x " * 386,
        "very bad " + "x " * 13,
        "",
        None,
    ]
    margins = [
        10 * math.sqrt(4 / 16),
        10 * math.sqrt(4 / 400),
        15 * math.sqrt(1 / 25),
        0,
        0,
    ]
    scored = score_toxicity(documents(spark, texts), lexicon)
    assert column(scored, "score") == pytest.approx(
        [1 / (1 + math.exp(2 - m)) for m in margins]
    )
    assert column(scored, "predicted") == [1, 0, 1, 0, 0]


def test_empty_lexicon_matches_no_terms(spark):
    assert column(
        score_toxicity(documents(spark, ["idiot"]), Lexicon({})), "terms"
    ) == [[]]


def test_fit_lexicon_learns_prefixes_that_match_unseen_suffixes(spark):
    insults = [
        f" grubbl{random_text(i, 1)} snark" if i % 4 == 0 else "" for i in range(200)
    ]
    docs = documents(
        spark, [random_text(i, 40, 300) + insult for i, insult in enumerate(insults)]
    )
    lexicon = fit_lexicon(
        docs,
        create_df(spark, [(i, int(i % 4 == 0)) for i in range(150)], LABELS_SCHEMA),
    )
    assert any(
        term.startswith("grubb") and term.endswith("*") for term in lexicon.weights
    )
    assert column(score_toxicity(docs, lexicon), "predicted") == [
        i % 4 == 0 for i in range(200)
    ]


def test_fit_lexicon_returns_default_for_single_class_labels(spark):
    labels = create_df(spark, [(0, 1), (1, None)], LABELS_SCHEMA)
    assert fit_lexicon(documents(spark, ["a", "b"]), labels) == ENGLISH_INSULTS


def test_held_out_recall_meets_per_class_thresholds(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    predictions = get_held_out_predictions(
        toxicity_scores(spark, folder), folder, "toxic"
    )
    for label, min_recall in ((0, 0.99), (1, 0.93)):
        assert (
            np.mean(
                [y_pred == label for y_true, y_pred in predictions if y_true == label]
            )
            >= min_recall
        )
