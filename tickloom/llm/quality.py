"""Document quality classifier using an SVM with Naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Features are scaled by their log-count
ratio between the two classes, the vector is L2-normalised, and a linear hinge-loss model is fitted
by dual coordinate descent (Hsieh et al., 2008).

N-grams are built from both tokens and word shapes. With shapes, a few hundred labels are enough to
generalise patterns such as all caps or repeated words to out-of-vocabulary tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, unique_column_name
from tickloom.llm.examples import labelled_sample, sigmoid
from tickloom.llm.words import (
    as_lists,
    build_byte_classes,
    hash_ngrams,
    hash_strings,
    mix64,
    parent_indices,
    split_words,
)

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_TOKEN_KINDS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\n", rb"\S")
_TOKEN_ORDERS, _SHAPE_ORDERS = (1, 2), (2, 4)

# Coordinate descent stops once no example's projected gradient exceeds this value.
_TOLERANCE = 0.01

# Sigmoid scale: a text exactly on the margin scores 0.95 or 0.05.
_STEEPNESS = 3.0


class QualityModel(NamedTuple):
    """NBSVM parameters: a log-count ratio and a weight per hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    cost: float = 1.0,
    max_examples: int = 5_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on the documents labelled 1 (high quality) or 0 in ``labels``, joined on ``doc_id``.

    Uses at most ``max_examples`` texts and ``max_bytes`` in total; see ``labelled_sample`` for null
    and conflicting labels. Features are extracted on the executors and the model is fitted on the
    driver. ``cost`` is the SVM parameter C, which trades off hinge loss against regularisation. If
    only one class is labelled, every text gets that class. With no labels, every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples, max_bytes)
    features = with_kernel_columns(
        sample,
        lambda texts: [as_lists(*_extract_ngram_features(texts))],
        "ngrams array<int>",
    )
    table = features.select(
        F.xxhash64("text", "label").alias("key"), "label", "ngrams"
    ).toArrow()
    sort_indices = np.argsort(table["key"].to_numpy())
    examples = [table["ngrams"][int(i)].values.to_numpy() for i in sort_indices]
    targets = 2.0 * table["label"].to_numpy()[sort_indices] - 1.0
    ratios = _log_count_ratios(examples, targets)
    weights, bias = _fit_linear_svm(examples, targets, ratios, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (from 0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the
    same score and other columns may have any type. A null or empty text is scored on the bias
    alone. Empty input returns no rows, and existing columns with the output names are overwritten.
    """

    def score_chunk(texts: pa.Array) -> list[np.ndarray]:
        scores = _score_texts(texts, model)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_kernel_columns(docs, score_chunk, "score double, predicted int")


def filter_high_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, preserving the input schema."""
    prediction_col = unique_column_name(docs, "is_good")
    classified = with_kernel_columns(
        docs,
        lambda texts: [_score_texts(texts, model) >= 0.5],
        f"{prediction_col} boolean",
    )
    return classified.filter(prediction_col).drop(prediction_col)


def _score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    ngrams, offsets = _extract_ngram_features(texts)
    text_indices = parent_indices(offsets)
    feature_values = model.ratios[ngrams]
    norms = np.sqrt(
        np.bincount(text_indices, feature_values * feature_values, len(texts))
    )
    dot_products = np.bincount(
        text_indices, feature_values * model.weights[ngrams], len(texts)
    )
    return sigmoid(_STEEPNESS * (dot_products / np.where(norms, norms, 1) + model.bias))


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, with per-text offsets."""
    tokens, offsets, _ = split_words(texts, _TOKEN_KINDS, lower=False)
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    token_hashes = hash_strings(pc.utf8_lower(encoded.dictionary))
    words = token_hashes[codes]
    shapes = _word_shapes(encoded.dictionary, token_hashes)[codes]
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = words[1:] == words[:-1]
    is_repeat[offsets] = False
    shapes += is_repeat[:-1]

    keys = []
    for sequence, orders in ((words, _TOKEN_ORDERS), (shapes, _SHAPE_ORDERS)):
        for order in orders:
            hashes, feature_offsets = hash_ngrams(sequence, offsets, order)
            features = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
            keys.append(parent_indices(feature_offsets) << _FEATURE_BITS | features)
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    feature_offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) << _FEATURE_BITS
    )
    return unique_keys & (_N_FEATURES - 1), feature_offsets


def _word_shapes(tokens: pa.Array, token_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's casing and bucketed length. Punctuation keeps its token hash."""
    shapes = np.minimum(pc.utf8_length(tokens).to_numpy() // 3, 4).astype(np.uint64) + 1
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_digit,
    ):
        shapes = shapes << 1 | predicate(tokens).to_numpy(zero_copy_only=False)
    is_word = pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)
    return np.where(is_word, mix64(shapes), token_hashes)


def _log_count_ratios(examples: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Compute each n-gram's positive-to-negative log-count ratio, which is 0 for unseen n-grams."""
    pos_counts, neg_counts = np.zeros((2, _N_FEATURES))
    for ngrams, target in zip(examples, targets):
        (pos_counts if target > 0 else neg_counts)[ngrams] += 1
    if not (pos_counts.any() and neg_counts.any()):
        return np.zeros(_N_FEATURES, np.float32)
    # Smooth with one pseudo-count for the smaller class, scaled proportionally for the larger.
    smoothing = 1 / min(pos_counts.sum(), neg_counts.sum())
    ratios = (pos_counts / pos_counts.sum() + smoothing) / (
        neg_counts / neg_counts.sum() + smoothing
    )
    return np.log(ratios).astype(np.float32)


def _fit_linear_svm(
    examples: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + cost * sum(hinge losses)`` by dual coordinate descent."""
    vectors = [
        ratios[ngrams] / (np.linalg.norm(ratios[ngrams]) or 1) for ngrams in examples
    ]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            ngrams, vector, target = examples[i], vectors[i], targets[i]
            gradient = target * (weights[ngrams] @ vector + bias) - 1
            new_dual = min(max(duals[i] - gradient / (vector @ vector + 1), 0.0), cost)
            if new_dual != duals[i]:
                step, duals[i] = (new_dual - duals[i]) * target, new_dual
                weights[ngrams] += step * vector
                bias += step
                max_violation = max(max_violation, abs(gradient))
    return weights, float(bias)
