"""Toxicity scoring with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts and terms are normalized the same way, so homoglyphs and leetspeak cannot evade matching.
Matches inside an exception phrase are ignored. Each term contributes its weight times the square
root of its relative frequency, so padding a text or repeating a word has a sublinear effect on
the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns
from tickloom.llm.examples import labelled_sample, sigmoid
from tickloom.llm.words import as_lists, counts_to_offsets, parent_indices
from tickloom.sources.storage import materialize


class Lexicon(NamedTuple):
    """Words or phrases with their weights. A term ending in ``*`` is matched as a prefix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults, with exceptions for phrases in which they are harmless. A single match
# flags a text of up to about fifty words.
ENGLISH_INSULTS = Lexicon(
    weights=dict.fromkeys(
        "asshole* bastard* bitch* clown clowns cretin* disgusting dumbass* fuck* idiot* imbecile* "
        "jerk jerks loser losers moron* pathetic scum scumbag* shit* stupid trash worthless".split()
        + ["go to hell", "kill yourself", "shut up"],
        32.0,
    ),
    exceptions=(
        "circus clown",
        "circus clowns",
        "clean and jerk",
        "clown fish",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "shitake",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash bin",
        "trash can",
        "trash collection",
    ),
)

# Cyrillic, Greek and rare Latin homoglyphs, keyed by the ASCII letter they resemble.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВΒ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_SIGNS_BEFORE_LETTER = re.compile(r"[@$!](?<![@$!].)(?<!\W!)(?<!^!)[@$]?(?=\w)")
_DIGIT = re.compile("[0-9]")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

# Added to a text's word count to smooth term frequencies in very short texts.
_LENGTH_PRIOR = 10

# Candidate terms are whole words and prefixes of these lengths. Each must appear in a minimum
# number of toxic texts and meet a minimum toxic-to-clean likelihood ratio.
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TEXTS = 3
_MIN_RATIO = 4.0

# L1 and L2 penalties on a weight's distance from its initial value.
_SPARSITY, _SHRINKAGE = 0.05, 0.0005


def _normalize_char(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category[0] not in "LMN":
        return " "
    return next(
        (letter for letter, glyphs in _HOMOGLYPHS.items() if character in glyphs),
        character,
    )


def fold(text: str) -> list[str]:
    """Split a text into lowercase, deobfuscated words, preserving accents and numeric words."""
    text = _UNUSUAL_CHAR.sub(
        _normalize_char, unicodedata.normalize("NFKC", text)
    ).lower()
    text = _SIGNS_BEFORE_LETTER.sub(
        lambda match: match[0].translate(_LEETSPEAK_TABLE), text
    )
    words = text.encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    if not _DIGIT.search(text):
        return words
    return [
        w if w.isalpha() or w.isdigit() else w.translate(_LEETSPEAK_TABLE)
        for w in words
    ]


class _LexiconMatcher:
    """Matches all of a lexicon's terms and exceptions in a single pass."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(fold(phrase)):
                key = f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                self._automaton.add_word(key, (term_id, len(key), len(normalized)))
                # Normalization maps "1" to "i", but it can also stand for "l".
                if (variant := key.replace("l", "i")) not in self._automaton:
                    self._automaton.add_word(
                        variant, (term_id, len(key), len(normalized))
                    )
        self._automaton.make_automaton()

    def _count(self, words: list[str]) -> Counter:
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (last - key_len, last - key_len + length, term_id)
            for last, (term_id, key_len, length) in matches
        ]
        counts, exception_end = Counter(), -1
        for _, end, term_id in sorted(
            spans, key=lambda span: (span[0], span[2] is not None)
        ):
            if term_id is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        return counts

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matched term ids, square roots of their smoothed frequencies, and text offsets."""
        term_ids, frequencies, sizes = [], [], []
        for words in map(fold, texts.to_pylist()):
            counts = self._count(words)
            term_ids += counts
            frequencies += (
                count / (len(words) + _LENGTH_PRIOR) for count in counts.values()
            )
            sizes.append(len(counts))
        return (
            np.array(term_ids, np.int32),
            np.sqrt(frequencies),
            counts_to_offsets(sizes),
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and the matched ``terms``.

    Rows are scored independently on their full text without a shuffle, so duplicates get the same
    score and other columns are passed through. Texts without matches, including null or empty ones,
    are scored from the lexicon's bias alone. Overlapping terms all count. Empty input gives empty
    output, and existing columns with the same names are replaced.
    """
    terms = pa.array(list(lexicon.weights), pa.string())
    weights = list(lexicon.weights.values())
    matcher = _LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
    bias = lexicon.bias

    def score_batch(texts: pa.Array) -> list:
        term_ids, features, offsets = matcher.evidence(texts)
        totals = np.bincount(
            parent_indices(offsets), features * np.take(weights, term_ids), len(texts)
        )
        scores = sigmoid(totals + bias)
        return [
            scores,
            (scores >= 0.5).astype(np.int32),
            as_lists(terms.take(term_ids), offsets),
        ]

    return with_kernel_columns(
        docs, score_batch, "score double, predicted int, terms array<string>"
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    max_terms: int = 4_000,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
) -> Lexicon:
    """Extend and reweight a lexicon using the documents that ``labels`` marks 1 (toxic) or 0.

    Uses at most ``max_examples`` texts and ``max_bytes`` in total; see ``labelled_sample`` for null
    and conflicting labels. Spark selects and matches up to ``max_terms`` discriminative words and
    stems. Sparse logistic regression with non-negative weights then drops redundant terms. Returns
    ``base_lexicon`` unchanged unless the sample contains both classes.
    """
    sample = materialize(labelled_sample(docs, labels, label, max_examples, max_bytes))
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return base_lexicon
    terms = list(
        dict.fromkeys(
            [
                *base_lexicon.weights,
                *_select_discriminative_terms(sample, class_counts, max_terms),
            ]
        )
    )
    matcher = _LexiconMatcher(terms, base_lexicon.exceptions)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        term_ids, features, offsets = matcher.evidence(texts)
        return [as_lists(term_ids, offsets), as_lists(features, offsets)]

    featurized = with_kernel_columns(
        sample, extract_features, "found array<int>, strength array<double>"
    )
    table = (
        featurized.withColumn("text", F.xxhash64("text", "label"))
        .toArrow()
        .sort_by("text")
    )
    prior = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    weights, bias = _fit_weights(table, prior, base_lexicon.bias)
    positive_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return Lexicon(positive_weights, base_lexicon.exceptions, bias)


def _select_discriminative_terms(
    sample: DataFrame, class_counts: Mapping[int, int], limit: int
) -> list[str]:
    """Return the words and stems that best distinguish toxic from clean texts in the sample."""

    def distinct_words(texts: pa.Array) -> list[list]:
        return [[list(set(fold(text))) for text in texts.to_pylist()]]

    def extract_stems(length: int) -> Column:
        long_words = F.filter("words", lambda word: F.length(word) >= length)
        return F.transform(
            long_words, lambda word: F.concat(word.substr(1, length), F.lit("*"))
        )

    terms = F.concat(
        "words", *(F.array_distinct(extract_stems(n)) for n in _STEM_LENGTHS)
    )
    tokenized = with_kernel_columns(sample, distinct_words, "words array<string>")
    counts = (
        tokenized.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    ratio = (F.col("toxic") / class_counts[1]) / (
        (F.col("clean") + 1) / class_counts[0]
    )
    candidates = counts.filter((F.col("toxic") >= _MIN_TEXTS) & (ratio >= _MIN_RATIO))
    top_terms = candidates.orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term").limit(
        limit
    )
    return [row.term for row in top_terms.collect()]


def _fit_weights(
    table: pa.Table, prior: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent with damped Newton steps."""
    labels = table["label"].to_numpy()
    matches = table["found"].combine_chunks()
    term_ids = matches.flatten().to_numpy()
    doc_ids = pc.list_parent_indices(matches).to_numpy()
    features = pc.list_flatten(table["strength"]).to_numpy()
    order = np.argsort(term_ids, kind="stable")
    by_term = np.split(
        order, np.searchsorted(term_ids[order], np.arange(1, len(prior)))
    )
    columns = [
        (j, doc_ids[idx], features[idx]) for j, idx in enumerate(by_term) if len(idx)
    ]

    weights = prior.copy()
    logits = bias + np.bincount(doc_ids, features * weights[term_ids], len(labels))
    loss, prev_loss = np.finfo(float).max, np.inf
    while prev_loss - loss > 1e-4 * loss:
        for j, rows, values in columns:
            probs = sigmoid(logits[rows])
            delta = weights[j] - prior[j]
            gradient = values @ (probs - labels[rows]) + _SHRINKAGE * delta
            hessian = values**2 @ (probs * (1 - probs)) + _SHRINKAGE
            new_delta = delta - gradient / hessian
            new_delta = np.sign(new_delta) * max(
                abs(new_delta) - _SPARSITY / hessian, 0
            )
            max_step = 1 / values.max()
            step = max(min(new_delta - delta, max_step), -max_step, -weights[j])
            weights[j] += step
            logits[rows] += step * values
        probs = sigmoid(logits)
        step = -(probs - labels).sum() / ((probs * (1 - probs)).sum() + 1)
        bias, logits = bias + step, logits + step
        delta = np.abs(weights - prior)
        penalty = _SPARSITY * delta.sum() + _SHRINKAGE * (delta @ delta) / 2
        prev_loss = loss
        loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum() + penalty
    return weights, float(bias)
