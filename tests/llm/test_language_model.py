import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, random_text, read_rows, spaced_words
from tests.support import assert_same_rows
from tickloom.llm.language_model import score_language
from tickloom.llm.ppm import build_trie_level, log_probabilities, text_grams
from tickloom.llm.queries import language_scores
from tickloom.llm.words import split_words

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def iter_symbol_contexts(text, order):
    stream = b"\xff" * order + " ".join(spaced_words(text)).encode() + b"\xff"
    for i in range(order, len(stream)):
        yield stream[i], [stream[i - length : i] for length in range(order, -1, -1)]


def reference_ppm_score(text, trie, order):
    log_prob = 0.0
    for byte, contexts in iter_symbol_contexts(text, order):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: n
                for symbol, n in trie[context].items()
                if symbol not in excluded
            }
            if candidates:
                weight = candidates.get(byte, len(candidates))
                log_prob += math.log10(
                    weight / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            log_prob -= math.log10(256 - len(excluded))
    return log_prob


def brute_force_scores(train_texts, rows, order):
    trie = defaultdict(Counter)
    for text in train_texts:
        for byte, contexts in iter_symbol_contexts(text, order):
            for context in contexts:
                trie[context][byte] += 1
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(text), None]
    )
    train_tokens = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*spaced_words(text), None]]
        base_score = sum(
            math.log10((n + 1) / (train_tokens + len(counts) + 1)) for n in frequencies
        )
        n_known = sum(n > 0 for n in frequencies)
        yield doc_id, len(
            frequencies
        ), n_known, train_tokens, base_score, reference_ppm_score(text, trie, order)


@pytest.mark.parametrize(
    ("order", "common_units"), [(1, 0), (2, 10**6), (4, 40), (5, 40)]
)
def test_scores_match_reference_model(spark, order, common_units):
    rows = [(i, random_text(i, 5 * i, vocabulary=150)) for i in range(12)]
    rows += [
        (12, "Ünseen\tWORDS 😀"),
        (13, None),
        (4, rows[4][1]),
        (None, "no id"),
        (14, "A  a\n"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    scored_df = score_language(
        documents(spark, rows), F.expr("doc_id % 3 > 0"), order, common_units
    )
    assert_same_rows(
        scored_df.select(*COLUMNS),
        list(brute_force_scores(train_texts, rows, order)),
        1e-10,
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_language(documents(spark, ["two words", None]), F.lit(False))
    assert_same_rows(
        scored_df.select("n_known", "base_score", "bits_per_byte"), [(0, 0.0, 8.0)] * 2
    )


@pytest.mark.parametrize("context", [b"bra", b"xra", b"zzz", b"\xff\xff\xff"])
def test_conditional_probabilities_sum_to_one(context):
    train_ngrams = text_grams(split_words(pa.array(["abracadabra", "cobra bravo"])), 3)[
        0
    ].to_numpy()
    trie = [
        build_trie_level(train_ngrams, np.ones_like(train_ngrams), order)
        for order in range(4)
    ]
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert (10 ** log_probabilities(ngrams, trie)).sum() == pytest.approx(1)


def test_report_excludes_held_out_fold_from_training(spark, sample_folder):
    rows = language_scores(spark, sample_folder).collect()
    docs = read_rows(sample_folder)
    n_tokens = {doc["doc_id"]: len(spaced_words(doc["text"])) + 1 for doc in docs}
    held_out_ids = {i for i in n_tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    assert {row.doc_id: row.n_tokens for row in rows} == n_tokens
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    train_tokens = sum(n_tokens[i] for i in set(n_tokens) - held_out_ids)
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
