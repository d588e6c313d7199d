"""Score documents with a byte-level PPM model and a unigram baseline, both trained on the corpus.

After training, each model assigns a fixed log probability to every *unit* (a word or a byte
n-gram), and a document's score is the sum over its units. Neither unit table is pruned, so both
grow with the corpus and stay distributed. The most frequent units are looked up map-side. Only the
remaining rare units go through a shuffle join, which avoids skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, map_chunks, text_or_empty
from tickloom.llm.frequent import most_frequent
from tickloom.llm.ppm import build_trie_level, log_probabilities, text_grams
from tickloom.llm.words import (
    Words,
    as_lists,
    counts_to_offsets,
    parent_indices,
    split_words,
)
from tickloom.sources.storage import materialize

# Maps a batch of tokenized texts to a flat array of units and its per-text offsets.
Units = Callable[[Words], tuple[pa.Array, np.ndarray]]

# Up to this order, the trie's top levels and each branch hold at most 256^3 n-grams for any corpus.
MAX_ORDER = 5


def score_language(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    max_common_units: int = 1 << 18,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end-of-text token is appended.
    Returns one row per input row, with ``doc_id``, ``is_training`` and:

    - ``score``: the log10 probability of the space-joined words and the end-of-text token under PPM
      with ``order`` bytes of context. ``bits_per_byte`` is the corresponding code length per byte.
    - ``base_score``: the log10 probability of the tokens under an add-one smoothed unigram model.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training total).

    A null or empty text has only the end-of-text token. Duplicate rows are counted and scored
    separately, ids may be null, and other columns are ignored. With no training rows, all bytes are
    equally likely and ``base_score`` is 0. Empty input returns no rows. ``max_common_units`` caps
    the word and n-gram lookup tables sent to every task; it does not affect the result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = docs.select("doc_id", text_or_empty().alias("text"), training_flag)
    extract_ngrams = partial(text_grams, order=order)

    words = _count(texts, _word_units, "string").withColumn(
        "log", F.log10(F.col("trained") + 1)
    )
    ngrams = materialize(_score_ngrams(_count(texts, extract_ngrams, "long"), order))
    common_words, common_ngrams = (
        _collect_common_units(units, max_common_units) for units in (words, ngrams)
    )

    def score_common_units(chunk: pa.Array) -> list[pa.Array]:
        tokenized = split_words(chunk)
        return [
            _aggregate_common_units(*_word_units(tokenized), common_words),
            _aggregate_common_units(*extract_ngrams(tokenized), common_ngrams),
        ]

    format_score_type = "struct<n long, known long, log double, rare array<{}>>".format
    scored = with_kernel_columns(
        texts,
        score_common_units,
        f"words {format_score_type('string')}, grams {format_score_type('long')}",
    )
    partial_scores = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    n_end_tokens = partial_scores.filter("is_training").count()
    n_words, n_distinct = (
        words.filter("trained > 0").agg(F.sum("trained"), F.count("*")).first()
    )
    train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)
    n_tokens = F.col("words_n") + 1
    log_count_sum = F.col("words_log") + math.log10(n_end_tokens + 1)
    return _with_rare_units(partial_scores, words=words, grams=ngrams).select(
        "doc_id",
        "is_training",
        n_tokens.alias("n_tokens"),
        (F.col("words_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        F.col("grams_log").alias("score"),
        (-math.log2(10) * F.col("grams_log") / F.col("grams_n")).alias("bits_per_byte"),
    )


def _word_units(words: Words) -> tuple[pa.Array, np.ndarray]:
    return words.values, words.offsets


def _count(texts: DataFrame, extract_units: Units, unit_type: str) -> DataFrame:
    """Count each distinct unit in the training rows (``trained``) and in all rows (``total``)."""

    def count_chunk(chunk: pa.Array, is_training: pa.Array) -> list:
        units, offsets = extract_units(split_words(chunk))
        encoded = units.dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        training_mask = np.repeat(
            is_training.to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        train_counts = np.bincount(codes[training_mask], minlength=n_distinct)
        return [
            encoded.dictionary,
            train_counts,
            np.bincount(codes, minlength=n_distinct),
        ]

    schema = f"unit {unit_type}, trained long, total long"
    partial_counts = map_chunks(
        texts.select("text", "is_training"), count_chunk, schema
    )
    sums = (F.sum(name).alias(name) for name in ("trained", "total"))
    return materialize(partial_counts.groupBy("unit").agg(*sums))


def _score_ngrams(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's ``log`` probability, processing each trie branch independently.

    A branch holds the contexts that share a short suffix. An escape can only leave a branch for the
    top levels of the trie, which are sent to every task.
    """
    depth = (order + 1) // 2
    suffix_mask = (1 << 8 * depth) - 1
    suffix_counts = (
        ngrams.groupBy(F.col("unit").bitwiseAND(suffix_mask)).sum("trained").toArrow()
    )
    top_levels = [
        build_trie_level(*(c.to_numpy() for c in suffix_counts.columns), level)
        for level in range(depth)
    ]

    def score_branch(branch: pa.Table) -> pa.Table:
        units = branch["unit"].to_numpy()
        train_counts = branch["trained"].to_numpy()
        trie = top_levels + [
            build_trie_level(units, train_counts, level)
            for level in range(depth, order + 1)
        ]
        return branch.drop_columns("branch").append_column(
            "log", [log_probabilities(units, trie)]
        )

    branches = ngrams.withColumn(
        "branch", F.shiftright("unit", 8).bitwiseAND(suffix_mask)
    )
    schema = "unit long, trained long, total long, log double"
    return branches.groupBy("branch").applyInArrow(score_branch, schema)


def _collect_common_units(units: DataFrame, limit: int) -> pa.Table:
    common_units = most_frequent(units, "total", limit)
    return (
        common_units.selectExpr("unit", "trained > 0 AS known", "log")
        .toArrow()
        .combine_chunks()
    )


def _aggregate_common_units(
    units: pa.Array, offsets: np.ndarray, common_units: pa.Table
) -> pa.Array:
    """Return each text's unit count, the sums over its common units, and its list of rare units."""
    matches = pc.index_in(units, common_units["unit"].cast(units.type).combine_chunks())
    lookup_indices = matches.fill_null(len(common_units)).to_numpy()
    is_known = np.append(common_units["known"].to_numpy(), False)[lookup_indices]
    log_scores = np.append(common_units["log"].to_numpy(), 0.0)[lookup_indices]
    rare_indices = np.flatnonzero(lookup_indices == len(common_units))
    fields = {
        "n": np.diff(offsets),
        "known": np.diff(counts_to_offsets(is_known)[offsets]),
        "log": np.bincount(parent_indices(offsets), log_scores, len(offsets) - 1),
        "rare": as_lists(
            units.take(rare_indices), np.searchsorted(rare_indices, offsets)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _with_rare_units(partial_scores: DataFrame, **unit_tables: DataFrame) -> DataFrame:
    """Join in the rare units to get the totals ``<name>_n``, ``<name>_known`` and ``<name>_log``."""
    result = partial_scores
    for name, units in unit_tables.items():
        rare_units = partial_scores.select(
            "row", F.explode(f"{name}.rare").alias("unit")
        ).join(units, "unit")
        rare_sums = rare_units.groupBy("row").agg(
            F.count_if(F.col("trained") > 0).alias("known"), F.sum("log").alias("log")
        )
        total_columns = {f"{name}_n": F.col(f"{name}.n")} | {
            f"{name}_{field}": F.col(f"{name}.{field}") + F.zeroifnull(field)
            for field in ("known", "log")
        }
        result = (
            result.join(rare_sums, "row", "left")
            .withColumns(total_columns)
            .drop(name, "known", "log")
        )
    return result
