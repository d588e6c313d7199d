"""Prediction by partial matching (PPM): escape method C (Moffat, 1990) with symbol exclusion.

An n-gram is a byte and its ``order`` preceding bytes, packed into an integer with the predicted
byte least significant. Each level of the context trie is stored as a sorted array of n-grams, so a
node's symbols are contiguous, and dropping an n-gram's oldest byte gives the parent node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import Words, as_lists, counts_to_offsets, raw_bytes

# Sentinel that pads both ends of every text. This byte never occurs in UTF-8.
_BOUNDARY = 0xFF


class TrieLevel(NamedTuple):
    """The distinct n-grams of one order, sorted ascending, with their training counts."""

    grams: np.ndarray
    counts: np.ndarray


def text_grams(words: Words, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return an n-gram per byte and end marker of each space-joined text, plus per-text offsets."""
    space = pa.scalar(" ", words.values.type)
    text_bytes, offsets = raw_bytes(
        pc.binary_join(as_lists(words.values, words.offsets), space)
    )
    padded_bytes = np.insert(text_bytes, np.repeat(offsets, order), _BOUNDARY)
    ngrams = padded_bytes[: len(padded_bytes) - order].astype(np.int64)
    for step in range(1, order + 1):
        ngrams <<= 8
        ngrams |= padded_bytes[step : len(ngrams) + step]
    # Only the first boundary byte after a text is predicted.
    end_indices = offsets[1:] + order * np.arange(len(offsets) - 1)
    padding_indices = (end_indices[:, None] + np.arange(1, order)).ravel()
    return pa.array(np.delete(ngrams, padding_indices)), offsets + np.arange(
        len(offsets)
    )


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram to ``order`` bytes of context."""
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def build_trie_level(ngrams: np.ndarray, counts: np.ndarray, order: int) -> TrieLevel:
    """Aggregate higher-order n-gram counts into the trie level for ``order``."""
    unique_ngrams, inverse_indices = np.unique(
        truncate_context(ngrams[counts > 0], order), return_inverse=True
    )
    totals = np.zeros(len(unique_ngrams), np.int64)
    np.add.at(totals, inverse_indices, counts[counts > 0])
    return TrieLevel(unique_ngrams, totals)


def log_probabilities(ngrams: np.ndarray, trie: list[TrieLevel]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, given trie levels from order 0 up.

    In a context with ``n`` occurrences of ``q`` distinct symbols, a symbol with count ``c`` has
    probability ``c / (n + q)``, and the probability of escaping to the parent is ``q / (n + q)``.
    Symbols seen in a longer context are excluded. An escape from the root falls back to a uniform
    distribution over the bytes not yet excluded.
    """
    log_probs = np.zeros(len(ngrams))
    unresolved = np.ones(len(ngrams), bool)
    excluded_symbols = excluded_occurrences = np.zeros(len(ngrams), np.int64)
    for order, level in reversed(list(enumerate(trie))):
        truncated = truncate_context(ngrams, order)
        context_start, context_end, symbol_start, symbol_end = (
            np.searchsorted(level.grams, key)
            for key in (
                truncated & ~0xFF,
                (truncated | 0xFF) + 1,
                truncated,
                truncated + 1,
            )
        )
        cumulative_counts = counts_to_offsets(level.counts)
        count = cumulative_counts[symbol_end] - cumulative_counts[symbol_start]
        n_symbols = context_end - context_start - excluded_symbols
        n_occurrences = (
            cumulative_counts[context_end]
            - cumulative_counts[context_start]
            - excluded_occurrences
        )
        active = unresolved & (n_symbols > 0)
        numerator = np.where(count > 0, count, n_symbols)
        log_probs[active] += np.log10(
            numerator[active] / (n_occurrences + n_symbols)[active]
        )
        unresolved &= count == 0
        excluded_symbols = context_end - context_start
        if order:
            parent = trie[order - 1]
            parent_positions = np.searchsorted(
                parent.grams, truncate_context(level.grams, order - 1)
            )
            cumulative_counts = counts_to_offsets(parent.counts[parent_positions])
            excluded_occurrences = (
                cumulative_counts[context_end] - cumulative_counts[context_start]
            )
    log_probs[unresolved] -= np.log10(256 - excluded_symbols[unresolved])
    return log_probs
