"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has ``t`` bins and is filled in up to ``2t`` rounds. Each of the first ``t`` rounds uses a
new hash to assign every element to a bin; round ``t + j`` assigns them all to bin ``j``, so no bin
stays empty. A bin keeps the minimum hash from the earliest round that hit it. Sketching stops once
a set's bins are full, which for a typical text takes one or two rounds instead of ``t`` hashes.

The probability that two sketches match in a bin equals the Jaccard similarity of their sets, and
the number of matching bins satisfies the Chernoff bounds of ``t`` independent MinHashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    distinct_per_text,
    hash_ngrams,
    hash_strings,
    mix64,
    parent_indices,
    split_words,
)

BINS_PER_BAND = 5

_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 16

# Sketch sets in batches, since a chunk of short texts can contain a very large number of them.
_SETS_PER_BATCH = 4096


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of each text's distinct ``size``-word shingles, lowercasing A-Z.

    A text with at least one word but fewer than ``size`` yields a single shingle.
    """
    words, offsets, _ = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    return distinct_per_text(*hash_ngrams(hashes, offsets, size))


def sketch(elements: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one sketch row of ``n_bins`` values for each set of hashed elements."""
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY)
    set_ids = parent_indices(offsets)
    unfilled = np.diff(offsets) > 0
    for round_idx, salt in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        hashed_bins = ((hashes & 0xFFFFFFFF) * np.uint64(n_bins) >> 32).view(np.int64)
        bins = hashed_bins if round_idx < n_bins else round_idx - n_bins
        values = hashes >> _ROUND_BITS | np.uint64(round_idx << (64 - _ROUND_BITS))
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bins, values)
        unfilled[unfilled] = sketches[unfilled].max(axis=1) == _EMPTY
        is_active = unfilled[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def bands_needed(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of LSH bands that meets the false negative rate at this similarity."""
    p_match = similarity**BINS_PER_BAND
    return (
        1
        if p_match == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-p_match))
    )


def band_keys(elements: np.ndarray, offsets: np.ndarray, n_bands: int) -> np.ndarray:
    """Return each set's LSH keys, hashing each band of its sketch together with the band index."""
    keys = np.tile(mix64(np.arange(n_bands, dtype=np.uint64)), (len(offsets) - 1, 1))
    for start in range(0, len(keys), _SETS_PER_BATCH):
        batch = keys[start : start + _SETS_PER_BATCH]
        bounds = offsets[start:][: _SETS_PER_BATCH + 1]
        sketches = sketch(
            elements[bounds[0] : bounds[-1]], bounds, n_bands * BINS_PER_BAND
        )
        for row in range(BINS_PER_BAND):
            batch[:] = mix64(batch + sketches[:, row::BINS_PER_BAND])
    return keys.view(np.int64)
