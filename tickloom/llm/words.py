"""Vectorized word splitting and n-gram hashing for batches of texts, using flat arrays.

Each flat array is paired with ``offsets``: text ``i`` maps to ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def build_byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of its first matching character class, or 0 if none."""
    byte_classes = np.zeros(256, np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        byte_classes[[ord(byte) for byte in re.findall(pattern, bytes(range(256)))]] = (
            class_id
        )
    return byte_classes


NOT_WHITE_SPACE = build_byte_classes(rb"\S")
LETTERS_AND_DIGITS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")


class Words(NamedTuple):
    """Flattened words, per-text offsets, and each word's start byte in the concatenated texts."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-text item counts to offsets."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, byte_classes: np.ndarray = NOT_WHITE_SPACE, lower: bool = True
) -> Words:
    """Split into maximal runs of one byte class, skipping class 0. ``lower`` affects A-Z only."""
    data, offsets = raw_bytes(pc.ascii_lower(texts) if lower else texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    in_word = class_ids != 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(
        data[in_word]
    )
    values = pa.LargeStringArray.from_buffers(len(starts), *buffers)
    return Words(values, np.searchsorted(starts, offsets), starts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. This loops in Python, so deduplicate the input first."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and offsets. A non-empty text shorter than ``n`` yields one n-gram."""
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - n + 1, lengths > 0)
    # Zero-pad each text so that a short text's n-gram does not extend into the next text.
    padded = np.insert(hashes, np.repeat(offsets[1:], n - 1), 0)
    ngram_hashes = np.full(len(padded) - n + 1, n, np.uint64)
    for step in range(n):
        ngram_hashes = mix64(ngram_hashes + padded[step : len(ngram_hashes) + step])
    ngram_offsets = counts_to_offsets(ngram_counts)
    shifts = offsets[:-1] + (n - 1) * np.arange(len(lengths)) - ngram_offsets[:-1]
    return (
        ngram_hashes[np.arange(ngram_offsets[-1]) + np.repeat(shifts, ngram_counts)],
        ngram_offsets,
    )


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, along with their offsets."""
    values = values.copy()
    for part in np.split(values, offsets[1:-1]):
        part.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(is_first)[offsets]
