"""Document fingerprints from polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text computes, for every prefix, the sum of its code points times powers of a
base, modulo a prime. The hash of any span can be derived from two entries of that array, so spans
compare in constant time, and binary search finds the longest common extension of two texts from
any pair of positions.

The hashes are not cryptographic: they resist accidental collisions, but not deliberate ones.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, text_or_empty
from tickloom.llm.expressions import let
from tickloom.llm.words import counts_to_offsets, parent_indices

# (base, prime) for two independent hashes. The product of two residues fits in 63 bits.
_HASH_PARAMS = ((911_382_323, 2**31 - 1), (972_663_749, 2**31 - 19))

# Prefix and suffix lengths whose hashes are stored in a fingerprint: four per power of two.
_CHECKPOINT_LENGTHS = (
    1,
    2,
    3,
    *(step << shift for shift in range(29) for step in (4, 5, 6, 7)),
)
_CHECKPOINT_DIGITS = 8


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Positions are zero-based code point offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._firsts = counts_to_offsets(self.lengths)
        encoded = "".join(texts.to_pylist()).encode("utf-32-le")
        code_points = np.frombuffer(encoded, "<u4").astype(np.int64) + 1
        self._powers = [
            _powers(base, prime, len(code_points) + 1) for base, prime in _HASH_PARAMS
        ]
        self._sums = [
            counts_to_offsets(_mod_prime(code_points * powers[:-1], prime))
            for powers, (_, prime) in zip(self._powers, _HASH_PARAMS)
        ]

    def span(
        self, rows: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return the 62-bit hash of each span, which depends only on content, not position."""
        offset = self._firsts[rows] + start
        total = int(self._firsts[-1])
        hashes = np.zeros(len(offset), np.int64)
        for sums, powers, (base, prime) in zip(self._sums, self._powers, _HASH_PARAMS):
            shifted = (
                (sums[offset + length] - sums[offset])
                % prime
                * powers[total - offset]
                % prime
            )
            hashes = hashes << 31 | shifted * pow(base, -total, prime) % prime
        return hashes

    def common_extension(
        self, start: np.ndarray, other: PrefixHashes, other_start: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension length of each text pair from the given positions."""
        low = np.zeros(len(start), np.int64)
        high = np.minimum(self.room(start), other.room(other_start))
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows] + 1) // 2
            hashes = self.span(rows, start[rows], mid)
            other_positions = other_start[rows]
            is_match = hashes == other.span(rows, other_positions, mid)
            low[rows[is_match]], high[rows[~is_match]] = (
                mid[is_match],
                mid[~is_match] - 1,
            )
        return low

    def room(self, start: np.ndarray) -> np.ndarray:
        """Count each text's remaining code points from ``start``; negative if out of bounds."""
        return np.where(start >= 0, self.lengths - start, -1)


def _mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    return values - values // prime * prime


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        next_powers = powers[: count - len(powers)] * pow(base, len(powers), prime)
        powers = np.concatenate([powers, _mod_prime(next_powers, prime)])
    return powers


def fingerprint(docs: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per ``output: input`` pair in ``columns``.

    The format is ``length:hash:prefixes:suffixes``. The last two parts store the hashes of the
    prefixes and suffixes of 1, 2, ... 8, 10, 12, 14, 16, 20, ... code points, so a fingerprint
    grows logarithmically with text length and ``fingerprint_similarity`` does not need the text.
    Equal texts have equal fingerprints, and null is treated as empty. Rows are processed
    independently and in full, without a shuffle, so other columns are unconstrained. Empty input
    returns no rows, and existing columns with the output names are replaced.
    """
    columns = columns or {"fingerprint": "text"}
    schema = ", ".join(f"`{name}` string" for name in columns)
    texts = map(text_or_empty, columns.values())
    return with_kernel_columns(
        docs, lambda *chunks: list(map(_compute_fingerprints, chunks)), schema, *texts
    )


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    hashes = PrefixHashes(texts)
    offsets = counts_to_offsets(
        np.searchsorted(_CHECKPOINT_LENGTHS, hashes.lengths, side="right")
    )
    rows = parent_indices(offsets)
    checkpoint_lengths = np.take(
        _CHECKPOINT_LENGTHS, np.arange(len(rows)) - offsets[rows]
    )
    prefixes, suffixes = (
        hashes.span(rows, start, checkpoint_lengths).astype(">u4").tobytes().hex()
        for start in (0, hashes.lengths[rows] - checkpoint_lengths)
    )
    full_hashes = hashes.span(np.arange(len(texts)), 0, hashes.lengths)
    bounds = (offsets * _CHECKPOINT_DIGITS).tolist()
    return [
        f"{length}:{full_hash:016x}:{prefixes[start:end]}:{suffixes[start:end]}"
        for length, full_hash, start, end in zip(
            hashes.lengths, full_hashes, bounds, bounds[1:]
        )
    ]


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of the longer text covered by the common prefix and suffix.

    Returns 1 only for equal texts, including empty ones, and null if either fingerprint is null.
    Each common extension is rounded down to a checkpoint length, an error of less than 20%.
    """

    def compare(a: Column, b: Column) -> Column:
        lengths = a[0].cast("long"), b[0].cast("long")
        overlap = _longest_match_length(a[2], b[2]) + _longest_match_length(a[3], b[3])
        return F.least(overlap, *lengths) / F.greatest(*lengths)

    overlap_ratio = let([F.split(left, ":"), F.split(right, ":")], compare)
    return F.when(left == right, 1.0).otherwise(overlap_ratio)


def _longest_match_length(left: Column, right: Column) -> Column:
    """Binary-search for the longest checkpoint length at which both hashes match."""

    def advance(n_matched: Column, stride: Column) -> Column:
        position = (n_matched + stride - 1) * _CHECKPOINT_DIGITS + 1
        left_hash, right_hash = (
            F.substring(side, position, _CHECKPOINT_DIGITS) for side in (left, right)
        )
        return F.when(
            (left_hash == right_hash) & (left_hash != ""), n_matched + stride
        ).otherwise(n_matched)

    strides = [
        1 << bit for bit in reversed(range(len(_CHECKPOINT_LENGTHS).bit_length()))
    ]
    lengths = F.expr(f"array(0L, {', '.join(map(str, _CHECKPOINT_LENGTHS))})")
    return F.get(lengths, F.aggregate(F.lit(strides), F.lit(0), advance))


def common_extensions(pairs: DataFrame) -> DataFrame:
    """Add ``extension``, the length in code points of two texts' longest common extension.

    Reads ``text``, ``start``, ``other_text`` and ``other_start``, with zero-based positions. Two
    spans are equal if and only if ``extension`` is at least their length. Null text is treated as
    empty, and a null or out-of-bounds position returns 0.
    """

    def compute_extensions(
        texts: pa.Array, start: pa.Array, other_texts: pa.Array, other_start: pa.Array
    ) -> list:
        hashes = PrefixHashes(texts)
        other_hashes = PrefixHashes(other_texts)
        return [
            hashes.common_extension(
                start.to_numpy(), other_hashes, other_start.to_numpy()
            )
        ]

    def position_col(name: str) -> Column:
        return F.coalesce(F.col(name).cast("long"), F.lit(-1))

    inputs = text_or_empty(), position_col("start"), text_or_empty("other_text")
    return with_kernel_columns(
        pairs,
        compute_extensions,
        "extension long",
        *inputs,
        position_col("other_start"),
    )
