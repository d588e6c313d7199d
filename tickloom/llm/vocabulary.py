"""BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import heapq
import itertools
import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tickloom.llm.words import as_lists, counts_to_offsets, parent_indices, raw_bytes

# Pipeline steps the tokenizer file must declare. The split pattern is read from the file.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]

# Words up to this many bytes are merged as a batch, with one NumPy pass per merge step.
SHORT_WORD_BYTES = 64

# Separator between text chunks that are concatenated and split in a single pass.
_BREAK = "\n"

_BEYOND_LATIN = regex.compile(r"[^\x00-\u024f]")
_WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")


def _byte_characters() -> list[str]:
    """Return the byte-level alphabet: Latin-1 for visible bytes, U+0100 onwards for the rest."""
    fallback = itertools.count(256)
    return [
        chr(b) if chr(b).isprintable() and b != 32 else chr(next(fallback))
        for b in range(256)
    ]


def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether a character may be classified differently across Unicode versions."""
    legacy = unicodedata.ucd_3_2_0.category(character)
    current = unicodedata.category(character)
    return (legacy == "Cn" or legacy != current) and bool(
        _WORD_CHARACTER.match(character)
    )


def group_ids_by_word(word_idx: np.ndarray, ids: np.ndarray, n_words: int) -> pa.Array:
    """Group token ids into one list per word, preserving their order within each word."""
    grouped_ids = ids[np.argsort(word_idx, kind="stable")].astype(np.int32)
    return as_lists(
        grouped_ids, counts_to_offsets(np.bincount(word_idx, minlength=n_words))
    )


class Vocabulary:
    """Pre-tokenizes text and applies BPE merges, matching ``tokenizers`` exactly."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        norm_steps = (spec["normalizer"] or {}).get("normalizers", [])
        split_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            [step["type"] for step in norm_steps + split_steps]
            != _NORMALIZERS + _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("normalized", "single_word")
            )
            or any(regex.search(r"\s", token["content"]) for token in added_tokens)
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with word ends"
            )

        pattern = f"{_BREAK}|{split_steps[0]['pattern']['Regex']}"
        self._word = regex.compile(pattern)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        ids = model["vocab"]
        id_to_token = {
            token_id: token for token, token_id in (ids | self.specials).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._inner_ids, self._final_ids = (
            np.array([ids[character + suffix] for character in _byte_characters()])
            for suffix in ("", model["end_of_word_suffix"])
        )
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merged = np.array([ids[left + right] for left, right in merges])
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._pairs, self._ranks = np.array(
            [*sorted(ranks.items()), (2**62, len(merges))]
        ).T.copy()

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split newline-free text chunks and return their words and per-chunk offsets.

        Special tokens are marked with a leading space, which no regular word has.
        """
        joined = _BREAK.join([*chunks.to_numpy(zero_copy_only=False), ""])
        pre_tokens = []
        for i, part in enumerate(self._special.split(joined)):
            pre_tokens += [f" {part}"] if i % 2 else self._split_plain(part)
        words = pa.array(pre_tokens, pa.string())
        is_word = pc.not_equal(words, _BREAK).to_numpy(zero_copy_only=False)
        return words.filter(is_word), np.append(0, np.cumsum(is_word)[~is_word])

    def _split_plain(self, text: str) -> list[str]:
        if any(map(_is_unicode_version_dependent, set(_BEYOND_LATIN.findall(text)))):
            # Slow path: matching tokenizers on these characters requires its own Unicode tables.
            pre_tokens = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(text)
            )
            return [word for word, _ in pre_tokens]
        # tokenizers lowercases each character independently, so it never produces a final sigma.
        return self._word.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges by rank, leftmost first on ties. Return word indices and token ids."""
        data, offsets = raw_bytes(words)
        symbols = self._inner_ids[data]
        word_idx = parent_indices(offsets)
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        is_short = np.diff(offsets) <= SHORT_WORD_BYTES
        parts = self._merge_side_by_side(
            word_idx[is_short[word_idx]], symbols[is_short[word_idx]]
        )
        pair_ranks = (
            {}
            if is_short.all()
            else dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        )
        for i in np.flatnonzero(~is_short):
            merged = self._merge_by_heap(
                symbols[offsets[i] : offsets[i + 1]], pair_ranks
            )
            parts.append((np.full(len(merged), i), merged))
        word_idx, symbols = map(np.concatenate, zip(*parts))
        return word_idx, symbols

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], self._no_merge)

    def _merge_side_by_side(
        self, word_idx: np.ndarray, symbols: np.ndarray
    ) -> list[tuple]:
        """Apply one merge per word in each vectorized pass. An unmergeable separator ends words."""
        sep = len(self.tokens)
        ends = np.flatnonzero(np.diff(word_idx, append=-1)) + 1
        word_idx = np.insert(word_idx, ends, word_idx[ends - 1])
        symbols = np.insert(symbols, ends, sep)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        finished = [(word_idx[:0], symbols[:0])]
        while len(word_idx):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(word_idx)), starts)
            can_merge = best >> 32 < self._no_merge
            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos] = self._merged[ranks[pos]]
            ranks[pos] = self._rank(symbols[pos], symbols[pos + 2])
            ranks[pos - 1] = self._rank(symbols[pos - 1], symbols[pos])
            is_active = np.repeat(can_merge, np.diff(starts, append=len(word_idx)))
            is_done = ~is_active & (symbols != sep)
            finished.append((word_idx[is_done], symbols[is_done]))
            is_active[pos + 1] = False
            word_idx = word_idx[is_active]
            symbols = symbols[is_active]
            ranks = ranks[is_active]
        return finished

    def _merge_by_heap(
        self, symbols: np.ndarray, pair_ranks: dict[int, int]
    ) -> np.ndarray:
        """Apply BPE merges to a single word of any length in ``O(n log n)`` time."""
        sentinel = len(self.tokens)
        ranks = [
            *self._rank(symbols[:-1], symbols[1:]).tolist(),
            self._no_merge,
            self._no_merge,
        ]
        ids = [*symbols.tolist(), sentinel]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_merge
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], ranks[removed] = (
                int(self._merged[rank]),
                sentinel,
                self._no_merge,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = pair_ranks.get(
                    ids[left] << 32 | ids[right], self._no_merge
                )
                if ranks[left] < self._no_merge:
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([symbol for symbol in ids if symbol != sentinel])
