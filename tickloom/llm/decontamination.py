"""Find and remove benchmark contamination in training texts using a suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each text is
streamed through an automaton built from the benchmark items, which tracks the longest match ending
at each word. A match is a leak once it reaches either ``window`` words or the fraction ``coverage``
of its item. With full coverage, a short item therefore leaks only when quoted in its entirety.

The corpus is never shuffled. The benchmark is partitioned into blocks of about ``block_bytes`` of
text, each requiring one pass over the corpus, and a task uses up to 150 times that size in memory.
The corpus is materialized between passes, and each copy is deleted once the next is written.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, unique_column_name, text_or_empty
from tickloom.llm.suffix_automaton import SuffixAutomaton
from tickloom.llm.words import LETTERS_AND_DIGITS, Words, split_words
from tickloom.operators.checks import require_positive
from tickloom.sources.storage import materialize, materialize_steps

Span = tuple[int, int]

_SPANS = "array<struct<start int, end int>>"
_ITEMS = "array<string>"


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with the leaks and item ids ending at each state."""

    def __init__(self, items: pa.Table, window: int, coverage: float) -> None:
        words, offsets, _ = split_words(
            items["text"].combine_chunks(), LETTERS_AND_DIGITS
        )
        encoded = words.dictionary_encode()
        sequences = [
            part.tolist()
            for part in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)

        self._leaks: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            min_length = min(window, max(1, math.ceil(coverage * len(sequence))))
            for end in range(min_length, len(sequence) + 1):
                state = self._automaton.state_of(sequence[end - min_length : end])
                self._leaks[state][min_length].add(item_id)
        self._shortest = min(itertools.chain([window], *self._leaks.values()))

        # Map each state to the nearest state with leaks along its suffix links, including itself.
        link = self._automaton.link
        length = self._automaton.length
        self._nearest = [0] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            self._nearest[state] = (
                state if state in self._leaks else self._nearest[link[state]]
            )

    def search(self, words: Words) -> dict[int, tuple[list[Span], set[str]]]:
        """Map the row index of each contaminated text to its merged word spans and item ids."""
        spans, hits = defaultdict(list), defaultdict(set)
        for row, start, symbols in self._known_runs(words):
            for end, match in enumerate(
                self._automaton.longest_matches(symbols), start + 1
            ):
                for state, length in self._leaks_within(*match):
                    spans[row].append((end - length, end))
                    hits[row].add((state, length))
        return {row: (_merged(spans[row]), self._items(hits[row])) for row in spans}

    def _leaks_within(self, state: int, match_length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(state, length)`` for each leak that is a suffix of the match."""
        while state := self._nearest[state]:
            yield from (
                (state, length)
                for length in self._leaks[state]
                if length <= match_length
            )
            state = self._automaton.link[state]

    def _items(self, leaks: Iterable[tuple[int, int]]) -> set[str]:
        return set().union(*(self._leaks[state][length] for state, length in leaks)) - {
            None
        }

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(row, position, symbols)`` for each in-vocabulary run long enough to hold a leak.

        An out-of-vocabulary word resets the automaton, so shorter runs can be skipped.
        """
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        oov_positions = np.flatnonzero(symbols < 0)
        starts = np.sort(np.append(oov_positions + 1, words.offsets[:-1]))
        ends = np.sort(np.append(oov_positions, words.offsets[1:]))
        is_candidate = ends - starts >= self._shortest
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for row, start, end in zip(
            row_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            yield row, start - int(words.offsets[row]), symbols[start:end].tolist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` rows ``(item_id, text)``.

    Adds ``n_words``, ``leaks`` (merged ``(start, end)`` word spans, zero-based and end-exclusive),
    ``n_hit`` (the number of words in those spans) and ``item_ids`` (distinct, sorted strings).

    Null or empty texts and items have no words and never match. A passage found in several items
    reports all their ids. An item with a null id contributes spans but is omitted from
    ``item_ids``. Rows are processed independently and in full, so duplicates get the same result
    and other columns are unconstrained. An empty benchmark matches nothing, an empty corpus returns
    no rows, and existing columns with the output names are replaced.
    """

    def update_matches(
        index: _BenchmarkIndex, texts: pa.Array, leaks: pa.Array, item_ids: pa.Array
    ) -> list:
        words = split_words(texts, LETTERS_AND_DIGITS)
        spans = _leaks_to_spans(leaks)
        matched_ids = item_ids.to_pylist()
        for row, (new_spans, new_ids) in index.search(words).items():
            spans[row] = _merged(spans[row] + new_spans)
            matched_ids[row] = sorted(new_ids.union(matched_ids[row]))
        n_hit = [sum(end - start for start, end in row_spans) for row_spans in spans]
        return [np.diff(words.offsets), spans, n_hit, matched_ids]

    schema = f"n_words long, leaks {_SPANS}, n_hit long, item_ids {_ITEMS}"
    initial_columns = {
        "leaks": F.array().cast(_SPANS),
        "item_ids": F.array().cast(_ITEMS),
    }
    inputs = text_or_empty(), F.col("leaks"), F.col("item_ids")

    def search_block(block: DataFrame, df: DataFrame) -> DataFrame:
        return with_kernel_columns(
            df, _with_index(update_matches, block, window, coverage), schema, *inputs
        )

    *earlier_steps, last_step = (
        partial(search_block, block)
        for block in _partition_benchmark(benchmark, block_bytes)
    )
    return last_step(
        materialize_steps(docs.withColumns(initial_columns), earlier_steps)
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Replace each leak in ``text``, as defined by ``find_contamination``, with a newline.

    If the words around a removed span form a new leak, it is removed too. Rows that lose all their
    words are dropped. All other rows are kept, and those without leaks, including null or empty
    texts, are unchanged.

    Leaks from all blocks are marked before any is removed, so that a removal cannot split another
    block's leak. Only modified rows are then rechecked against the earlier blocks.
    """
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_bytes)
    leaks_col = unique_column_name(docs, "leaks")
    cleaned_col = unique_column_name(docs, "cleaned")

    def apply_kernel(
        block: DataFrame, kernel: Callable, schema: str, df: DataFrame
    ) -> DataFrame:
        bound_kernel = _with_index(kernel, block, window, coverage)
        return with_kernel_columns(
            df, bound_kernel, schema, text_or_empty(), F.col(leaks_col)
        )

    def run_removal_pass(df: DataFrame) -> DataFrame:
        mark_steps = (
            partial(apply_kernel, block, _mark_leaks, f"{leaks_col} {_SPANS}")
            for block in earlier_blocks
        )
        df = materialize_steps(
            df.withColumn(leaks_col, F.array().cast(_SPANS)), mark_steps
        )
        df = apply_kernel(
            last_block, _remove_leaks, f"{cleaned_col} string", df
        ).filter(f"NOT {cleaned_col} <=> ''")
        return df.withColumn("text", F.coalesce(cleaned_col, "text")).drop(leaks_col)

    clean_dfs, pending_df = [], run_removal_pass(docs)
    while earlier_blocks:
        pending_df = materialize(pending_df)
        changed_df = pending_df.filter(F.isnotnull(cleaned_col))
        if changed_df.isEmpty():
            break
        clean_dfs.append(pending_df.filter(F.isnull(cleaned_col)))
        pending_df = run_removal_pass(changed_df.drop(cleaned_col))
    return reduce(DataFrame.union, clean_dfs, pending_df).drop(cleaned_col)


def _mark_leaks(index: _BenchmarkIndex, texts: pa.Array, leaks: pa.Array) -> list[list]:
    """Merge each text's existing ``leaks`` with those found by ``index``."""
    spans = _leaks_to_spans(leaks)
    for row, (new_spans, _) in index.search(
        split_words(texts, LETTERS_AND_DIGITS)
    ).items():
        spans[row] = _merged(spans[row] + new_spans)
    return [spans]


def _remove_leaks(
    index: _BenchmarkIndex, texts: pa.Array, leaks: pa.Array
) -> list[list]:
    """Remove existing ``leaks`` and those found by ``index``. Return null for texts with none."""
    marked = zip(texts, *_mark_leaks(index, texts, leaks))
    return [
        [
            _remove_spans(spans, text.as_py(), index) if spans else None
            for text, spans in marked
        ]
    ]


def _remove_spans(spans: list[Span], text: str, index: _BenchmarkIndex) -> str:
    """Remove ``spans`` and any leaks this creates. Return an empty string if no words remain."""
    words = split_words(pa.array([text]), LETTERS_AND_DIGITS)
    while spans:
        ends = words.starts + pc.binary_length(words.values).to_numpy()
        byte_ranges = [(words.starts[start], ends[end - 1]) for start, end in spans]
        bounds, text_bytes = [0, *itertools.chain(*byte_ranges), None], text.encode()
        text = b"\n".join(
            text_bytes[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        ).decode()
        words = split_words(pa.array([text]), LETTERS_AND_DIGITS)
        spans, _ = index.search(words).get(0, ([], None))
    return text if len(words.values) else ""


def _leaks_to_spans(leaks: pa.Array) -> list[list[Span]]:
    return [[(span["start"], span["end"]) for span in row] for row in leaks.to_pylist()]


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of about ``block_bytes``."""
    require_positive(block_bytes=block_bytes)
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items = materialize(items.distinct())
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _with_index(
    kernel: Callable, block: DataFrame, window: int, coverage: float
) -> Callable:
    """Bind a kernel to a block's index. Building it once per task is faster than unpickling it."""
    require_positive(window=window)
    if not 0 < coverage <= 1:
        raise ValueError(f"coverage must be above 0 and at most 1, not {coverage}")
    items = block.toArrow()
    index_cache: list[_BenchmarkIndex] = []

    def bound_kernel(*columns: pa.Array) -> list:
        if not index_cache:
            index_cache.append(_BenchmarkIndex(items, window, coverage))
        return kernel(index_cache[0], *columns)

    return bound_kernel
