"""Byte-pair encoding (BPE) and decoding of full texts, using a lexicon built from the corpus.

Spark computes word frequencies. The most frequent words are encoded once and compiled into a
transducer that every task memory-maps. All other words are encoded on the fly, so the lexicon
affects only performance, never the token ids.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, map_chunks, text_or_empty
from tickloom.llm.frequent import most_frequent
from tickloom.llm.transducer import Transducer, compile_transducer
from tickloom.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary, group_ids_by_word
from tickloom.llm.words import as_lists, counts_to_offsets, parent_indices, split_words
from tickloom.sources.storage import materialize, create_temp_folder, write_bytes


class Encoder(NamedTuple):
    """A vocabulary and the ``SparkFiles`` name of its frequent-word transducer."""

    vocabulary: Vocabulary
    lexicon_file: str


def compile_encoder(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 1 << 16
) -> Encoder:
    """Build an encoder with precomputed ids for up to ``max_words`` of the most frequent words.

    The encoder works on any text for the lifetime of the application, even if ``docs`` is empty.
    """

    def count_words(texts: pa.Array) -> list[pa.Array]:
        segments, counts = (
            split_words(texts, lower=False).values.value_counts().flatten()
        )
        words, offsets = vocabulary.split(segments)
        return [words, counts.take(parent_indices(offsets))]

    def encode_words(words: pa.Array) -> list[pa.Array]:
        return [group_ids_by_word(*vocabulary.merge(words), len(words))]

    word_counts = (
        map_chunks(
            docs.select(text_or_empty().alias("text")),
            count_words,
            "word string, total long",
        )
        .filter(f"octet_length(word) <= {SHORT_WORD_BYTES} AND word NOT LIKE ' %'")
        .groupBy("word")
        .agg(F.sum("total").alias("total"))
    )
    top_words = most_frequent(materialize(word_counts), "total", max_words)
    encoded = with_kernel_columns(
        top_words, encode_words, "ids array<int>", F.col("word")
    ).toArrow()
    entries = dict(zip(encoded["word"].to_pylist(), encoded["ids"].to_pylist()))
    entries |= {
        f" {token}": [token_id] for token, token_id in vocabulary.specials.items()
    }

    spark = docs.sparkSession
    folder = create_temp_folder(spark, "lexicon")
    filename = f"{posixpath.basename(folder)}.arrow"
    write_bytes(spark, f"{folder}/{filename}", compile_transducer(entries))
    spark.sparkContext.addFile(f"{folder}/{filename}")
    return Encoder(vocabulary, filename)


def encode(
    docs: DataFrame, encoder: Encoder, *, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full text, without truncation, padding or added special tokens.

    ``with_decoded`` also adds the output of ``decode`` in the same pass. Null, empty or blank texts
    have no ids, and special tokens that appear in a text map to their ids. Rows are encoded
    independently without a shuffle, so duplicates get the same ids and other columns are passed
    through. Empty input gives empty output, and existing columns with the same names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, encoder)
        return [ids, _decode(ids, encoder.vocabulary.tokens)] if with_decoded else [ids]

    return with_kernel_columns(
        docs, encode_batch, "ids array<int>" + ", decoded string" * with_decoded
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the vocabulary tokens for ``ids``, joined by spaces.

    This matches ``tokenizers`` when no decoder is configured. Special tokens are preserved, null
    and unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokens = vocabulary.tokens
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return with_kernel_columns(
        df, lambda id_lists: [_decode(id_lists, tokens)], "decoded string", ids
    )


def _encode(texts: pa.Array, encoder: Encoder) -> pa.Array:
    """Encode each distinct whitespace-delimited segment once, since no word spans whitespace."""
    segments, segment_offsets, _ = split_words(texts, lower=False)
    segments = segments.dictionary_encode()
    words, word_offsets = encoder.vocabulary.split(segments.dictionary)
    words = words.dictionary_encode()
    ids_by_segment = _concat_lists(
        _encode_word_batch(words.dictionary, encoder).take(words.indices), word_offsets
    )
    return _concat_lists(ids_by_segment.take(segments.indices), segment_offsets)


def _encode_word_batch(words: pa.Array, encoder: Encoder) -> pa.Array:
    hits, cached_ids = Transducer(SparkFiles.get(encoder.lexicon_file)).translate(words)
    misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
    miss_idx, merged_ids = encoder.vocabulary.merge(words.take(misses))
    return group_ids_by_word(
        np.append(hits, misses[miss_idx]), np.append(cached_ids, merged_ids), len(words)
    )


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return as_lists(lists.flatten(), lists.offsets.to_numpy()[offsets])


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(tokens))
    offsets = counts_to_offsets(is_known)[
        counts_to_offsets(id_lists.value_lengths().to_numpy())
    ]
    return pc.binary_join(as_lists(tokens.take(ids[is_known]), offsets), " ")
