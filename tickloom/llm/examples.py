"""Held-out folds and size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import text_or_empty
from tickloom.operators.checks import require_positive


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds == fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Map margins to scores between 0 and 1, where a margin of 0 scores 0.5."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct ``(text, label)`` rows in ``doc_id`` hash order, within both limits.

    Texts are never truncated. Null ids and labels other than 0 and 1 are ignored. Conflicting
    labels for an id are resolved by majority vote, with ties going to 1.
    """
    require_positive(max_examples=max_examples, max_bytes=max_bytes)
    votes = labels.select("doc_id", F.col(label_col).cast("int").alias("vote")).filter(
        "vote IN (0, 1)"
    )
    doc_labels = votes.groupBy("doc_id").agg(
        (F.avg("vote") >= 0.5).cast("int").alias("label")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.count("*"), F.sum(F.octet_length("text")))
    candidates = (
        doc_labels.join(sizes, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    sampled_labels = {}
    for doc_id, label, n_rows, n_bytes in candidates.collect():
        if n_rows <= max_examples and n_bytes <= max_bytes:
            sampled_labels[doc_id] = label
            max_examples = max_examples - n_rows
            max_bytes = max_bytes - n_bytes
    table = pa.table(
        {"doc_id": list(sampled_labels), "label": list(sampled_labels.values())}
    )
    sampled_df = docs.sparkSession.createDataFrame(table, doc_labels.schema)
    return (
        texts.join(F.broadcast(sampled_df), "doc_id").select("text", "label").distinct()
    )
