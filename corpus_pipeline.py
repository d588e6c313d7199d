"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, which also
contains the labels and the benchmark. Every stage except the last preserves the input columns,
regardless of column names or null values. Texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import remove_contamination
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.quality import filter_high_quality
from tickloom.llm.queries import (
    load_vocabulary,
    fit_corpus_quality_model,
    read_corpus,
    token_summary,
)
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.tokenization import compile_encoder, encode
from tickloom.sources.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the corpus's quality classifier.

    Rows are classified on text only, and null text is treated as empty. If there are no labels,
    all rows are kept.
    """
    return filter_high_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using 80% similarity on five-word shingles.

    The row with the smallest ID is kept, and identical rows are kept once. Null and empty texts
    are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the corpus's benchmark from each text.

    A row is dropped only if it has no other content. Null and empty texts are unchanged.
    """
    return _refresh_n_chars(
        remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text. All rows are kept, and null and empty texts are unchanged."""
    return _refresh_n_chars(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and decoded text.

    Null and empty texts produce no tokens.
    """
    encoded_df = encode(
        docs, compile_encoder(docs, load_vocabulary()), with_decoded=True
    )
    return encoded_df.select("doc_id", *token_summary(), "ids")


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on a corpus's documents, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
