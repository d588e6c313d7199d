"""Corpus report queries. Each applies one operator to a full table and summarises the result.

The corpus folder holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import text_or_empty
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.examples import in_fold
from tickloom.llm.language_model import score_language
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.quality import QualityModel, fit_quality, score_quality
from tickloom.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from tickloom.llm.sharding import ROW_OVERHEAD_BYTES, write_shards
from tickloom.llm.tokenization import compile_encoder, encode
from tickloom.llm.toxicity import fit_lexicon, score_toxicity
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.storage import create_temp_folder
from tickloom.sources.tables import get_table_path

# The fold held out from each model's training data, as (fold, number of folds).
QUALITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 7)
TOXICITY_FOLD = (0, 5)

VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(get_table_path(folder, table))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the standard vocabulary from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def fit_corpus_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the held-out fold."""
    train_labels = read_corpus(spark, folder, "labels").filter(~in_fold(*QUALITY_FOLD))
    return fit_quality(read_corpus(spark, folder), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    scored = score_quality(
        read_corpus(spark, folder), fit_corpus_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under the PPM model and the unigram baseline."""
    scored = score_language(read_corpus(spark, folder), ~in_fold(*LANGUAGE_FOLD))
    with_held_out_flag = scored.withColumn("is_training", ~F.col("is_training"))
    return with_held_out_flag.withColumnRenamed("is_training", "held_out")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    docs = read_corpus(spark, folder)
    is_held_out = in_fold(*TOXICITY_FOLD)
    lexicon = fit_lexicon(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts per pattern, a digest of those spans, and all spans.

    Each span covers the full match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def build_sort_entry(span: Column) -> Column:
        kind, start = span["kind"], span["match_start"]
        rank = F.array_position(F.lit([*PATTERNS, RANDOM_KIND]), kind)
        label = F.concat_ws(":", kind, start, span["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_sort_entry))["label"], ","
        )

    counts = {
        kind: F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in PATTERNS
    }
    return find_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *counts.values(),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    groups = find_near_duplicates(
        read_corpus(spark, folder), shingle_words=3, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder)
    encoded = encode(
        docs, compile_encoder(docs, load_vocabulary(tokenizer_dir)), with_decoded=True
    )
    return encoded.select("doc_id", *token_summary())


def token_summary() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def shard_placements(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Write documents to shuffled shards of equal row count and return each one's shard and slot."""
    path = f"{create_temp_folder(spark, 'shards')}/documents"
    return write_shards(read_corpus(spark, folder), path, n_shards).select(
        "doc_id",
        (F.octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES)
        .cast("long")
        .alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    contamination = find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
