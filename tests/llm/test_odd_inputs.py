"""Edge-case tests for every operator and pipeline stage.

Covers nulls, empty and long texts, duplicates, column name collisions and empty tables.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import random_text, write_corpus
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.fingerprints import fingerprint
from tickloom.llm.language_model import score_language
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.quality import fit_quality, score_quality
from tickloom.llm.queries import load_vocabulary, read_corpus
from tickloom.llm.secret_scan import find_secrets
from tickloom.llm.sharding import shuffle_into_shards
from tickloom.llm.tokenization import compile_encoder, encode
from tickloom.llm.toxicity import fit_lexicon, score_toxicity

TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "no id"),
    (None, None),
    (4, "twice"),
    (4, "twice"),
]
TEXTS += [
    (5, "one id"),
    (5, "two texts"),
    (6, "twice"),
    (7, random_text(7, 500_000)),
    (8, "x" * 100_000),
]
ROWS = [(doc_id, text, None, None, None) for doc_id, text in TEXTS]
LABELS = [(1, 1, 1), (2, 1, 0), (4, None, None), (None, 0, 1), (5, 1, 0), (5, 1, 1)]

# Output and temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "Score predicted label _record record _key _rank _blocks _cleaned _is_good row draw size "
    "bucket shard slot node group digest count total word ids decoded secrets token leaks kept a.b"
).split()

OPERATORS = {
    "quality": lambda docs, table: score_quality(
        docs, fit_quality(docs, table("labels"))
    ),
    "fingerprint": lambda docs, _: fingerprint(docs),
    "main_text": lambda docs, _: extract_main_text(
        docs.withColumn("html", F.col("text"))
    ),
    "language": lambda docs, _: score_language(docs, F.col("doc_id") > 4),
    "toxicity": lambda docs, table: score_toxicity(
        docs, fit_lexicon(docs, table("labels"))
    ),
    "secrets": lambda docs, _: find_secrets(docs),
    "near_duplicates": lambda docs, _: find_near_duplicates(docs),
    "tokens": lambda docs, _: encode(docs, compile_encoder(docs, load_vocabulary())),
    "shards": lambda docs, _: shuffle_into_shards(docs, 20),
    "leaks": lambda docs, table: find_contamination(docs, table("benchmark")),
}
REPLACED_COLUMNS = {
    "quality": {"Score", "predicted"},
    "toxicity": {"Score", "predicted"},
    "secrets": {"secrets"},
    "tokens": {"ids"},
    "shards": {"shard", "slot"},
    "leaks": {"leaks"},
    "language": set(CONFLICTING_COLUMNS),
    "near_duplicates": set(CONFLICTING_COLUMNS),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(request, tmp_path_factory):
    edge_case_tables = {
        "documents": ROWS,
        "labels": LABELS,
        "benchmark": [(None, None), (1, "")],
    }
    rows_by_table = edge_case_tables if request.param == "odd" else {}
    return write_corpus(tmp_path_factory.mktemp("corpus"), **rows_by_table)


@pytest.fixture
def table(spark, corpus):
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return lambda name: read_corpus(spark, corpus, name).withColumns(extra_columns)


def count_doc_ids(arrow_table):
    return Counter(arrow_table["doc_id"].to_pylist())


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row_and_preserves_other_columns(table, name):
    docs = table("documents")
    result = OPERATORS[name](docs, table).toArrow()
    assert count_doc_ids(result) == count_doc_ids(docs.toArrow())
    for preserved_col in set(CONFLICTING_COLUMNS) - REPLACED_COLUMNS.get(name, set()):
        assert set(result[preserved_col].to_pylist()) <= {"mine"}
    for added_col in set(result.column_names) - {*docs.columns, "html"}:
        expected_null_count = (
            result["doc_id"].null_count if added_col == "component_id" else 0
        )
        assert result[added_col].null_count == expected_null_count


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_drops_only_duplicates(spark, corpus, table, name, stage):
    docs = table("documents")
    result_df = stage(spark, docs, corpus)
    duplicate_counts = Counter([4, 6] if name == "near_dedup" else [])
    assert (
        count_doc_ids(result_df.toArrow())
        == count_doc_ids(docs.toArrow()) - duplicate_counts
    )
    assert name == "bpe" or result_df.dtypes == docs.dtypes
