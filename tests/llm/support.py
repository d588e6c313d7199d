"""Helpers for building and checking small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import arrow_table, assert_same_rows, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random four-letter words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join("bdfgkmnpvz"[int(digit)] for digit in f"{n:04}") for n in word_ids
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = spaced_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def documents(spark, texts):
    """Create a three-partition DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` rows."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def column(df, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def assert_matches_sql(result_df, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def get_held_out_predictions(
    scored_df, folder: str, label_col: str
) -> list[tuple[int, int]]:
    """Return ``(label, prediction)`` for each labelled held-out document."""
    labels = {row["doc_id"]: row[label_col] for row in read_rows(folder, "labels")}
    rows = scored_df.filter("held_out").collect()
    return [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
