"""Extract the main text of web pages using shallow text features (Kohlschuetter et al., 2010).

Each page is flattened into text blocks. A decision tree then classifies each block using the word
count and link density of the block and its two neighbours, plus its location in the markup. Counts
alone cannot distinguish a long advert or a user comment from a content paragraph.
"""

from __future__ import annotations

import csv
import itertools
from collections.abc import Iterable, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.llm.batches import with_kernel_columns, unique_column_name, text_or_empty
from tickloom.llm.decision_tree import Tree, tree_to_column, fit_tree
from tickloom.llm.html_blocks import (
    BLOCK_SCHEMA,
    ZONES,
    Block,
    flatten_page,
    with_prose_shares,
)


def labelled_blocks() -> list[dict[str, str]]:
    """Load the bundled training set of hand-labelled blocks from a few typical page layouts."""
    csv_path = resources.files(__package__).joinpath("labelled_blocks.csv")
    return list(csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines()))


def fit_block_tree(
    spark: SparkSession,
    training_rows: Iterable[Mapping] | None = None,
    max_depth: int = 8,
) -> Tree:
    """Fit a main-text block classifier on a small training set such as ``labelled_blocks()``.

    Rows must be in page order, with ``page``, ``words``, ``link_words``, ``zone`` (one of
    ``ZONES``), ``container`` (an integer), ``heading`` and the label ``main`` (both 0 or 1). An
    empty training set produces a tree that keeps every block.
    """
    rows = labelled_blocks() if training_rows is None else list(training_rows)
    pages = [
        {"blocks": with_prose_shares([_row_to_block(row) for row in page_rows])}
        for _, page_rows in itertools.groupby(rows, lambda row: row["page"])
    ]
    schema = to_arrow_schema(
        StructType.fromDDL(f"blocks array<struct<{BLOCK_SCHEMA}>>")
    )

    def build_feature_struct(_: Column, index: Column) -> Column:
        features = _block_features(F.col("blocks"), index)
        return F.struct(*(value.alias(name) for name, value in features.items()))

    blocks = spark.createDataFrame(pa.Table.from_pylist(pages, schema))
    feature_table = blocks.select(
        F.inline(F.transform("blocks", build_feature_struct))
    ).toArrow()
    features = {
        name: feature_table[name].to_numpy() for name in feature_table.column_names
    }
    labels = np.array([int(row["main"]) for row in rows], bool)
    return fit_tree(features, labels, max_depth, first="zone")


def _row_to_block(row: Mapping) -> Block:
    int_fields = {name: int(row[name]) for name in ("words", "link_words", "container")}
    return Block(
        "",
        zone=ZONES.index(row["zone"]),
        heading=bool(int(row["heading"])),
        **int_fields,
    )


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Build a block's feature columns. Missing neighbours get zero word count and link density."""
    current_block = F.get(blocks, index)
    features = {
        name: current_block[name] for name in ("zone", "outranked", "overshadowed")
    }
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = F.get(blocks, index + offset)
        density = block["link_words"] / block["words"]
        features[f"{prefix}link_density"] = F.coalesce(density, F.lit(0.0))
        features[f"{prefix}words"] = F.coalesce(block["words"], F.lit(0))
    return features | {"heading": current_block["heading"].cast("int")}


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add ``text``: the blocks of ``html`` classified as main text, in order, one per line.

    Character references are decoded, and each whitespace run or ``<br>`` becomes a single space.
    Null or empty HTML and pages with no main text produce an empty string. Unclosed elements end
    with their parent or the page, and unmatched end tags are ignored. Each page is processed
    independently, in full and in linear time, without a shuffle, so duplicate rows get the same
    text and other columns may have any type. Empty input returns no rows, and an existing ``text``
    column is overwritten. The default tree is fitted on ``labelled_blocks()``.
    """
    tree = fit_block_tree(pages.sparkSession) if tree is None else tree
    blocks_col = unique_column_name(pages, "blocks")

    def flatten_pages(html_chunk: pa.Array) -> list[list]:
        return [[flatten_page(html) for html in html_chunk.to_pylist()]]

    flattened = with_kernel_columns(
        pages,
        flatten_pages,
        f"{blocks_col} array<struct<{BLOCK_SCHEMA}>>",
        text_or_empty("html"),
    )
    main_blocks = F.filter(
        blocks_col,
        lambda _, index: tree_to_column(
            tree, _block_features(F.col(blocks_col), index)
        ),
    )
    return flattened.withColumn("text", F.array_join(main_blocks["text"], "\n")).drop(
        blocks_col
    )
