"""Run NumPy and Arrow kernels over text columns in chunks of about 2 MiB."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Takes one Arrow array per input column, and returns one array or list per output column.
Kernel = Callable[..., Sequence]

# Kernels use tens of bytes of memory per byte of text, so whole Arrow batches would be too large.
_MAX_CHUNK_BYTES = 2 << 20


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count(1)
        if (name := "_" * n + base_name) not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, which ``kernel`` computes for each row from ``inputs``.

    Only the inputs are serialized to Python. The default input is the ``text`` column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch.flatten()):
                yield _to_batch(kernel(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    aliased = [
        column.alias(f"input{i}")
        for i, column in enumerate(inputs or [text_or_empty()])
    ]
    return with_struct_fields(df, kernel_udf(F.struct(*aliased)))


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each chunk of the input columns. It may return any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns):
                yield _to_batch(kernel(*chunk), arrow_schema)

    return df.mapInArrow(apply_kernel, spark_schema)


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks of whole rows, each at most one row over the size limit."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // _MAX_CHUNK_BYTES, prepend=-1)
    )
    for start, end in itertools.pairwise([*chunk_starts.tolist(), len(row_sizes)]):
        yield [column[start:end] for column in columns]


def _to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
