"""Apply a NumPy kernel to each group's arrays, for recurrences that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Kernel = Callable[..., Iterable[tuple]]

# Input Arrow batches are sized by group count, so kernel output is flushed by row count.
_ROWS_PER_BATCH = 10_000


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group and return its output rows, prefixed with the group key.

    The kernel receives one array per column, sorted by ``columns``, and yields tuples matching
    ``schema``. Each group is held in memory, so it must already be aggregated to a bounded size,
    such as one row per hour. Unlike with ``applyInPandas``, many groups share one Arrow batch.
    """
    grouped_df = df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows")
    )
    arrays_df = grouped_df.select(*by, *(f"_rows.{name}" for name in columns))
    output_schema = StructType(
        [*(arrays_df.schema[name] for name in by), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    n_keys = len(by)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple] = []
        for batch in batches:
            keys = zip(*(column.to_pylist() for column in batch.columns[:n_keys]))
            for key, *arrays in zip(
                keys, *map(_split_list_array, batch.columns[n_keys:])
            ):
                buffer.extend(key + row for row in kernel(*arrays))
                if len(buffer) >= _ROWS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer = []
        if buffer:
            yield to_record_batch(buffer)

    return arrays_df.mapInArrow(apply_kernel, output_schema)


def _split_list_array(lists: pa.ListArray) -> list[np.ndarray]:
    end_offsets = np.cumsum(lists.value_lengths().to_numpy())
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), end_offsets[:-1])
