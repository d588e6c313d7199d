"""Select the most frequent rows from a table of counts that is too large to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count_col``. Counts must be positive.

    The cutoff comes from a log-scale histogram with four buckets per power of two, and never splits
    a bucket. An exact top-k would instead send ``limit`` rows from every partition to one task.
    """
    bucket = F.floor(4 * F.log2(count_col))
    for bucket_id, n_rows in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        limit -= n_rows
        if limit < 0:
            return df.filter(bucket > bucket_id)
    return df
