"""Fixed-width time buckets for distributing a long series across tasks.

An operator with a bounded lookback or lookahead can process each ``(key, bucket)`` independently,
once the rows near a bucket boundary have been replicated to the adjacent bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, interval, period_window, period_start

TIME_BUCKET = "_cell"

# Bucket width as a multiple of the overlap. About one row in six is replicated per boundary.
_BUCKET_WIDTH_MULTIPLIER = 6


def get_bucket_width(overlap: timedelta) -> timedelta:
    """Return the bucket width for an operator with a lookback or lookahead of ``overlap``."""
    return max(_BUCKET_WIDTH_MULTIPLIER * overlap, HOUR)


def assign_time_buckets(df: DataFrame, time: str, width: timedelta) -> DataFrame:
    """Add ``TIME_BUCKET``, the start of the row's bucket, or null if its timestamp is null."""
    return df.withColumn(TIME_BUCKET, period_start(time, width))


def replicate_to_adjacent_buckets(
    df: DataFrame,
    time: str,
    width: timedelta,
    overlap: timedelta,
    *,
    both_ways: bool = False,
) -> DataFrame:
    """Assign time buckets, and replicate rows within ``overlap`` of the next bucket to it.

    ``both_ways`` does the same for the previous bucket. ``overlap`` must not exceed ``width``.
    """
    time_col = F.col(time)
    start = F.col("_bounds.start")
    end = F.col("_bounds.end")
    buckets = F.when(
        time_col + interval(overlap) >= end, F.array(start, end)
    ).otherwise(F.array(start))
    if both_ways:
        with_previous = F.array_append(buckets, start - interval(width))
        buckets = F.when(time_col - interval(overlap) < start, with_previous).otherwise(
            buckets
        )
    return (
        df.withColumn("_bounds", period_window(time_col, width))
        .withColumn(TIME_BUCKET, F.explode(buckets))
        .drop("_bounds")
    )
