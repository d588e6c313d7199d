"""Rolling windows over raw series, which may contain duplicate, conflicting and off-grid rows.

Rows are ordered by time and then by value, with nulls last, and are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, period_start
from tickloom.operators.cells import (
    TIME_BUCKET,
    get_bucket_width,
    replicate_to_adjacent_buckets,
)
from tickloom.operators.checks import require_positive
from tickloom.operators.crowding import GroupSizes, estimate_sizes
from tickloom.operators.moments import RollingMoments
from tickloom.operators.ordered import OrderedGroups, TrailingTransform
from tickloom.operators.series import SeriesWindow

DEFAULT_WINDOW = 20


def apply_rolling_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    size: int,
    lookback: timedelta,
    transform: TrailingTransform,
    *,
    sort: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply ``transform`` over trailing windows of at most ``size`` rows and ``lookback`` in time.

    The first order column is the timestamp. Rows older than ``lookback`` may be missing from a
    window. ``sort`` orders the output by key and time, reusing the window's shuffle.
    Pass ``sizes`` from ``estimate_rolling_sizes`` to skip sampling; they must cover the input rows.
    """
    time = order[0]
    group_keys = [*by, TIME_BUCKET]
    bucketed = replicate_to_adjacent_buckets(
        rows, time, get_bucket_width(lookback), lookback
    )
    groups = OrderedGroups(bucketed, group_keys, order, nulls_last=True, sizes=sizes)
    transformed = groups.with_trailing(size, transform, by_range=sort)
    result = transformed.filter(f"`{time}` IS NULL OR `{time}` >= {TIME_BUCKET}")
    if sort:
        result = result.orderBy(*map(F.asc_nulls_last, [*group_keys, time]))
    return result.drop(TIME_BUCKET)


def estimate_rolling_sizes(
    rows: DataFrame, by: Sequence[str], time: str, lookback: timedelta
) -> GroupSizes:
    """Estimate group sizes for ``apply_rolling_window``, so several steps can share one sample."""
    return estimate_sizes(
        replicate_to_adjacent_buckets(rows, time, get_bucket_width(lookback), lookback),
        [*by, TIME_BUCKET],
    )


def with_contiguous_stdevs(
    rows: DataFrame,
    series: SeriesWindow,
    time: str,
    values: Sequence[str],
    size: int,
    step: timedelta = HOUR,
) -> DataFrame:
    """Add ``is_contiguous`` and, where it is true, ``<value>_stdev`` for each value column."""
    flagged = rows.withColumn("is_contiguous", series.is_contiguous(time, size, step))
    moments = RollingMoments(flagged, series, values, size)
    is_contiguous = F.col("is_contiguous")
    return moments.with_columns(
        {f"{name}_stdev": F.when(is_contiguous, moments.stdev(name)) for name in values}
    )


def contiguous_rolling_stdev(
    rows: DataFrame,
    by: Sequence[str],
    time: str,
    values: Sequence[str],
    size: int = DEFAULT_WINDOW,
    step: timedelta = HOUR,
    *,
    sort: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add the sample standard deviation of each value over contiguous windows of ``size`` rows.

    Nulls are ignored. The result is null for fewer than two values and NaN if any is not finite.
    """
    require_positive(window=size, step=step)
    transform = partial(
        with_contiguous_stdevs, time=time, values=values, size=size, step=step
    )
    lookback = (size - 1) * step
    return apply_rolling_window(
        rows, by, [time, *values], size, lookback, transform, sort=sort, sizes=sizes
    )


def rolling_stdev(
    rows: DataFrame,
    by: Sequence[str],
    time: str,
    values: Sequence[str],
    size: int = DEFAULT_WINDOW,
    period: timedelta = 3 * DAY,
) -> DataFrame:
    """Add ``<value>_stdev`` for each value over the last ``size`` rows, regardless of time gaps."""

    def add_stdevs(df: DataFrame, series: SeriesWindow) -> DataFrame:
        moments = RollingMoments(df, series, values, size)
        return moments.with_columns(
            {f"{name}_stdev": moments.stdev(name) for name in values}
        )

    time_bucket = period_start(time, period)
    groups = OrderedGroups(
        rows, by, [time, *values], spread_by=time_bucket, nulls_last=True
    )
    return groups.with_trailing(size, add_stdevs)
