"""Range joins and aggregates over each row's lookback interval, ``(t - tolerance, t]``.

Time buckets are as wide as the interval, so each interval covers the tail of one bucket and the
head of the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import interval
from tickloom.operators.cells import TIME_BUCKET, assign_time_buckets
from tickloom.operators.checks import require_joinable, require_positive
from tickloom.operators.ordered import OrderedGroups, ahead, following, so_far

_ARRIVAL, _EXPIRY, _PROBE = 0, 1, 2


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each row to all right rows with the same key in its lookback interval.

    With an outer join, Spark could broadcast only the right side and handle skew only on the left.
    Matches therefore come from an inner join, and unmatched rows are computed separately.
    """
    require_joinable(left, right, by)
    require_positive(tolerance=tolerance)
    probes_df = assign_time_buckets(left, left_time, tolerance)
    points_df = assign_time_buckets(
        right.filter(all_not_null(*by, right_time)), right_time, tolerance
    )
    bucket = F.col(TIME_BUCKET)
    width = interval(tolerance)
    left_ts = F.col(left_time)
    right_ts = F.col(right_time)
    in_range = (right_ts <= left_ts) & (right_ts > left_ts - width)

    replicated_df = probes_df.withColumn(
        TIME_BUCKET, F.explode(F.array(bucket - width, bucket))
    )
    matched_df = replicated_df.join(points_df, [*by, TIME_BUCKET]).filter(in_range)

    # A non-empty interval contains its own bucket's first row or the previous bucket's last row.
    bucket_bounds = points_df.groupBy(*by, TIME_BUCKET).agg(
        F.min(right_time).alias("_first"), F.max(right_time).alias("_last")
    )
    first_point, last_point = (
        F.struct(
            F.struct(*by, start.alias(TIME_BUCKET)).alias("_viewer"),
            F.col(bound).alias(right_time),
        )
        for start, bound in ((bucket, "_first"), (bucket + width, "_last"))
    )
    endpoints_df = bucket_bounds.select(F.inline(F.array(first_point, last_point)))
    unmatched_df = probes_df.join(
        endpoints_df,
        (F.struct(*by, TIME_BUCKET) == F.col("_viewer")) & in_range,
        "left_anti",
    )
    right_cols = [name for name in right.columns if name not in by]
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *left.columns, *right_cols
    )


def aggregate_in_range(
    probes_df: DataFrame,
    points_df: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    value: str,
    tolerance: timedelta,
) -> DataFrame:
    """Aggregate the points in the lookback interval of each distinct non-null probe key and time.

    Returns ``count``, ``oldest_time``, ``min``, ``max`` and ``mean``. Joining first would be
    quadratic in the row density. Instead, each point emits an arrival event and an expiry event one
    bucket later. A probe then aggregates the preceding arrivals and following expiries in its
    bucket.
    """
    require_positive(tolerance=tolerance)
    kind, time_col = F.col("_kind"), F.col(time)
    valid_probes = probes_df.filter(all_not_null(*by, time)).select(
        *by, time, F.lit(_PROBE).alias("_kind")
    )
    events_df = (
        points_df.filter(all_not_null(*by, time, value))
        .select(*by, time, value, F.explode(F.lit([_ARRIVAL, _EXPIRY])).alias("_kind"))
        .withColumn(
            time,
            F.when(kind == _EXPIRY, time_col + interval(tolerance)).otherwise(time_col),
        )
    )
    timeline = assign_time_buckets(
        valid_probes.unionByName(events_df, allowMissingColumns=True), time, tolerance
    )

    aggregates = {"_next": following(time)}
    for prefix, scope, event_kind in (
        ("head", so_far, _ARRIVAL),
        ("tail", ahead, _EXPIRY),
    ):
        matches_kind = kind == event_kind
        event_value = F.when(matches_kind, F.col(value))
        aggregates |= {
            f"{prefix}_count": scope(F.sum, matches_kind.cast("int")),
            f"{prefix}_time": scope(F.min, F.when(matches_kind, time_col)),
            f"{prefix}_min": scope(F.min, event_value),
            f"{prefix}_max": scope(F.max, event_value),
            f"{prefix}_sum": scope(F.sum, event_value),
        }
    return (
        OrderedGroups(timeline, [TIME_BUCKET, *by], [time, "_kind"])
        .with_totals(**aggregates)
        .filter((kind == _PROBE) & ~F.equal_null("_next", time))
        .select(
            *by,
            time,
            F.expr("head_count + tail_count AS count"),
            F.coalesce(F.col("tail_time") - interval(tolerance), "head_time").alias(
                "oldest_time"
            ),
            F.expr("least(head_min, tail_min) AS min"),
            F.expr("greatest(head_max, tail_max) AS max"),
            F.expr(
                "try_divide(nvl(head_sum, 0) + nvl(tail_sum, 0), head_count + tail_count) AS mean"
            ),
        )
    )
