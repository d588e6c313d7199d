"""As-of joins: match each row to the nearest rows of another time series.

Both sides are unioned into one timeline and sorted once. No row pairs are generated, so the cost
is linear in the input size regardless of density.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import (
    DAY,
    MICROSECOND,
    interval,
    period_start,
    steps_between,
)
from tickloom.operators.cells import (
    TIME_BUCKET,
    get_bucket_width,
    assign_time_buckets,
    replicate_to_adjacent_buckets,
)
from tickloom.operators.checks import require_joinable, require_positive
from tickloom.operators.crowding import GroupSizes, estimate_sizes
from tickloom.operators.ordered import OrderedGroups, ahead, following, so_far


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta | None,
    period: timedelta = DAY,
    keep_highest: str | None = None,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    A match must be strictly less than ``tolerance`` old. Without a tolerance the lookback is
    unbounded, and each key is partitioned by time into ranges of ``period``. Ties on the right
    timestamp go to the greatest row, comparing its other columns from left to right with nulls
    lowest. Null keys and timestamps never match, and unmatched left rows get nulls.

    ``keep_highest`` names a left column. If set, left rows are deduplicated on key and timestamp
    (including nulls), keeping the row with the highest value in it. This reuses the join's sort.

    Pass ``sizes`` covering both sides, as returned by ``estimate_asof_sizes``, to skip sampling.
    """
    timeline = _union_join_sides(left, right, by, left_time, right_time, tolerance)
    if tolerance is None:
        group_cols = by
        spread_by = period_start(left_time, period)
    else:
        group_cols, spread_by = [TIME_BUCKET, *by], None

    order_cols = [left_time, "_is_left"]
    aggregates = {"_match": so_far(F.max, "_match")}
    keep_condition = F.col("_is_left")
    if keep_highest is not None:
        # The last row per timestamp has the highest value. Null timestamps sort first and tie.
        timestamp = F.coalesce(left_time, F.expr("TIMESTAMP_NTZ '-100000-01-01'"))
        order_cols.append(keep_highest)
        aggregates["_next_instant"] = following(timestamp)
        keep_condition &= ~F.equal_null("_next_instant", timestamp)

    groups = OrderedGroups(
        timeline, group_cols, order_cols, spread_by=spread_by, sizes=sizes
    )
    matched_df = groups.with_totals(**aggregates).filter(keep_condition)
    if tolerance is not None:
        match = F.col("_match")
        within_tolerance = F.col(left_time) - match[right_time] < interval(tolerance)
        matched_df = matched_df.withColumn("_match", F.when(within_tolerance, match))
    return matched_df.select(*left.columns, "_match.*")


def estimate_asof_sizes(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    by_day: bool = False,
) -> GroupSizes:
    """Estimate the group sizes for ``asof_join``, so that several joins can share one sample."""
    timeline = _union_join_sides(left, right, by, left_time, right_time, tolerance)
    return estimate_sizes(
        timeline, [TIME_BUCKET, *by], day_of=TIME_BUCKET if by_day else None
    )


def _union_join_sides(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta | None,
) -> DataFrame:
    """Union both sides. With a tolerance, assign rows to every time bucket they can match in."""
    require_joinable(left, right, by)
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*by, right_time)),
    ]
    probes_df = left.withColumn("_is_left", F.lit(True))
    candidates_df = right.filter(all_not_null(*by, right_time)).select(
        *by,
        F.col(right_time).alias(left_time),
        F.struct(*right_cols).alias("_match"),
        F.lit(False).alias("_is_left"),
    )
    if tolerance is not None:
        require_positive(tolerance=tolerance)
        width = get_bucket_width(tolerance)
        probes_df = assign_time_buckets(probes_df, left_time, width)
        candidates_df = replicate_to_adjacent_buckets(
            candidates_df, left_time, width, tolerance
        )
    return probes_df.unionByName(candidates_df, allowMissingColumns=True)


def interpolate(
    probes_df: DataFrame,
    points_df: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    value: str,
    tolerance: timedelta,
) -> DataFrame:
    """Interpolate a finite ``value`` at each distinct non-null key and timestamp of ``probes_df``.

    ``before_time`` is the timestamp of the latest point at or before the probe, and ``after_time``
    that of the earliest point after it. Each must be less than ``tolerance`` away. ``estimate`` is
    the linear interpolation between the two points, or the value of the only one found. Ties on
    timestamp go to the highest value.
    """
    require_positive(tolerance=tolerance)
    width = get_bucket_width(tolerance)
    valid_probes = probes_df.filter(all_not_null(*by, time)).select(
        *by, time, F.lit(True).alias("_is_probe")
    )
    valid_points = points_df.filter(all_not_null(*by, time, value)).select(
        *by, time, value, F.lit(False).alias("_is_probe")
    )
    timeline = assign_time_buckets(valid_probes, time, width).unionByName(
        replicate_to_adjacent_buckets(
            valid_points, time, width, tolerance, both_ways=True
        ),
        allowMissingColumns=True,
    )

    time_col = F.col(time)
    value_col = F.col(value)
    is_probe = F.col("_is_probe")
    point = F.when(
        ~is_probe, F.struct(time_col.alias("time"), value_col.alias("value"))
    )
    # Negate the value so that min picks the earliest point and breaks ties by highest value.
    negated_point = F.when(
        ~is_probe, F.struct(time_col.alias("time"), (-value_col).alias("negated"))
    )
    neighbors_df = (
        OrderedGroups(timeline, [TIME_BUCKET, *by], [time, "_is_probe"])
        .with_totals(
            _before=so_far(F.max, point),
            _next=following(time),
            _after=ahead(F.min, negated_point),
        )
        .filter(is_probe & ~F.equal_null("_next", time))
    )

    before = F.col("_before")
    after = F.col("_after")
    max_gap = interval(tolerance)
    within_tolerance_df = neighbors_df.withColumns(
        {
            "_before": F.when(time_col - before["time"] < max_gap, before),
            "_after": F.when(after["time"] - time_col < max_gap, after),
        }
    )
    start, end = before["value"], -after["negated"]
    elapsed_us = steps_between(time_col, before["time"], MICROSECOND)
    gap_us = steps_between(after["time"], before["time"], MICROSECOND)
    return within_tolerance_df.select(
        *by,
        time,
        before["time"].alias("before_time"),
        after["time"].alias("after_time"),
        F.coalesce(start + (end - start) * (elapsed_us / gap_us), start, end).alias(
            "estimate"
        ),
    )
