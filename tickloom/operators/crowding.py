"""Handle data skew by splitting groups that are too large for one task into contiguous ranges.

A window processes each group in a single task, which adaptive query execution cannot split. Time
buckets distribute a hot key, but one bucket can still be too large because of a dense feed, a busy
hour or a heavily duplicated row. Sampling identifies those groups and their split boundaries, and
estimates the total number of tasks needed. Both affect only partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize

SPLIT_ID = "_part"
IS_SPLIT = "_is_cut"

# Approximate minimum number of rows per split.
MIN_PART_ROWS = "spark.tickloom.minPartRows"
_DEFAULT_MIN_PART_ROWS = 500_000

# Target number of rows per task in a window's shuffle.
TASK_ROWS = "spark.tickloom.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_SAMPLES_PER_SPLIT = 32


@dataclass(frozen=True)
class GroupSizes:
    """Estimated total and largest-group row counts, with an optional ``by_day`` breakdown."""

    total: int
    largest: int
    by_day: Mapping[int, GroupSizes] | None = None

    @classmethod
    def of_days(cls, by_day: Mapping[int, GroupSizes]) -> GroupSizes:
        """Combine daily sizes, assuming that no group spans multiple days."""
        total = sum(sizes.total for sizes in by_day.values())
        return cls(
            total, max((sizes.largest for sizes in by_day.values()), default=0), by_day
        )

    def on(self, days: Iterable[int]) -> GroupSizes:
        """Return the sizes for the given days only."""
        return self.of_days(
            {day: self.by_day[day] for day in days if day in self.by_day}
        )

    def __add__(self, other: GroupSizes) -> GroupSizes:
        """Return an upper bound for the union, since the two largest groups may share a key."""
        return GroupSizes(self.total + other.total, self.largest + other.largest)


def estimate_sizes(
    df: DataFrame, group_cols: Sequence[str], day_of: str | None = None
) -> GroupSizes:
    """Estimate group sizes from a sample, at the cost of one narrow scan.

    ``day_of`` names a timestamp column in ``group_cols``. If set, sizes are also reported per day.
    """
    spark = df.sparkSession
    fraction = min(
        1.0, _SAMPLES_PER_SPLIT / min(_get_min_part_rows(spark), _get_task_rows(spark))
    )
    sample_df = df.sample(fraction, seed=1).withColumn(
        "_group", F.xxhash64(*group_cols)
    )
    if day_of is not None:
        group_counts = sample_df.groupBy(
            F.expr(f"unix_date(date(`{day_of}`)) AS _day"), "_group"
        ).count()
        daily_counts = (
            group_counts.groupBy("_day").agg(F.sum("count"), F.max("count")).collect()
        )
        return GroupSizes.of_days(
            {
                day: GroupSizes(round(n / fraction), round(n_max / fraction))
                for day, n, n_max in daily_counts
            }
        )
    # The top two counts of the rollup are the grand total and the largest group.
    top_counts = sample_df.rollup("_group").count().orderBy(F.desc("count")).take(2)
    total, largest = [round(size / fraction) for _, size in top_counts] or (0, 0)
    return GroupSizes(total, largest)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of tasks needed to sort ``n_rows``, or None if Spark's default is enough.

    Spark uses at most ``spark.sql.shuffle.partitions`` and coalesces them by compressed size, which
    can leave a single task with millions of narrow rows and a gigabyte of sort buffers.
    """
    required_tasks = math.ceil(n_rows / _get_task_rows(spark))
    default_tasks = min(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_tasks if required_tasks > default_tasks else None


def is_crowded(spark: SparkSession, sizes: GroupSizes) -> bool:
    """Return whether any group needs splitting, which takes several scans of the input."""
    return sizes.largest > 2 * _get_target_part_rows(spark, sizes)


def split_crowded(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sizes: GroupSizes | None = None,
) -> DataFrame | None:
    """Assign each row a ``SPLIT_ID`` within its group, or return None if no group needs splitting.

    ``SPLIT_ID`` is non-decreasing along ``order`` (ascending, nulls first). ``IS_SPLIT`` is false
    for unsplit groups. A split is about half an average shuffle partition, capped at
    ``TASK_ROWS``, so at most about two boundaries per task are broadcast.
    """
    # Hash collisions are harmless: the colliding groups just share split boundaries.
    group_hash = F.xxhash64(*group_cols)
    sort_key = F.struct(*order).alias("_order")
    boundaries_df = _find_split_boundaries(
        df, group_hash, sort_key, sizes or estimate_sizes(df, group_cols)
    )
    if boundaries_df is None:
        return None
    max_boundaries, has_tied_boundaries = boundaries_df.selectExpr(
        "coalesce(max(size(_cuts)), 0)",
        "bool_or(size(array_distinct(transform(_cuts._order, c -> xxhash64(c)))) < size(_cuts))",
    ).first()
    if has_tied_boundaries:
        salted_df = _salt_tied_rows(df, F.xxhash64(group_hash, sort_key), boundaries_df)
    else:
        salted_df = df.withColumn("_lot", F.lit(0.0))

    split_df = (
        salted_df.withColumn("_group", group_hash)
        .join(F.broadcast(boundaries_df), "_group", "left")
        .withColumns({IS_SPLIT: F.isnotnull("_cuts"), SPLIT_ID: F.lit(0)})
        .withColumn("_position", F.when(F.col(IS_SPLIT), F.struct(sort_key, "_lot")))
    )
    # Binary search for the number of boundaries below the row, unrolled to stay in codegen.
    # Do not filter on SPLIT_ID: Spark would inline each step twice into the next.
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = f"get(_cuts, {SPLIT_ID} + {step - 1}) < _position"
        split_df = split_df.withColumn(
            SPLIT_ID, F.expr(f"{SPLIT_ID} + if({is_past_boundary}, {step}, 0)")
        )
    return split_df.select(*df.columns, SPLIT_ID, IS_SPLIT)


def _get_target_part_rows(spark: SparkSession, sizes: GroupSizes) -> float:
    half_partition = sizes.total / (2 * _get_shuffle_partitions(spark))
    return max(_get_min_part_rows(spark), min(half_partition, _get_task_rows(spark)))


def _get_min_part_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_PART_ROWS, str(_DEFAULT_MIN_PART_ROWS)))


def _get_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_tied_rows(
    df: DataFrame, key_hash: Column, boundaries_df: DataFrame
) -> DataFrame:
    """Add a random salt, ``_lot``, to rows whose sort key is frequent enough to span splits.

    Only those rows are materialized, so that task retries and later reads see the same salt.
    """
    boundary_keys = boundaries_df.selectExpr(
        "_group", "explode(_cuts._order) AS _order"
    )
    key_counts = boundary_keys.groupBy(
        F.xxhash64("_group", "_order").alias("_tie")
    ).count()
    hot_keys = F.broadcast(key_counts.filter("count > 1"))
    is_hot_key = key_hash == F.col("_tie")
    salted_df = materialize(
        df.join(hot_keys, is_hot_key, "left_semi").withColumn("_lot", F.rand())
    )
    return (
        df.join(hot_keys, is_hot_key, "left_anti")
        .withColumn("_lot", F.lit(0.0))
        .unionByName(salted_df)
    )


def _find_split_boundaries(
    df: DataFrame, group_hash: Column, sort_key: Column, sizes: GroupSizes
) -> DataFrame | None:
    """Return sorted boundaries (``_cuts``) per large ``_group``, or None if no split is needed."""
    spark = df.sparkSession
    if not is_crowded(spark, sizes):
        return None
    samples_per_split = min(_SAMPLES_PER_SPLIT, _get_min_part_rows(spark))
    rows_per_split = _get_target_part_rows(spark, sizes)
    position = F.struct(sort_key, F.rand().alias("_lot")).alias("_position")
    return materialize(
        df.sample(samples_per_split / rows_per_split, seed=2)
        .select(group_hash.alias("_group"), position)
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_group").orderBy("_position")),
        )
        .filter(F.col("_rank") % samples_per_split == 0)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
