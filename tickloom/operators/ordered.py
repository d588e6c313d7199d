"""Window functions over ordered groups of any size.

A group can be divided into slices across tasks, by a caller-supplied expression and by sampled
split boundaries. Each slice is aggregated to one row, and the partial aggregates of the other
slices are prepended or appended to it as a seed row. A regular window over the seeded slice then
produces the same result as a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.checks import require_positive
from tickloom.operators.crowding import (
    IS_SPLIT,
    SPLIT_ID,
    GroupSizes,
    estimate_sizes,
    split_crowded,
    estimate_task_count,
)
from tickloom.operators.series import SeriesWindow

MergeFunction = Callable[[Column | str], Column]
TrailingTransform = Callable[[DataFrame, SeriesWindow], DataFrame]

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_FRONT_SEED, _DATA, _BACK_SEED = -1, 0, 1

# Block size as a multiple of the trailing window size. About 1% of the rows are replicated.
_WINDOWS_PER_BLOCK = 100


@dataclass(frozen=True)
class GroupAggregate:
    """A window aggregate over an ordered group. ``merge`` is F.sum, F.min or F.max."""

    merge: MergeFunction
    value: Column | str
    scope: Literal["so_far", "ahead", "overall", "previous", "following"]

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over an ordered window, which must be reversed for ``ahead``."""
        if self.scope == "previous":
            return F.lag(self.value).over(window)
        if self.scope == "following":
            return F.lead(self.value).over(window)
        frame_end = _LAST if self.scope == "overall" else Window.currentRow
        return self.merge(self.value).over(window.rowsBetween(_FIRST, frame_end))


def so_far(merge: MergeFunction, value: Column | str) -> GroupAggregate:
    """Aggregate over the current row and all preceding rows."""
    return GroupAggregate(merge, value, "so_far")


def ahead(merge: MergeFunction, value: Column | str) -> GroupAggregate:
    """Aggregate over the current row and all following rows. Adds a sort, but no extra shuffle."""
    return GroupAggregate(merge, value, "ahead")


def overall(merge: MergeFunction, value: Column | str) -> GroupAggregate:
    """Aggregate over all rows of the group."""
    return GroupAggregate(merge, value, "overall")


def previous(value: Column | str) -> GroupAggregate:
    """Get the previous row's value (lag). Values must be non-null and non-decreasing."""
    return GroupAggregate(F.max, value, "previous")


def following(value: Column | str) -> GroupAggregate:
    """Get the next row's value (lead). Values must be non-null and non-decreasing."""
    return GroupAggregate(F.min, value, "following")


def place() -> GroupAggregate:
    """Get the 1-based row number within the group, as a 64-bit integer."""
    return so_far(F.sum, F.lit(1))


class OrderedGroups:
    """Rows grouped by ``by`` and sorted ascending by ``order``. Null keys form a group.

    ``spread_by`` is a coarser form of the first order column, such as the date of a timestamp, used
    to partition every group across tasks. Slices that are still too large are split further, and
    the task count scales with the row count. The constructor runs a sampling job to estimate sizes,
    so materialize inputs that are expensive to compute. Pass ``sizes``, or an upper bound on them,
    to skip that job.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        spread_by: Column | None = None,
        nulls_last: bool = False,
        sizes: GroupSizes | None = None,
    ) -> None:
        self._by = list(by)
        self._order = list(order)
        self._nulls_last = nulls_last
        self._ascending = F.asc_nulls_last if nulls_last else F.asc_nulls_first
        self._descending = F.desc_nulls_first if nulls_last else F.desc_nulls_last
        self._slices: list[str] = []

        if spread_by is not None:
            df = df.withColumn("_slice", spread_by)
            self._slices.append("_slice")
        sort_key: Sequence[Column | str] = order
        if nulls_last:
            sort_key = [key for name in order for key in (F.isnull(name), name)]
        group_cols = [*by, *self._slices]
        sizes = sizes or estimate_sizes(df, group_cols)
        self._tasks = estimate_task_count(df.sparkSession, sizes.total)
        split_df = split_crowded(df, group_cols, sort_key, sizes)
        if split_df is not None:
            self._slices.append(SPLIT_ID)
        self._rows = df if split_df is None else split_df

    def with_totals(self, **aggregates: GroupAggregate) -> DataFrame:
        """Add a column for each aggregate, shuffling the input rows once."""
        keys = [*self._by, *self._slices]
        if not self._slices:
            return self._windowed(
                self._dealt(self._rows, keys), aggregates, self._order
            )
        values = {name: _to_column(agg.value) for name, agg in aggregates.items()}
        seeds_df = self._seeds(self._rows.withColumns(values), aggregates)
        shuffled_df = self._dealt(
            self._rows.unionByName(seeds_df, allowMissingColumns=True), keys
        )
        # A task buffers all of its shuffle output, so add the value columns after the shuffle.
        seed = F.col("_seed")
        seeded_df = shuffled_df.withColumns(
            {
                name: F.when(seed.isNull(), value).otherwise(seed[name])
                for name, value in (values | {"_role": F.lit(_DATA)}).items()
            }
        ).drop("_seed")
        seeded_aggregates = {
            name: replace(agg, value=name) for name, agg in aggregates.items()
        }
        return (
            self._windowed(seeded_df, seeded_aggregates, ["_role", *self._order])
            .filter(f"_role = {_DATA}")
            .drop("_role", IS_SPLIT, *self._slices)
        )

    def with_trailing(
        self, size: int, transform: TrailingTransform, *, by_range: bool = False
    ) -> DataFrame:
        """Apply ``transform`` to add columns over a trailing window of at most ``size`` rows.

        Sliced groups are assigned row numbers first, then repartitioned into overlapping blocks.
        ``by_range`` range-partitions unsliced groups, so sorting by group needs no extra shuffle.
        """
        require_positive(window=size)
        if not self._slices:
            df = self._dealt(self._rows, self._by, by_range=by_range)
            return transform(df, SeriesWindow(self._by, self._order, self._nulls_last))
        block_size = _WINDOWS_PER_BLOCK * size
        block_ids = (
            f"sequence(_place div {block_size}, (_place + {size - 1}) div {block_size})"
        )
        blocks_df = self.with_totals(_place=place()).selectExpr(
            "*", f"explode({block_ids}) AS _block"
        )
        keys = ["_block", *self._by]
        series = SeriesWindow(keys, ["_place"], place_column="_place")
        result_df = transform(self._dealt(blocks_df, keys), series)
        return result_df.filter(f"_block = _place div {block_size}").drop(
            "_block", "_place"
        )

    def _dealt(
        self, df: DataFrame, keys: Sequence[str], *, by_range: bool = False
    ) -> DataFrame:
        """Repartition as needed for parallelism. A window over ``keys`` reuses that shuffle."""
        partition_args = [self._tasks] if self._tasks else []
        if by_range:
            return df.repartitionByRange(*partition_args, *map(self._ascending, keys))
        return df.repartition(*partition_args, *keys) if partition_args and keys else df

    def _windowed(
        self,
        df: DataFrame,
        aggregates: Mapping[str, GroupAggregate],
        order: Sequence[str],
    ) -> DataFrame:
        window = Window.partitionBy(*self._by, *self._slices)
        forward = window.orderBy(*map(self._ascending, order))
        lookahead_names = [
            name for name, agg in aggregates.items() if agg.scope == "ahead"
        ]
        forward_cols = {
            name: aggregates[name].over(forward)
            for name in aggregates
            if name not in lookahead_names
        }
        if not lookahead_names:
            return df.withColumns(forward_cols)
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        backward = window.orderBy(F.desc("_row"))
        return (
            df.withColumns(forward_cols | {"_row": F.row_number().over(forward)})
            .withColumns(
                {name: aggregates[name].over(backward) for name in lookahead_names}
            )
            .select(*dict.fromkeys([*df.columns, *aggregates]))
        )

    def _seeds(
        self, df: DataFrame, aggregates: Mapping[str, GroupAggregate]
    ) -> DataFrame:
        """Build each slice's ``_seed`` rows, which aggregate the preceding or following slices."""
        seeds = []
        for role, direction, scopes in (
            (_FRONT_SEED, self._ascending, {"so_far", "overall", "previous"}),
            (_BACK_SEED, self._descending, {"ahead", "overall", "following"}),
        ):
            if any(agg.scope in scopes for agg in aggregates.values()):
                window = Window.partitionBy(*self._by).orderBy(
                    *map(direction, self._slices)
                )
                frame = window.rowsBetween(_FIRST, -1)
                values = (
                    aggregates[name].merge(name).over(frame).alias(name)
                    for name in aggregates
                )
                seeds.append(F.struct(F.lit(role).alias("_role"), *values))
        summaries_df = self._summaries(df, aggregates).withColumn(
            "_seeds", F.array(*seeds)
        )
        return summaries_df.select(
            *self._by, *self._slices, F.explode("_seeds").alias("_seed")
        )

    def _summaries(
        self, df: DataFrame, aggregates: Mapping[str, GroupAggregate]
    ) -> DataFrame:
        """Compute the partial aggregates of each slice."""
        keys = [*self._by, *self._slices]

        def aggregate_slices(source_df: DataFrame, names: Iterable[str]) -> DataFrame:
            return source_df.groupBy(*keys).agg(
                *(aggregates[n].merge(n).alias(n) for n in names)
            )

        if self._slices == [SPLIT_ID]:
            df = df.filter(IS_SPLIT)
        struct_cols = [
            name
            for name in aggregates
            if isinstance(df.schema[name].dataType, StructType)
        ]
        if not struct_cols:
            return aggregate_slices(df, aggregates)
        # Spark uses sort-based aggregation for structs, so filter out null structs first.
        partial_dfs = [
            aggregate_slices(df.filter(F.isnotnull(name)), [name])
            for name in struct_cols
        ]
        if scalar_cols := [name for name in aggregates if name not in struct_cols]:
            partial_dfs.append(aggregate_slices(df, scalar_cols))
        else:
            partial_dfs.append(
                df.filter(F.isnull(struct_cols[0])).select(*keys).distinct()
            )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return aggregate_slices(reduce(union_by_name, partial_dfs), aggregates)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
