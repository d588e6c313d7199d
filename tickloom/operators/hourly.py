"""Window functions for series already aggregated to at most one row per key and hour.

Such a series has at most 8,784 rows per year regardless of the raw data volume. Unlike a raw
series, it safely fits in a single window partition or array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.checks import require_positive
from tickloom.operators.moments import RollingMoments
from tickloom.operators.series import SeriesWindow

# Natural log of the maximum weight within a block. Small enough not to overflow a double, and
# large enough that contributions from two blocks back are negligible.
_LOG_WEIGHT_PER_BLOCK = 500


class HourlySeries(SeriesWindow):
    """Window expressions over hourly rows, partitioned by key and ordered by time."""

    def __init__(self, *by: str, time: str) -> None:
        super().__init__(by, [time])
        self.time = time

    def has_hours(self, hours: int) -> Column:
        """Return whether the current hour and the preceding ``hours - 1`` are all present."""
        require_positive(hours=hours)
        return self.is_contiguous(self.time, hours)

    def log_return(self, value: str) -> Column:
        """Return the hourly log return of a positive value, or null after a gap."""
        return F.when(self.has_hours(2), F.log(F.col(value) / self.lag(value)))

    def with_stdev(
        self,
        df: DataFrame,
        value: str,
        hours: int,
        name: str,
        mean_name: str | None = None,
    ) -> DataFrame:
        """Add the rolling standard deviation and optional mean over ``hours``; null across gaps."""
        flagged_df = df.withColumn("_is_whole", self.has_hours(hours))
        moments = RollingMoments(flagged_df, self, [value], hours)
        is_complete = F.col("_is_whole")
        stats = {mean_name: moments.mean(value)} if mean_name else {}
        stats[name] = moments.stdev(value)
        masked_stats = {key: F.when(is_complete, stat) for key, stat in stats.items()}
        return moments.with_columns(masked_stats).drop("_is_whole")

    def with_exponential_mean(
        self, df: DataFrame, name: str, value: Column, decay: float
    ) -> DataFrame:
        """Add an exponential moving average as ``name``, seeded with the first value.

        The recurrence ``decay * previous + (1 - decay) * value`` unrolls to a running sum with
        growing weights, which a window computes without leaving the JVM. The weights are reset for
        each block of rows to prevent overflow.
        """
        if not 0 < decay < 1:
            raise ValueError(f"decay must lie between 0 and 1, not {decay}")
        block_size = max(1, int(_LOG_WEIGHT_PER_BLOCK / -math.log(decay)))
        index = F.col("_index")
        block_ema = F.col("_within")
        offset = index % block_size
        contribution = F.when(index == 0, value).otherwise((1 - decay) * value)
        block_window = Window.partitionBy(
            *self.by, F.floor(index / block_size)
        ).orderBy(self.time)
        weighted_sum = F.sum(contribution * F.pow(decay, -offset)).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )

        def get_block_carryover(column: Column) -> Column:
            block_end = F.last(
                F.when(offset == block_size - 1, column), ignorenulls=True
            )
            previous_end = block_end.over(
                self.window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.coalesce(previous_end * F.pow(decay, offset + 1), F.lit(0.0))

        return (
            df.withColumn("_index", F.row_number().over(self.window) - 1)
            .withColumn("_within", weighted_sum * F.pow(decay, offset))
            .withColumn(name, block_ema + get_block_carryover(block_ema))
            .withColumn(name, block_ema + get_block_carryover(F.col(name)))
            .drop("_index", "_within")
        )
