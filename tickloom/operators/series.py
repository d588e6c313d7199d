"""Window expressions over ordered partitions that are each known to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, interval


class SeriesWindow:
    """A window partitioned by ``by`` and sorted ascending by ``order``.

    If the partitions are blocks of a longer series, ``place_column`` holds the row number within
    the full series.
    """

    def __init__(
        self,
        by: Sequence[str],
        order: Sequence[str],
        nulls_last: bool = False,
        place_column: str | None = None,
    ) -> None:
        self.by = by
        self.order = order
        self.nulls_last = nulls_last
        self.place_column = place_column

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window specification, without a frame."""
        sort_order = F.asc_nulls_last if self.nulls_last else F.asc_nulls_first
        return Window.partitionBy(*self.by).orderBy(*map(sort_order, self.order))

    @cached_property
    def _window_sql(self) -> str:
        keys = ", ".join(f"`{name}`" for name in self.by) or "0"
        null_order = "NULLS LAST" if self.nulls_last else "NULLS FIRST"
        order = ", ".join(f"`{name}` {null_order}" for name in self.order)
        return f"PARTITION BY {keys} ORDER BY {order}"

    def lag_sql(self, column: str, offset: int) -> str:
        """Return ``lag`` as a SQL string, which is much faster to build in bulk than a ``Column``."""
        if offset == 0:
            return f"`{column}`"
        return f"lag(`{column}`, {offset}) OVER ({self._window_sql})"

    def so_far_sql(self, aggregate: str) -> str:
        """Return a cumulative aggregate as a SQL string; see ``so_far``."""
        return f"{aggregate} OVER ({self._window_sql} ROWS UNBOUNDED PRECEDING)"

    def lag(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row, or null if there is none."""
        return F.expr(self.lag_sql(column, offset))

    def lead(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row, or null if there is none."""
        return F.lead(column, offset).over(self.window)

    def place(self) -> Column:
        """Return the 1-based row number within the series."""
        if self.place_column is not None:
            return F.col(self.place_column)
        return F.row_number().over(self.window).cast("long")

    def so_far(self, aggregate: Column) -> Column:
        """Return a cumulative aggregate over the current row and all preceding rows."""
        return aggregate.over(self.window.rowsBetween(Window.unboundedPreceding, 0))

    def is_contiguous(self, time: str, size: int, step: timedelta = HOUR) -> Column:
        """Return whether the last ``size`` rows exist and span exactly ``size - 1`` steps.

        The result is never null. Only the endpoints are compared, so a duplicate or off-grid row
        can mask a missing one.
        """
        span = F.col(time) - self.lag(time, size - 1)
        return span.eqNullSafe(interval((size - 1) * step))
