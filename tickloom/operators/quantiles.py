"""Sort-based exact quantiles. ``F.median`` would buffer all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import OrderedGroups, overall, place


def aggregate_with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    spread_by: Column | None = None,
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, plus any extra aggregates.

    Quantiles that fall between two values are linearly interpolated. ``spread_by`` is a coarser
    form of the value, used to partition large groups across tasks.
    """
    groups = OrderedGroups(df, by, [value], spread_by=spread_by, nulls_last=True)
    n_values = overall(F.sum, F.isnotnull(value).cast("int"))
    ranked_df = groups.with_totals(_place=place(), _count=n_values)

    def compute_quantile(probability: float) -> Column:
        weight = F.expr(f"1 - abs(_place - 1 - {probability!r}D * (_count - 1))")
        return F.sum(F.when(weight > 0, weight * F.col(value)))

    quantile_aggs = (
        compute_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    )
    return ranked_df.groupBy(*by).agg(*quantile_aggs, *extra_aggs)
