"""Top-1 per group as an aggregate, so partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest and NaN highest, so the result does not depend on the input order.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*by, *order))]
    latest_df = df.groupBy(*by).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest_df.select(*by, "_winner.*").select(*df.columns)
