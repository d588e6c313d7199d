"""Null filters that, unlike ``DataFrame.dropna``, are pushed down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))
