"""Argument validation shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame


def require_positive(**values: int | timedelta) -> None:
    """Raise ``ValueError`` if any count or duration is zero or negative."""
    for name, value in values.items():
        if value <= type(value)(0):
            raise ValueError(f"{name} must be positive, not {value}")


def require_joinable(left: DataFrame, right: DataFrame, by: Sequence[str]) -> None:
    """Raise ``ValueError`` if the two sides share a column name other than the join keys."""
    conflicting_cols = sorted(set(left.columns) & set(right.columns) - set(by))
    if conflicting_cols:
        raise ValueError(
            f"both sides have the columns {conflicting_cols}; rename them on one side"
        )
