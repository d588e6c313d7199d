"""Building blocks for column expressions that operate on arrays within a row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value only once.

    Spark does not eliminate common subexpressions inside lambda functions, so it would otherwise
    re-evaluate a value for every array element.
    """
    names = [f"value{i}" for i in range(len(values))]
    bindings = F.array(
        F.struct(*(value.alias(name) for value, name in zip(values, names)))
    )
    return F.transform(
        bindings, lambda record: body(*(record[name] for name in names))
    )[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Requires an associative ``combine`` and no null elements.

    Uses stride doubling (Hillis and Steele, 1986), since appending one element at a time would copy
    the array on every append.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(elements: Column) -> Column:
        last_step = F.log2(F.size(elements) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), elements, scan_step)

    return let([values], scan)
