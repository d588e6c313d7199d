"""Rolling means, standard deviations and correlations in O(log window size) time per row.

Spark recomputes a sliding frame from scratch for every row. Differencing cumulative sums would
avoid that, but loses all precision on high prices with low variance and never recovers from a NaN.

Instead, each window is merged from shorter runs of rows fetched with ``lag``: for example, 20 rows
are five runs of four. A run stores its count, its sums of deviations and the sums of their
products. Deviations are relative to the run's *origin*, its last value, so they stay small and are
zero for constant values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.checks import require_positive
from tickloom.operators.series import SeriesWindow

_MAX_RUNS_PER_MERGE = 7


def _plan_merge_steps(size: int) -> list[tuple[range, range]]:
    """Return, for each step, the offsets of the previous step's runs and single rows to merge."""
    if size <= _MAX_RUNS_PER_MERGE:
        return [(range(0), range(size))]
    n_runs = min(range(4, _MAX_RUNS_PER_MERGE + 1), key=lambda n: (size % n, -n))
    run_size = size // n_runs
    return [
        *_plan_merge_steps(run_size),
        (range(0, n_runs * run_size, run_size), range(n_runs * run_size, size)),
    ]


class RollingMoments:
    """Rolling statistics of ``values`` over a trailing window of ``size`` rows, ignoring nulls.

    Build column expressions with the statistic methods, then pass them to ``with_columns``.
    ``correlated`` lists the column pairs to correlate. Each pair must be null in the same rows.
    """

    def __init__(
        self,
        df: DataFrame,
        series: SeriesWindow,
        values: Sequence[str],
        size: int,
        correlated: Sequence[tuple[str, str]] = (),
    ) -> None:
        require_positive(window=size)
        self._series = series
        self._columns = [f"`{name}`" for name in df.columns]
        self._slots = {name: i for i, name in enumerate(values)}
        pairs = [*zip(values, values), *correlated]
        self._pairs = [(self._slots[a], self._slots[b]) for a, b in pairs]
        for run_offsets, row_offsets in _plan_merge_steps(size):
            df = self._merge(df, run_offsets, row_offsets)
        self._rows = df

    def count(self, value: str) -> Column:
        """Return the number of non-null values in the window."""
        return F.expr(f"int(_count{self._slots[value]})")

    def mean(self, value: str) -> Column:
        """Return the mean, or null if the window has no non-null values."""
        i = self._slots[value]
        return F.expr(f"_origin{i} + try_divide(_sum{i}, _count{i})")

    def stdev(self, value: str) -> Column:
        """Return the sample standard deviation: null below two values, NaN if any is non-finite."""
        i = self._slots[value]
        return F.expr(
            f"if(_count{i} > 1, sqrt({_comoment_sql(i, i)} / (_count{i} - 1)), NULL)"
        )

    def correlation(self, first: str, second: str) -> Column:
        """Return the Pearson correlation, or null if either column has zero variance."""
        a, b = self._slots[first], self._slots[second]
        denominator = f"sqrt({_comoment_sql(a, a)}) * sqrt({_comoment_sql(b, b)})"
        return F.expr(f"try_divide({_comoment_sql(a, b)}, {denominator})")

    def with_columns(self, columns: dict[str, Column]) -> DataFrame:
        """Return the input DataFrame with new columns derived from these statistics."""
        new_cols = (column.alias(name) for name, column in columns.items())
        return self._rows.select(*self._columns, *new_cols)

    def _merge(
        self, df: DataFrame, run_offsets: range, row_offsets: range
    ) -> DataFrame:
        """Merge the runs and single rows at the given offsets, recentered on this row's origin.

        Shifting a run of ``n`` values by ``shift`` adds ``n * shift`` to its sum, and
        ``shift * (old sum + new sum)`` to its sum of squares.
        """
        lag_sql = self._series.lag_sql
        lag_aliases: dict[str, str] = {}
        terms: dict[str, list[str]] = defaultdict(list)

        def register_lag(column: str, offset: int) -> str:
            return lag_aliases.setdefault(
                lag_sql(column, offset), f"_lag{len(lag_aliases)}"
            )

        def get_run_field(field: str, offset: int) -> str:
            return f"coalesce({register_lag('_run', offset)}.{field}, 0D)"

        for offset in row_offsets:
            deviations = {}
            for name, i in self._slots.items():
                value = register_lag(name, offset)
                deviations[i] = f"coalesce({value} - _origin{i}, 0D)"
                terms[f"_count{i}"].append(f"double({value} IS NOT NULL)")
                terms[f"_sum{i}"].append(deviations[i])
            for a, b in self._pairs:
                terms[f"_product{a}_{b}"].append(f"{deviations[a]} * {deviations[b]}")

        for offset in run_offsets:
            shifts, sums, shifted_sums = {}, {}, {}
            for i in self._slots.values():
                count, sums[i] = get_run_field(f"_count{i}", offset), get_run_field(
                    f"_sum{i}", offset
                )
                # An empty run inherits an earlier origin, which may be a NaN outside the window.
                shifts[i] = (
                    f"if({count} = 0, 0D, {get_run_field(f'_origin{i}', offset)} - _origin{i})"
                )
                shifted_sums[i] = (
                    f"({sums[i]} + {count} * {shifts[i]})" if offset else sums[i]
                )
                terms[f"_count{i}"].append(count)
                terms[f"_sum{i}"].append(shifted_sums[i])
            for a, b in self._pairs:
                product = f"_product{a}_{b}"
                terms[product].append(get_run_field(product, offset))
                if offset:
                    terms[product] += [
                        f"{shifts[a]} * {shifted_sums[b]}",
                        f"{shifts[b]} * {sums[a]}",
                    ]

        origins = [f"_origin{i}" for i in self._slots.values()]
        lag_exprs = [f"{sql} AS {name}" for sql, name in lag_aliases.items()]
        merge_exprs = [
            f"{' + '.join(addends)} AS {name}" for name, addends in terms.items()
        ]
        if run_offsets:
            # Each lag scans the partition separately, so pack a run's fields into one struct.
            run_struct = f"struct({', '.join([*origins, *terms])}) AS _run"
            df = df.selectExpr(*self._columns, *origins, run_struct)
        lagged_df = df.selectExpr(
            *self._columns, *(origins if run_offsets else self._origins()), *lag_exprs
        )
        return lagged_df.selectExpr(*self._columns, *origins, *merge_exprs)

    def _origins(self) -> Iterator[str]:
        """Yield SQL for each column's last non-null value, which is in the window if it has any."""
        for name, i in self._slots.items():
            last_value = self._series.so_far_sql(f"last(`{name}`, true)")
            yield f"coalesce({last_value}, 0D) AS _origin{i}"


def _comoment_sql(a: int, b: int) -> str:
    """Return SQL for the sum of products of two columns' deviations from their means."""
    return f"(_product{a}_{b} - _sum{a} * try_divide(_sum{b}, _count{a}))"
