"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickloom.sources.tables import SCHEMAS, get_table_path

NOON = datetime(2021, 11, 21, 12)
# NOON in epoch nanoseconds, as an upstream system might write it to a microsecond column.
FAR_FUTURE = 1_637_496_000 * 10**9
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(hours=hours, **timedelta_kwargs)


def arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def create_df(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every market data table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            get_table_path(str(folder), name),
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(folder, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its sibling ``*_sql`` module, if any."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


def list_data_files(folder) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition of a table."""
    partitions = (path for path in Path(folder).iterdir() if "=" in path.name)
    return {
        path.name: {file.name for file in path.glob("*.parquet")} for path in partitions
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method: str, call: int = 1, *, after: bool = False):
    """Inject a crash just before or after the nth call to a method, and assert the job fails."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    with mock.patch.object(owner, method, inject_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ActionRecorder:
    """Records the DataFrames a job writes or collects. Each action is one scan of its inputs."""

    def __init__(self) -> None:
        self.frames = []

    def over(self, path_substring: str) -> list[str]:
        """Return the optimized plans of actions that read a path containing ``path_substring``."""
        return [
            df._jdf.queryExecution().optimizedPlan().toString()
            for df in self.frames
            if any(path_substring in file for file in df.inputFiles())
        ]


@contextmanager
def recording_passes(spark):
    recorder = ActionRecorder()
    df_class = type(spark.range(0))
    collect = df_class.collect
    write = df_class.write.fget

    def record(df):
        recorder.frames.append(df)
        return df

    with (
        mock.patch.object(df_class, "collect", lambda df: collect(record(df))),
        mock.patch.object(df_class, "write", property(lambda df: write(record(df)))),
    ):
        yield recorder


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match, ignoring order. Doubles may differ by a relative ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_cols = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple):
        exact = [repr(value) for i, value in enumerate(row) if i not in float_cols]
        return exact, [
            "" if row[i] is None else f"{row[i] + 0.0:.9e}" for i in sorted(float_cols)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
            )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    actual_schema, expected_schema = (
        list(zip(t.column_names, t.schema.types)) for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(
        _get_unmatched_rows(actual, expected), _get_unmatched_rows(expected, actual)
    )


def _get_unmatched_rows(left: pa.Table, right: pa.Table) -> pa.Table:
    """Return ``left EXCEPT ALL right``. Only these rows need the slower approximate comparison."""
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("those", right)
        return connection.sql("FROM these EXCEPT ALL FROM those").to_arrow_table()
