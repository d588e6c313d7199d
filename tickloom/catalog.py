"""Catalog of built-in queries: every public function that requires only ``(spark, folder)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    required_params = [
        parameter.name
        for parameter in inspect.signature(function).parameters.values()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.VAR_KEYWORD
    ]
    return required_params == ["spark", "folder"] and not function.__name__.startswith(
        "_"
    )


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by the module that defines them."""
    queries = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_info.name and _is_query(function):
                    queries[name] = function
    return queries
