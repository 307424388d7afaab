"""Discover the named queries and look up their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    "energy",
    "runs",
    "streams",
    "documents",
    "storage",
    "history",
    "audits",
    "fleet",
    "models",
    "report_steps",
    "run_steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the plan modules' public functions that return a DataFrame, keyed by name."""
    queries = {}
    for module_name in _PLAN_MODULES:
        module = import_module(f"{__package__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_member = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_member
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over views of the same tables, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if not find_spec(module_name):
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
