"""Discover the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "mail",
    "sheets",
    "labels",
    "upkeep",
    "reports",
    "revenue",
    "advice",
    "customers",
    "goods",
    "estimates",
    "streams",
    "predictions",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the functions defined in ``module``, excluding imported and private ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
