"""Registry of named queries: the public functions of each package's ``queries`` module.

Each query takes a SparkSession and a data directory and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "dashboard",
    "fleet",
    "battery",
    "profiling",
    "quality",
    "lake",
    "models",
    "sources",
    "operators",
    "functions",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"voltmere.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_parameters(query: Query, text: str) -> dict[str, str | date]:
    """Parse a query's optional parameters from a ``name=value,name=value`` string."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    types = {parameter.name: parameter.annotation for parameter in optional_params}
    values = {}
    for pair in filter(None, text.split(",")):
        name, _, value = pair.partition("=")
        if name not in types:
            raise ValueError(
                f"{query.__name__} takes {', '.join(types) or 'no parameters'}"
            )
        values[name] = value if types[name] is str else date.fromisoformat(value)
    return values
