"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "reports",
    "sources",
    "sinks",
    "operators",
    "functions",
    "quality",
    "updates",
    "streaming",
    "analytics",
    "network",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"bidledger.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
