"""Discover named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "plans", "jobs", "quality", "reports", "streaming", "models")


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a ``Dataset`` directory."""
    modules = [import_module(f"playmart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
