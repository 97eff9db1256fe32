"""Predefined queries over a source folder, each a function of ``(spark, folder)``.

Queries that need persisted tables build them in a temporary warehouse under the shared checkpoint
directory, so they can run on any delivery without modifying an existing warehouse.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = ()


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
