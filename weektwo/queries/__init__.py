"""Predefined queries that run each job and analysis against a directory of tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The directory is treated as read-only:
jobs that modify the report or the models work on a copy in scratch storage.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "jobs",
    "evaluation",
    "training",
    "engagement",
    "audits",
    "streams",
    "steps",
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: query
        for module in (import_module(f"{__name__}.{name}") for name in _MODULES)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
