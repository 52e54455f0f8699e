"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.queries",
    "sources.queries",
    "quality.queries",
    "analytics.queries",
    "learning.queries",
    "streaming.queries",
    "plans.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take a ``data_dir`` parameter."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(import_module(f"harvestlake.{module}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
