"""Registry of built-in queries. Each takes a Spark session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "ingestion",
    "staging",
    "marts",
    "quality",
    "governance",
    "monitoring",
    "analytics",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = (import_module(f"claimloom.{area}.queries") for area in AREAS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
