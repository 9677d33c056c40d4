"""Catalog of queries by name. Each package defines its queries in a `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "store",
    "results",
    "models",
    "warehouse",
    "workload",
    "suite",
    "timings",
    "streaming",
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` that are annotated to return a DataFrame, in source order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from every package in `PACKAGES`, keyed by name."""
    return discover_queries(
        *(import_module(f"benchlake.{package}.queries") for package in PACKAGES)
    )
