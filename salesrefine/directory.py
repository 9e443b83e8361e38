"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from salesrefine import analytics, quality, queries
from salesrefine.datasets import Source


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the three query packages that take a SparkSession and return a DataFrame."""
    modules = (
        import_module(module.name)
        for package in (queries, quality, analytics)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def supports_warehouse_source(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query accepts a warehouse as its source, in addition to a folder."""
    return list(inspect.signature(query).parameters.values())[1].annotation == Source
