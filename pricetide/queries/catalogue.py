"""Discover the predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetide import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``pricetide.queries`` subpackage, keyed by name."""
    subpackages = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }
