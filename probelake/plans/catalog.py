"""Discover the predefined queries and index them by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from probelake import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the subpackages of `probelake.plans`, keyed by name."""
    packages = [
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in getmembers(package, isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
