"""Discover the named queries defined in each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "models",
    "forecasting",
    "quality",
    "reports",
    "plans",
    "streaming",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name. Each takes a SparkSession and a source directory."""
    modules = (import_module(f"tillworks.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
