"""Discover the built-in queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "star",
    "warehouse",
    "quality",
    "reports",
    "audiences",
    "streaming",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name, in package order. Each takes a session and a data directory."""
    modules = [import_module(f"playledger.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
